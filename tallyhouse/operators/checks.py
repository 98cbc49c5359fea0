"""Standalone data quality checks that report all violations in staged batches.

Unlike `validation`, which stops at a batch's first failed check, each check here runs on all
batches regardless of other failures and returns every violation. Input text is normalized with
`fold` before comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import parse_amount
from tallyhouse.functions.dates import parse_date, to_period
from tallyhouse.functions.text import fold, normalize_columns
from tallyhouse.operators.dictionaries import get_normalized_keys
from tallyhouse.operators.skew import join_summary
from tallyhouse.operators.statements import (
    HEADER_DATES,
    filter_lines_with_headers,
    get_statement_keys,
    with_normalized_key,
)
from tallyhouse.schemas import MONTH_KEY, STATEMENT_KEY


def check_not_empty(
    batches: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return batches that have no headers, with their orphan line counts."""
    line_counts = lines.groupBy("batch_id").agg(F.count("*").alias("line_count"))
    return (
        batches.select("batch_id", "received_at")
        .join(headers.select("batch_id").distinct(), "batch_id", "left_anti")
        .join(line_counts, "batch_id", "left")
        .fillna(0, "line_count")
    )


def check_single_entity_and_period(headers: DataFrame) -> DataFrame:
    """Return the conflicting values for batches with more than one entity or period."""
    value_counts = (
        headers.select("batch_id", *normalize_columns(*MONTH_KEY))
        .unpivot("batch_id", MONTH_KEY, "column_name", "found_value")
        .groupBy("batch_id", "column_name", "found_value")
        .agg(F.count("*").alias("header_count"))
    )
    conflicts = (
        value_counts.groupBy("batch_id", "column_name")
        .count()
        .filter(F.col("count") > 1)
    )
    return join_summary(
        value_counts, conflicts, ["batch_id", "column_name"], "left_semi"
    )


def check_known_entity(headers: DataFrame, entities: DataFrame) -> DataFrame:
    """Return all entities of batches whose primary entity is unknown, with an `is_known` flag.

    If a batch has several entities, its primary entity is the one with the maximum `entity_id`.
    """
    known_entities = get_normalized_keys(entities, "entity_id").withColumn(
        "is_known", F.lit(True)
    )
    batch_entities = (
        headers.select("batch_id", *normalize_columns("entity_id"))
        .distinct()
        .join(known_entities, "entity_id", "left")
        .select("batch_id", "entity_id", F.isnotnull("is_known").alias("is_known"))
    )
    batch_status = batch_entities.groupBy("batch_id").agg(
        F.max_by("is_known", "entity_id").alias("passes")
    )
    return join_summary(
        batch_entities, batch_status.filter(~F.col("passes")), "batch_id", "left_semi"
    )


def check_closed_period(headers: DataFrame, batches: DataFrame) -> DataFrame:
    """Return periods that had not ended when their batch was received."""
    current_periods = batches.select(
        "batch_id", to_period("received_at").alias("current_period")
    )
    return (
        headers.groupBy("batch_id", *normalize_columns("period"))
        .agg(F.count("*").alias("header_count"))
        .join(current_periods, "batch_id")
        .filter(F.col("period") >= F.col("current_period"))
        .select("batch_id", "period", "current_period", "header_count")
    )


def check_unique_numbers(headers: DataFrame) -> DataFrame:
    """Return statements whose number is duplicated within their batch, regardless of period."""
    duplicates = (
        headers.groupBy("batch_id", *normalize_columns("statement_no"))
        .agg(F.count("*").alias("repeat_count"))
        .filter(F.col("repeat_count") > 1)
    )
    return join_summary(
        get_statement_keys(headers), duplicates, ["batch_id", "statement_no"]
    ).select("batch_id", "entity_id", "statement_no", "period", "repeat_count")


def check_headers_have_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return headers with no matching lines in their batch, with a `detail` for the error log."""
    header_keys = with_normalized_key(headers).select(*STATEMENT_KEY)
    unmatched_headers = join_summary(
        header_keys, get_statement_keys(lines), STATEMENT_KEY, "left_anti"
    )
    return unmatched_headers.withColumn("detail", format_statement_label())


def check_account_codes(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return sender and receiver codes missing from `accounts`, including those on orphan lines."""
    codes_by_side = {"sender": fold("sender_code"), "receiver": fold("receiver_code")}
    return (
        lines.withColumns(codes_by_side)
        .unpivot("batch_id", list(codes_by_side), "side", "code")
        .groupBy("batch_id", "side", "code")
        .agg(F.count("*").alias("line_count"))
        .join(get_normalized_keys(accounts, "code"), "code", "left_anti")
        .select("batch_id", "side", "code", "line_count")
    )


def check_load_constraints(
    headers: DataFrame, lines: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return values that cannot be loaded: unparseable values and tax ids without an address.

    Lines without a header are never loaded, so their values are ignored.
    """
    header_errors = _find_unparseable_values(
        headers, ["batch_id"], {d: parse_date(d) for d in HEADER_DATES}
    )
    line_errors = _find_unparseable_values(
        lines,
        STATEMENT_KEY,
        {
            "operation_date": parse_date("operation_date"),
            "amount": parse_amount("amount"),
        },
    )
    address_errors = (
        headers.withColumn("tax_key", fold("tax_id"))
        .join(
            get_normalized_keys(addresses, "tax_id", "tax_key"), "tax_key", "left_anti"
        )
        .selectExpr("batch_id", "'tax_id' AS column_name", "tax_id AS bad_value")
    )
    return (
        header_errors.unionByName(address_errors)
        .unionByName(
            filter_lines_with_headers(line_errors, headers).select(
                *header_errors.columns
            )
        )
        .groupBy(*header_errors.columns)
        .agg(F.count("*").alias("row_count"))
    )


def format_statement_label() -> Column:
    """Build the label that identifies a statement in the error log."""
    return F.format_string(
        "Podm:%s / NUM:%s / MIES:%s", "entity_id", "statement_no", "period"
    )


def _find_unparseable_values(
    df: DataFrame, key_columns: Sequence[str], parsed: dict[str, Column]
) -> DataFrame:
    """Return a (`column_name`, `bad_value`) row for each non-null string that parses to null."""
    violations = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(value.isNull(), F.col(name)).alias("bad_value"),
        )
        for name, value in parsed.items()
    ]
    return df.select(*key_columns, F.inline(F.array(*violations))).filter(
        F.col("bad_value").isNotNull()
    )
