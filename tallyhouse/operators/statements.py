"""Parse staged text into typed statements and lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import credit, debit, net_amount, total
from tallyhouse.functions.text import fold
from tallyhouse.operators.clients import resolve_clients
from tallyhouse.operators.normalize import normalize_amounts, normalize_dates
from tallyhouse.operators.skew import (
    assign_surrogate_keys,
    join_summary,
    add_row_numbers,
)
from tallyhouse.schemas import STATEMENT_KEY
from tallyhouse.scratch import materialize

HEADER_DATES = ["date_from", "date_to", "issued_on"]
LINE_VALUES = [
    "operation_date",
    "amount",
    "description",
    "currency",
    "sender_code",
    "receiver_code",
]
_NOT_STORED = [
    "client_name",
    "tax_id",
    "match_count",
    "form_code",
    "office_code",
    "schema_version",
]
_NON_NUMERIC_SORT_KEY = 10**10


def with_normalized_key(staged: DataFrame) -> DataFrame:
    """Normalize the statement key of staged headers or lines for use as a join key."""
    return staged.withColumns({name: fold(name) for name in STATEMENT_KEY[1:]})


def get_statement_keys(staged: DataFrame) -> DataFrame:
    """Return the distinct normalized statement keys of staged headers or lines."""
    return with_normalized_key(staged).select(*STATEMENT_KEY).distinct()


def filter_lines_with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the staged lines that have a header in their batch, with normalized keys."""
    return join_summary(
        with_normalized_key(lines),
        get_statement_keys(headers),
        STATEMENT_KEY,
        "left_semi",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's amount and date (null if invalid) and normalize its account codes."""
    parsed = normalize_dates(normalize_amounts(lines, ["amount"]), ["operation_date"])
    return parsed.withColumns(
        {name: fold(name) for name in ("sender_code", "receiver_code")}
    )


def line_sort_columns() -> list[Column]:
    """Return the sort keys for a statement's parsed lines: line number, if any, then values."""
    line_number = F.when(
        F.col("line_no").rlike(r"^\d{1,10}\z"), F.col("line_no").try_cast("bigint")
    )
    return [
        F.coalesce(line_number, F.lit(_NON_NUMERIC_SORT_KEY)),
        *map(F.col, LINE_VALUES),
    ]


def profile_statements(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute metrics per statement key in a single pass over the staged headers and lines.

    Returns `header_count`, `line_count`, the `unreadable_dates` and `unreadable_amounts` counts,
    and the `debits` and `credits` of the parseable amounts. The inputs are unioned rather than
    joined, so even a huge statement sends only one row per task to the shuffle.
    """
    invalid_date_count = sum(F.isnull(name).cast("int") for name in HEADER_DATES)
    header_rows = normalize_dates(with_normalized_key(headers), HEADER_DATES).select(
        *STATEMENT_KEY,
        F.lit(False).alias("is_line"),
        invalid_date_count.alias("bad_dates"),
    )
    line_rows = parse_lines(with_normalized_key(lines)).select(
        *STATEMENT_KEY,
        F.lit(True).alias("is_line"),
        F.isnull("operation_date").cast("int").alias("bad_dates"),
        "amount",
    )
    return (
        line_rows.unionByName(header_rows, allowMissingColumns=True)
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.count_if(~F.col("is_line")).alias("header_count"),
            F.count_if("is_line").alias("line_count"),
            F.sum("bad_dates").alias("unreadable_dates"),
            F.count_if(F.col("is_line") & F.isnull("amount")).alias(
                "unreadable_amounts"
            ),
            total(debit("amount")).alias("debits"),
            total(credit("amount")).alias("credits"),
        )
    )


def build_statements(headers: DataFrame, clients: DataFrame) -> DataFrame:
    """Parse staged headers and resolve their clients.

    `is_complete` is true when `client_id` and all header dates are non-null.
    """
    parsed = normalize_dates(
        resolve_clients(with_normalized_key(headers), clients), HEADER_DATES
    )
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (*HEADER_DATES, "client_id")
    )
    return parsed.drop(*_NOT_STORED).withColumn("is_complete", F.expr(is_complete))


def build_lines(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines that have a header, and number them within their statement as `line_seq`.

    Returns the parsed lines and, separately, the unparseable lines in their raw staged form.
    """
    matched = filter_lines_with_headers(lines, headers)
    is_unparseable = F.isnull("amount") | F.isnull("operation_date")
    parsed = materialize(
        parse_lines(matched.withColumn("as_staged", F.struct(*lines.columns))).select(
            *STATEMENT_KEY,
            "line_no",
            *LINE_VALUES,
            F.when(is_unparseable, F.col("as_staged")).alias("unreadable"),
            # Tiebreaker that lets a large set of duplicate lines be split across tasks.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    valid = parsed.dropna(subset=["amount", "operation_date"])
    numbered = add_row_numbers(
        valid, "line_seq", STATEMENT_KEY, [*line_sort_columns(), "copy"]
    )
    result = numbered.select(
        *STATEMENT_KEY, F.col("line_seq").cast("int"), *LINE_VALUES
    )
    return result, parsed.filter(is_unparseable).select("unreadable.*")


def dropped_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the line counts and net amount of each statement that has lines but no header."""
    return (
        profile_statements(headers, lines)
        .filter(F.col("header_count") == 0)
        .select(
            *STATEMENT_KEY,
            "line_count",
            F.col("unreadable_amounts").alias("unreadable_count"),
            net_amount().alias("total_amount"),
        )
    )


def assign_statement_ids(headers: DataFrame, statements: DataFrame) -> DataFrame:
    """Assign the next available id to each distinct staged statement, in key order."""
    max_id = statements.agg(F.coalesce(F.max("statement_id"), F.lit(0))).scalar()
    return assign_surrogate_keys(
        get_statement_keys(headers), "statement_id", max_id, STATEMENT_KEY
    )
