"""Pre-load validation: each batch's first fault and violations, and each month's latest valid batch.

Staged data is reduced once to validation rows: one per statement, unknown account code, client
without an address and unreadable record. Verdicts and log details are both derived from these rows,
so the staged lines are not rescanned for each rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import total
from tallyhouse.functions.dates import to_period
from tallyhouse.functions.text import fold
from tallyhouse.operators.checks import check_account_codes, format_statement_label
from tallyhouse.operators.dictionaries import get_normalized_keys, get_key_spellings
from tallyhouse.operators.statements import profile_statements
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Tables

_NO_HEADERS_DETAIL = "0 rows in raw_headers"
_DELIVERY_COLUMNS = (
    "batch_id",
    "received_at",
    "user_name",
    "host_name",
    "drop",
    "noted_at",
)
_PARSED_METRIC_COLUMNS = ("unreadable_dates", "unreadable_amounts", "debits", "credits")


class Fault(IntEnum):
    """Reason for rejecting a batch. Only the batch's lowest-numbered fault is reported."""

    UNREADABLE_FILE = 0
    NO_HEADERS = 1
    SEVERAL_ENTITIES = 2
    SEVERAL_PERIODS = 3
    UNKNOWN_ENTITY = 4
    OPEN_PERIOD = 5
    REPEATED_NUMBER = 6
    HEADER_WITHOUT_LINES = 7
    UNKNOWN_SENDER = 8
    UNKNOWN_RECEIVER = 9
    UNSTORABLE_VALUE = 10


_OFFENDING_COLUMNS = {
    Fault.SEVERAL_ENTITIES: "entity_id",
    Fault.SEVERAL_PERIODS: "period",
    Fault.UNKNOWN_ENTITY: "entity_id",
    Fault.OPEN_PERIOD: "period",
}


@dataclass(frozen=True)
class StagedBatches:
    """Batches to validate, with their staged rows and any quarantined records from their files."""

    batches: DataFrame
    headers: DataFrame
    lines: DataFrame
    rejects: DataFrame | None = None

    @classmethod
    def of(cls, tables: Tables) -> StagedBatches:
        """Return all staged batches in `tables`."""
        return cls(
            tables["batches"].filter("staged"),
            tables["raw_headers"],
            tables["raw_lines"],
        )


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating staged batches.

    `verdicts` has one row per batch: who sent it and when, its first `fault` (null if it is valid),
    its `statement_count`, `line_count` and `dropped_lines` and, if all checks were run, its
    `debits` and `credits`. A valid batch also has its normalized month key and `entity_spelling`.
    """

    verdicts: DataFrame
    evidence: DataFrame

    def offenders(self) -> DataFrame:
        """Return `batch_id`, `fault` and `detail` for the violations of each batch's first fault."""
        # A batch's entities and periods are reported as violations only if it fails on them.
        candidates = [F.struct(F.col("own_fault").alias("fault"), "detail")] + [
            F.struct(F.lit(fault.value).alias("fault"), F.col(name).alias("detail"))
            for fault, name in _OFFENDING_COLUMNS.items()
        ]
        batch_faults = self.verdicts.select("batch_id", "fault")
        without_headers = batch_faults.filter(F.col("fault") == Fault.NO_HEADERS.value)
        return (
            self.evidence.select("batch_id", F.inline(F.array(*candidates)))
            .dropna()
            .distinct()
            .join(batch_faults, ["batch_id", "fault"], "left_semi")
            .union(without_headers.withColumn("detail", F.lit(_NO_HEADERS_DETAIL)))
        )

    def summary(self) -> DataFrame:
        """Return each batch's `passed` flag, first fault and violation count."""
        counts = (
            self.offenders()
            .groupBy("batch_id")
            .agg(F.count("*").alias("offender_count"))
        )
        return (
            self.verdicts.select("batch_id", F.isnull("fault").alias("passed"), "fault")
            .join(counts, "batch_id", "left")
            .fillna(0, "offender_count")
        )


def validate_batches(
    staging: StagedBatches, lookups: Tables, last_fault: Fault = Fault.UNSTORABLE_VALUE
) -> ValidationResult:
    """Validate each batch independently, running the checks up to and including `last_fault`."""
    validation_rows = materialize(
        _collect_validation_rows(staging, lookups, last_fault)
    )
    return ValidationResult(
        _build_verdicts(staging.batches, validation_rows, lookups, last_fault),
        validation_rows,
    )


def get_staged_verdicts(tables: Tables) -> DataFrame:
    """Return `ValidationResult.verdicts` for all staged batches.

    Intended for reports that do not need violation details.
    """
    staging = StagedBatches.of(tables)
    last_fault = max(Fault)
    return _build_verdicts(
        staging.batches,
        _collect_validation_rows(staging, tables, last_fault),
        tables,
        last_fault,
    )


def get_latest_valid_batches(verdicts: DataFrame) -> DataFrame:
    """Return the verdict of the latest valid batch for each month."""
    latest = F.max_by(F.struct(*verdicts.columns), "batch_id").alias("latest")
    return (
        verdicts.filter(F.isnull("fault"))
        .groupBy(*MONTH_KEY)
        .agg(latest)
        .select("latest.*")
    )


def with_status(
    verdicts: DataFrame, latest_batches: DataFrame, latest_status: str
) -> DataFrame:
    """Add `status`: `rejected`, `latest_status` for `latest_batches`, or else `superseded`."""
    status = (
        F.when(F.isnotnull("fault"), "rejected")
        .when(F.col("wins"), latest_status)
        .otherwise("superseded")
    )
    flags = latest_batches.select("batch_id", F.lit(True).alias("wins"))
    return (
        verdicts.join(flags, "batch_id", "left")
        .withColumn("status", status)
        .drop("wins")
    )


def _collect_validation_rows(
    staging: StagedBatches, lookups: Tables, last_fault: Fault
) -> DataFrame:
    """Build the validation rows. Row-level violations have an `own_fault` and a `detail` to log."""
    profiles = profile_statements(staging.headers, staging.lines)
    if last_fault < Fault.UNSTORABLE_VALUE:
        # With these columns pruned, no amount or date is read or parsed.
        profiles = profiles.withColumns(dict.fromkeys(_PARSED_METRIC_COLUMNS, F.lit(0)))
    results = [_summarize_statements(profiles)]
    if last_fault >= Fault.UNKNOWN_SENDER:
        results.append(_find_unknown_codes(staging.lines, lookups["accounts"]))
    if last_fault >= Fault.UNSTORABLE_VALUE:
        results.append(
            _find_clients_without_address(staging.headers, lookups["addresses"])
        )
    if staging.rejects is not None:
        results.append(_find_unreadable_records(staging.rejects))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


def _summarize_statements(profiles: DataFrame) -> DataFrame:
    """Build one validation row per statement.

    Lines without a header are never stored, so they count only toward `dropped_lines`.
    """
    has_header = F.col("header_count") > 0
    is_duplicate = F.col("header_count") > 1
    has_parse_errors = has_header & (
        F.col("unreadable_dates") + F.col("unreadable_amounts") > 0
    )
    fault = _first_fault(
        {
            Fault.REPEATED_NUMBER: is_duplicate,
            Fault.HEADER_WITHOUT_LINES: F.col("line_count") == 0,
            Fault.UNSTORABLE_VALUE: has_parse_errors,
        }
    )
    parse_error_detail = F.format_string(
        " / unreadable dates:%d amounts:%d", "unreadable_dates", "unreadable_amounts"
    )
    detail_suffix = F.when(
        is_duplicate, F.format_string("  / Ile razy:%d", "header_count")
    ).when(fault == Fault.UNSTORABLE_VALUE.value, parse_error_detail)
    stored_columns = [*MONTH_KEY, "line_count", "debits", "credits"]
    return profiles.select(
        "batch_id",
        "header_count",
        *(F.when(has_header, F.col(name)).alias(name) for name in stored_columns),
        F.when(~has_header, F.col("line_count")).alias("dropped_lines"),
        fault.alias("own_fault"),
        F.when(
            fault.isNotNull(), F.concat_ws("", format_statement_label(), detail_suffix)
        ).alias("detail"),
    )


def _find_unknown_codes(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    is_sender = F.col("side") == "sender"
    fault = _first_fault(
        {Fault.UNKNOWN_SENDER: is_sender, Fault.UNKNOWN_RECEIVER: ~is_sender}
    )
    return _build_violations(check_account_codes(lines, accounts), fault, F.col("code"))


def _find_clients_without_address(
    headers: DataFrame, addresses: DataFrame
) -> DataFrame:
    clients = headers.select("batch_id", fold("tax_id").alias("tax_id"))
    unmatched = clients.join(
        get_normalized_keys(addresses, "tax_id"), "tax_id", "left_anti"
    )
    detail = F.concat(F.lit("no address for "), "tax_id")
    return _build_violations(unmatched, F.lit(Fault.UNSTORABLE_VALUE.value), detail)


def _find_unreadable_records(rejects: DataFrame) -> DataFrame:
    message = F.format_string(
        "%s file, record %d: %s", "file_kind", "record_no", "reason"
    )
    detail = F.concat_ws(" ", message, "column_name")
    return _build_violations(rejects, F.lit(Fault.UNREADABLE_FILE.value), detail)


def _build_verdicts(
    batches: DataFrame, validation_rows: DataFrame, lookups: Tables, last_fault: Fault
) -> DataFrame:
    count_columns = ["statement_count", "line_count", "dropped_lines"]
    batch_stats = (
        validation_rows.withColumnRenamed("header_count", "statement_count")
        .groupBy("batch_id")
        .agg(
            F.min("own_fault").alias("own_fault"),
            *(F.min(name).alias(f"least_{name}") for name in MONTH_KEY),
            *(F.max(name).alias(name) for name in MONTH_KEY),
            *(F.sum(name).alias(name) for name in count_columns),
            *(total(name).alias(name) for name in ("debits", "credits")),
        )
    )
    batch_level_fault = _first_fault(
        {
            Fault.NO_HEADERS: F.col("statement_count") == 0,
            Fault.SEVERAL_ENTITIES: F.col("least_entity_id") < F.col("entity_id"),
            Fault.SEVERAL_PERIODS: F.col("least_period") < F.col("period"),
            Fault.UNKNOWN_ENTITY: F.isnull("entity_spelling"),
            Fault.OPEN_PERIOD: F.col("period") >= to_period("received_at"),
        }
    )
    lowest_fault = F.least("own_fault", batch_level_fault)
    entities = get_key_spellings(lookups["entities"], "entity_id").toDF(
        "entity_id", "entity_spelling"
    )
    delivery_columns = [name for name in _DELIVERY_COLUMNS if name in batches.columns]
    month_columns = [*MONTH_KEY, "entity_spelling"]
    month_if_valid = [
        F.when(F.isnull("fault"), F.col(name)).alias(name) for name in month_columns
    ]
    return materialize(
        batches.select(*delivery_columns)
        .join(batch_stats, "batch_id", "left")
        .join(entities, "entity_id", "left")
        .fillna(0, count_columns)
        .withColumn("fault", F.when(lowest_fault <= last_fault.value, lowest_fault))
        .select(
            *delivery_columns,
            "fault",
            *month_if_valid,
            *count_columns,
            "debits",
            "credits",
        )
    )


def _first_fault(conditions: dict[Fault, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, fault.value) for fault, condition in conditions.items())
    )


def _build_violations(
    invalid_rows: DataFrame, fault: Column, detail: Column
) -> DataFrame:
    return invalid_rows.select(
        "batch_id", fault.alias("own_fault"), detail.alias("detail")
    )
