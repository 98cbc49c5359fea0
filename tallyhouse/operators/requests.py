"""Resolve report requests to filings and report versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_period
from tallyhouse.functions.text import fold, normalize_columns
from tallyhouse.operators.dictionaries import get_key_spellings

STATEMENT_REPORT = "BANK"


def get_requested_filings(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the distinct (`entity_id`, `period`) pairs with a known entity and a valid month."""
    months = (
        requests.filter(is_period("period"))
        .select(*normalize_columns("entity_id"), "period")
        .distinct()
    )
    matched = months.join(get_key_spellings(entities, "entity_id"), "entity_id")
    return matched.select(F.col("spelling").alias("entity_id"), "period")


def resolve_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each distinct request to the version in effect for its report type and period.

    Adds `from_period`, `handler_name` and `is_newest`, which are null if no version matches. Each
    version's effective range ends where the next begins, so a request matches at most one version.
    """
    version_window = Window.partitionBy(fold("report_type")).orderBy("from_period")
    version_ranges = versions.select(
        fold("report_type").alias("version_type"),
        "from_period",
        F.lead("from_period").over(version_window).alias("next_period"),
        "handler_name",
    ).withColumn("is_newest", F.col("next_period").isNull())
    is_effective = (
        (F.col("report_type") == F.col("version_type"))
        & (F.col("period") >= F.col("from_period"))
        & (F.col("is_newest") | (F.col("period") < F.col("next_period")))
    )
    return (
        requests.distinct()
        .withColumn(
            "report_type", F.coalesce(fold("report_type"), F.lit(STATEMENT_REPORT))
        )
        .join(version_ranges, is_effective, "left")
        .drop("version_type", "next_period")
    )
