"""Completeness checks on stored data. Windows run over an entity's months or days, not raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import turnover_rollup_aggregates, turnover_aggregates
from tallyhouse.functions.dates import (
    is_period,
    month_number,
    month_number_to_period,
    period_start,
)
from tallyhouse.operators.skew import join_summary
from tallyhouse.schemas import MONTH_KEY


def missing_months(statements: DataFrame, entities: DataFrame) -> DataFrame:
    """Find month ranges with no statements, from an entity's first month to the latest overall."""
    months = (
        statements.select(*MONTH_KEY)
        .distinct()
        .filter(is_period("period"))
        .join(entities, "entity_id")
        .select("entity_id", month_number(period_start("period")).alias("month"))
    )
    next_month = F.lead("month").over(Window.partitionBy("entity_id").orderBy("month"))
    latest_month = months.agg(F.max("month")).scalar()
    return (
        months.withColumn("next_month", next_month)
        .withColumn("last_missing", F.coalesce(F.col("next_month") - 1, latest_month))
        .filter(F.col("last_missing") > F.col("month"))
        .select(
            "entity_id",
            month_number_to_period(F.col("month") + 1).alias("first_missing"),
            month_number_to_period("last_missing").alias("last_missing"),
            (F.col("last_missing") - F.col("month")).alias("month_count"),
            F.isnull("next_month").alias("is_ongoing"),
        )
    )


def statement_coverage_gaps(statements: DataFrame) -> DataFrame:
    """Find date ranges that no statement covers, between an entity's first and last covered day."""
    date_ranges = (
        statements.filter(F.col("date_from") <= F.col("date_to"))
        .groupBy("entity_id", "date_from")
        .agg(F.max("date_to").alias("date_to"))
    )
    preceding_window = (
        Window.partitionBy("entity_id")
        .orderBy("date_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_ranges.select(
            "entity_id",
            F.date_add(F.max("date_to").over(preceding_window), 1).alias("gap_from"),
            F.date_sub("date_from", 1).alias("gap_to"),
        )
        .withColumn("day_count", F.datediff("gap_to", "gap_from") + 1)
        .filter(F.col("day_count") > 0)
    )


def statement_reconciliation(lines: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each statement's totals, out-of-range line count and duplicate number flag."""
    natural_key = [*MONTH_KEY, "statement_no"]
    per_day = lines.groupBy("statement_id", "currency", "operation_date").agg(
        *turnover_aggregates()
    )
    out_of_range = ~F.col("operation_date").between(
        F.col("date_from"), F.col("date_to")
    )
    totals = (
        statements.join(per_day, "statement_id", "left")
        .groupBy("statement_id", *natural_key)
        .agg(
            *turnover_rollup_aggregates(),
            F.count_distinct("currency").alias("currency_count"),
            F.sum(F.when(out_of_range, F.col("line_count")).otherwise(0)).alias(
                "outside_count"
            ),
        )
    )
    duplicate_keys = statements.groupBy(*natural_key).count().filter(F.col("count") > 1)
    return join_summary(totals, duplicate_keys, natural_key, "left").select(
        *(name for name in totals.columns if name != "statement_no"),
        F.isnotnull("count").alias("number_repeated"),
    )
