"""The ledger: posted lines joined to their statements. Lines without a statement are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    turnover_rollup_aggregates,
    net_amount,
    total,
    turnover_aggregates,
)
from tallyhouse.schemas import MONTH_KEY


def join_statements(lines: DataFrame, statements: DataFrame) -> DataFrame:
    """Join lines, or per-statement line aggregates, to their statements."""
    return lines.join(statements, "statement_id")


def month_totals(lines: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute `statement_count`, `line_count`, `debits` and `credits` per month with statements.

    Lines are pre-aggregated by statement, so the join shuffles only one row per statement.
    """
    statement_totals = lines.groupBy("statement_id").agg(*turnover_aggregates())
    return (
        statements.join(statement_totals, "statement_id", "left")
        .groupBy(*MONTH_KEY)
        .agg(F.count("*").alias("statement_count"), *turnover_rollup_aggregates())
    )


def compute_entity_totals(monthly_totals: DataFrame) -> DataFrame:
    """Roll up `month_totals` into `all_period_total`, the signed sum of each entity's lines."""
    return monthly_totals.groupBy("entity_id").agg(
        total(net_amount()).alias("all_period_total")
    )
