"""Turnover and spending summaries. Lines are pre-aggregated per statement before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    HOME_CURRENCY,
    turnover_rollup_aggregates,
    total,
    turnover_aggregates,
)
from tallyhouse.functions.text import normalize_columns
from tallyhouse.operators.ledger import join_statements
from tallyhouse.operators.skew import join_summary
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.scratch import materialize

# Grain labels indexed by grouping ID, whose two low bits mark the rolled-up columns.
_GRAINS = ["entity_period", "entity", "period", "all"]


def turnover_summary(lines: DataFrame, statements: DataFrame) -> DataFrame:
    """Sum debits and credits per currency at entity-month, entity, month and overall grain."""
    per_statement = lines.groupBy("statement_id", *normalize_columns("currency")).agg(
        *turnover_aggregates()
    )
    line_count, debits, credits = turnover_rollup_aggregates()
    per_month = (
        join_statements(per_statement, statements)
        .groupBy("currency", *MONTH_KEY)
        .agg(F.count("*").alias("statement_count"), line_count, debits, credits)
    )
    grouping_sets = [
        ["currency", *keys] for keys in (MONTH_KEY, ["entity_id"], ["period"], [])
    ]
    summary = per_month.groupingSets(grouping_sets, "currency", *MONTH_KEY).agg(
        line_count,
        F.sum("statement_count").alias("statement_count"),
        debits,
        credits,
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
    )
    return summary.select("grain", *summary.columns[:-1])


def top_clients(
    lines: DataFrame, statements: DataFrame, clients: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each entity's top clients by home-currency spending, with their share of the total.

    Clients are keyed by tax ID, so a renamed company appears once, under its latest name.
    """
    per_statement = (
        lines.filter((F.col("amount") > 0) & (F.col("currency") == HOME_CURRENCY))
        .groupBy("statement_id")
        .agg(F.count("*").alias("line_count"), total("amount").alias("paid"))
    )
    per_client = (
        join_statements(per_statement, statements)
        .join(clients, "client_id")
        .groupBy("entity_id", "tax_id")
        .agg(F.sum("line_count").alias("line_count"), total("paid").alias("paid"))
    )
    per_client = materialize(per_client)
    # The rank filter lets Spark prune before the shuffle, to `limit` rows per entity per task.
    rank_window = Window.partitionBy("entity_id").orderBy(F.desc("paid"), "tax_id")
    top_n = per_client.withColumn(
        "client_rank", F.row_number().over(rank_window)
    ).filter(F.col("client_rank") <= limit)
    spending = per_client.groupBy("entity_id").agg(
        F.sum("paid").cast("double").alias("spending")
    )
    names = clients.groupBy("tax_id").agg(
        F.max_by("client_name", "client_id").alias("client_name")
    )
    return join_summary(top_n.join(spending, "entity_id"), names, "tax_id").select(
        "entity_id",
        "client_rank",
        "tax_id",
        "client_name",
        "line_count",
        "paid",
        (F.col("paid").cast("double") / F.col("spending")).alias("paid_share"),
    )
