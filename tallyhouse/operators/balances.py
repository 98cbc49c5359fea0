"""Balance calculations. Debits reduce the balance, and currencies are summed without conversion.

Window functions run over an entity's monthly or daily aggregates, never over individual lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    TURNOVER_COLUMNS,
    balance_after,
    turnover_rollup_aggregates,
    net_amount,
    total,
)
from tallyhouse.functions.dates import (
    is_period,
    month_number,
    month_number_to_period,
    period_start,
)
from tallyhouse.operators.ledger import compute_entity_totals
from tallyhouse.operators.skew import join_summary
from tallyhouse.schemas import MONTH_KEY


def get_opening_balances(balances: DataFrame) -> DataFrame:
    """Return one `opening` balance per entity, taking the maximum if there are several."""
    return balances.groupBy("entity_id").agg(F.max("opening").alias("opening"))


def closing_balances(balances: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Return each `balances` row with `closing` set to `opening` minus the entity's net total."""
    return join_summary(
        balances, compute_entity_totals(monthly_totals), "entity_id", "left"
    ).select(
        "entity_id",
        "opening",
        balance_after("opening", "all_period_total").alias("closing"),
    )


def roll_forward_balances(balances: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Return each month's turnover, `opening` and `closing`. Null totals mean no activity."""
    turnover = monthly_totals.groupBy(*MONTH_KEY).agg(*turnover_rollup_aggregates())
    running_total = F.sum(net_amount()).over(
        Window.partitionBy("entity_id").orderBy("period")
    )
    return turnover.join(get_opening_balances(balances), "entity_id", "left").select(
        *turnover.columns,
        balance_after("opening", running_total - net_amount()).alias("opening"),
        balance_after("opening", running_total).alias("closing"),
    )


def monthly_balances(balances: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Return each entity's balances for every calendar month from its first to last ledger line."""
    next_active = F.lead("active").over(
        Window.partitionBy("entity_id").orderBy("active")
    )
    is_active = F.col("month") == F.col("active")
    turnover_cols = [
        F.when(is_active, F.col(name)).alias(name) for name in TURNOVER_COLUMNS
    ]
    # Fill gaps by expanding each active month to include the inactive months that follow it.
    calendar = (
        monthly_totals.filter(is_period("period") & (F.col("line_count") > 0))
        .withColumn("active", month_number(period_start("period")))
        .withColumn("until", F.coalesce(next_active - 1, "active"))
        .withColumn("month", F.explode(F.sequence("active", "until")))
        .select(
            "entity_id", month_number_to_period("month").alias("period"), *turnover_cols
        )
    )
    return roll_forward_balances(balances, calendar)


def daily_balances(balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each entity's end-of-day balance for every day on which it has ledger lines."""
    daily_totals = ledger.groupBy("entity_id", "operation_date").agg(
        F.count("*").alias("line_count"), total("amount").alias("net_amount")
    )
    running_total = F.sum("net_amount").over(
        Window.partitionBy("entity_id").orderBy("operation_date")
    )
    return (
        daily_totals.join(get_opening_balances(balances), "entity_id", "left")
        .select(
            *daily_totals.columns,
            balance_after("opening", running_total).alias("balance"),
        )
        .withColumn("is_overdrawn", F.col("balance") < 0)
    )
