"""Forecast each company's monthly spending to detect incomplete or inflated filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import HOME_CURRENCY
from tallyhouse.functions.dates import is_period
from tallyhouse.operators.ledger import month_totals
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.scratch import materialize


def forecast_monthly_debits(
    lines: DataFrame, statements: DataFrame, decay: float = 0.95
) -> DataFrame:
    """Return each entity's actual and forecast home-currency debits for the latest period.

    The forecast is a weighted geometric mean, which is robust to a single unusually large month.
    Each earlier month has `decay` times the weight of the next. The latest period is excluded.
    """
    debits = lines.filter((F.col("amount") > 0) & (F.col("currency") == HOME_CURRENCY))
    monthly_debits = materialize(
        month_totals(debits, statements.filter(is_period("period")))
        .filter(F.col("line_count") > 0)
        .select(*MONTH_KEY, "debits")
    )
    is_history = F.col("period") < F.col("newest")
    recency_window = Window.partitionBy("entity_id").orderBy(
        ~is_history, F.desc("period")
    )
    return (
        monthly_debits.withColumn(
            "newest", monthly_debits.agg(F.max("period")).scalar()
        )
        .withColumn(
            "weight",
            F.when(is_history, F.pow(decay, F.row_number().over(recency_window))),
        )
        .groupBy("entity_id", "newest")
        .agg(
            F.count("weight").cast("int").alias("history_months"),
            F.max(F.when(~is_history, F.col("debits"))).alias("actual_debits"),
            F.expm1(F.sum(F.col("weight") * F.log1p("debits")) / F.sum("weight")).alias(
                "forecast_debits"
            ),
        )
        .filter(F.col("history_months") > 0)
        .withColumnRenamed("newest", "period")
    )
