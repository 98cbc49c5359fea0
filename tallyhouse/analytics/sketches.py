"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling the lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.payments import filter_debits

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this limit have at most 15 digits, so they round-trip through a double losslessly.
_DOUBLE_PRECISION_LIMIT = 10**11


def approx_distinct_receivers(ledger: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct receiver accounts per entity, per period and overall.

    The standard error is below 1% at the default precision.
    """
    group_keys = {
        "entity": F.col("entity_id"),
        "period": F.col("period"),
        "all": F.lit(""),
    }
    # Hash the code first, because the HLL sketch ignores empty strings.
    receiver_sketch = F.hll_sketch_agg(F.xxhash64("receiver_code"), precision_bits)
    return (
        ledger.groupBy("entity_id", "period")
        .agg(F.count("*").alias("line_count"), receiver_sketch.alias("receivers"))
        .withColumns(group_keys)
        .unpivot(["line_count", "receivers"], list(group_keys), "grain", "group_key")
        .groupBy("grain", "group_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("receivers")).alias(
                "receiver_estimate"
            ),
        )
    )


def approx_amount_quantiles(ledger: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of debits per period and currency.

    Each estimate is an observed amount, with a relative rank error of at most `rank_error`.
    """
    group_cols = ["period", "currency"]
    debits = filter_debits(ledger)
    estimates = F.percentile_approx(
        F.col("amount").cast("double"),
        list(_QUANTILES.values()),
        math.ceil(1 / rank_error),
    )
    quantiles = (
        debits.groupBy(*group_cols)
        .agg(F.count("*").alias("line_count"), estimates.alias("estimates"))
        .select(
            *group_cols,
            "line_count",
            F.posexplode("estimates").alias("quantile", "estimate"),
        )
    )
    # The sketch uses doubles, so look up the exact value of the rare amounts that lose precision.
    large_amounts = (
        debits.filter(F.col("amount") >= _DOUBLE_PRECISION_LIMIT)
        .groupBy(*group_cols, F.col("amount").cast("double").alias("estimate"))
        .agg(F.min("amount").alias("exact"))
    )
    amount = F.coalesce(
        "exact", F.col("estimate").try_cast(debits.schema["amount"].dataType)
    )
    return (
        quantiles.join(large_amounts, [*group_cols, "estimate"], "left")
        .groupBy(*group_cols, "line_count")
        .agg(
            *(
                F.max(F.when(F.col("quantile") == index, amount)).alias(name)
                for index, name in enumerate(_QUANTILES)
            )
        )
    )


def approx_frequent_receivers(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequent receiver accounts (heavy hitters) with a top-k sketch.

    Includes every account on at least `min_share` of all lines, and none below half that share.
    The sketch is sized to keep the count error below a quarter of that share.
    """
    share_threshold = 0.75 * min_share
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("receiver_code"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(20 / min_share)),
    )
    return (
        lines.agg(F.count("*").alias("all_lines"), most_frequent.alias("receivers"))
        .select(
            "all_lines", F.inline("receivers").alias("receiver_code", "line_estimate")
        )
        .filter(F.col("line_estimate") >= F.col("all_lines") * share_threshold)
        .drop("all_lines")
    )
