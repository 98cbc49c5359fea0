"""Profile each entity's payment behavior and rank its payments by anomaly score."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.payments import filter_debits, duplicate_payments
from tallyhouse.operators.skew import join_summary, add_row_numbers
from tallyhouse.scratch import materialize

# Maps each anomaly reason to the categorical column whose rare values raise the score.
_BEHAVIOR_FEATURES = {
    "currency": "currency",
    "sender": "sender_code",
    "weekday": "is_weekend",
}
# Prior variance of a payee's log amounts, and the prior's weight as a pseudo-count of payments.
_PRIOR_VARIANCE = 0.5
_PRIOR_PAYMENTS = 4
# Assumed rate of intentional duplicates (same payee, amount, day and description).
_INTENDED_REPEAT_RATE = 1e-4


def learn_suspicious_payments(ledger: DataFrame) -> DataFrame:
    """Score each debit, identify its `main_reason`, and rank it within its entity, highest first.

    The anomaly score sums the surprisal, in nats, of the payment's features given the entity's
    other payments: a large `amount` for that payee, a rare `receiver`, `currency`, `sender` or
    `weekday` (weekend vs. working day), and a `repeat` flagged by `duplicate_payments`. Profiles
    are leave-one-out, so an outlier cannot mask itself, and duplicates carry a fixed penalty
    however often they occur. The method is unsupervised.
    """
    duplicates = duplicate_payments(ledger).select("line_id", "first_line_id")
    debits = filter_debits(ledger).join(duplicates, "line_id", "left")
    payments = materialize(
        debits.select(
            "line_id",
            "entity_id",
            "amount",
            "receiver_code",
            "currency",
            "sender_code",
            F.isnotnull("first_line_id").alias("is_repeat"),
            (F.weekday("operation_date") >= 5).alias("is_weekend"),
            # Decimal sums are order-independent, which keeps scores and ranks deterministic.
            F.log1p("amount").cast("decimal(9,6)").alias("size"),
        )
    )
    payee_key = ["entity_id", "receiver_code"]
    behavior_key = ["entity_id", *_BEHAVIOR_FEATURES.values()]
    payee_stats = payments.groupBy(*payee_key).agg(
        F.count("*").alias("payee_count"),
        F.sum("size").alias("payee_sum"),
        F.sum(F.col("size") * F.col("size")).alias("payee_squares"),
    )
    with_stats = join_summary(payments, payee_stats, payee_key).join(
        _count_behavior_features(payments, behavior_key), behavior_key
    )
    surprisals = {
        "amount": _amount_surprisal(),
        "receiver": _frequency_surprisal(F.col("payee_count")) / 2,
        "repeat": F.when(
            F.col("is_repeat"), -math.log(_INTENDED_REPEAT_RATE)
        ).otherwise(0.0),
        **{
            reason: _frequency_surprisal(F.col(f"{reason}_count"))
            for reason in _BEHAVIOR_FEATURES
        },
    }
    with_surprisals = with_stats.select(
        "line_id",
        "entity_id",
        "amount",
        *(
            surprisal.alias(f"{reason}_surprise")
            for reason, surprisal in surprisals.items()
        ),
    )
    scores = {reason: F.col(f"{reason}_surprise") for reason in surprisals}
    reasons = [
        F.struct(scores[name].alias("part"), F.lit(name).alias("reason"))
        for name in scores
    ]
    scored = with_surprisals.select(
        "line_id",
        "entity_id",
        "amount",
        reduce(add, scores.values()).alias("score"),
        F.greatest(*reasons)["reason"].alias("main_reason"),
    )
    order_by = [-F.col("score"), "line_id"]
    return add_row_numbers(materialize(scored), "entity_rank", ["entity_id"], order_by)


def _count_behavior_features(payments: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return entity totals and per-feature payment counts for each feature value combination."""
    combinations = materialize(
        payments.groupBy(*group_cols).agg(
            F.count("*").alias("count"), F.sum("size").alias("sum")
        )
    )
    entity_totals = combinations.groupBy("entity_id").agg(
        F.sum("count").alias("entity_count"), F.sum("sum").alias("entity_sum")
    )
    counts = join_summary(combinations.select(*group_cols), entity_totals, "entity_id")
    for reason, feature_col in _BEHAVIOR_FEATURES.items():
        key = ["entity_id", feature_col]
        feature_counts = combinations.groupBy(*key).agg(
            F.sum("count").alias(f"{reason}_count")
        )
        counts = join_summary(counts, feature_counts, key)
    return materialize(counts)


def _frequency_surprisal(count: Column) -> Column:
    return F.log(F.col("entity_count") / count)


def _amount_surprisal() -> Column:
    """Score the log amount on the upper tail of a Student's t distribution; low amounts score 0."""
    log_amount = F.col("size")
    others_count = F.col("payee_count") - 1
    others_sum = (F.col("payee_sum") - log_amount).cast("double")
    others_sum_sq = (F.col("payee_squares") - log_amount * log_amount).cast("double")
    payee_mean = F.try_divide(others_sum, others_count)
    entity_sum = (F.col("entity_sum") - log_amount).cast("double")
    entity_mean = F.try_divide(entity_sum, F.col("entity_count") - 1)
    sum_sq_dev = F.greatest(others_sum_sq - others_sum * payee_mean, F.lit(0.0))
    dof = F.greatest(others_count - 1, F.lit(0)) + _PRIOR_PAYMENTS
    # Inflate the variance for small samples, where the estimated mean is less certain.
    variance = (
        (sum_sq_dev + _PRIOR_PAYMENTS * _PRIOR_VARIANCE)
        / dof
        * (1 + 1 / (others_count + 0.5))
    )
    excess = F.greatest(log_amount - F.coalesce(payee_mean, entity_mean), F.lit(0.0))
    return (dof + 1) / 2 * F.log1p(excess * excess / (variance * dof))
