"""Reconcile intercompany transfers between reporting entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.payments import filter_debits
from tallyhouse.operators.skew import join_lookup, join_summary
from tallyhouse.scratch import materialize

# Join key: the payment as recorded by the payer, plus the date the counterparty records it.
_TRANSFER_MATCH_KEY = [
    "sender_code",
    "receiver_code",
    "currency",
    "amount",
    "credit_date",
]


def match_intercompany_transfers(
    ledger: DataFrame, max_lag_days: int = 3, lines: DataFrame | None = None
) -> DataFrame:
    """Count the matching credits for each intercompany debit and return the nearest by date.

    Credits are pre-aggregated by day, so a transfer joins at most one row per day in the lag
    window, however many credits are identical. Skewed account keys are salted. They are detected
    by sampling the ledger or, if given, its underlying posted `lines`, which avoids a join.
    """
    transfers = materialize(_find_transfers(ledger, ledger if lines is None else lines))
    credits = materialize(_credits_per_entity(ledger, transfers))
    own_credits = credits.select(
        *_TRANSFER_MATCH_KEY, "first.entity_id", F.col("credits").alias("own_credits")
    )
    candidate_dates = transfers.withColumn(
        "lag_days", F.explode(F.sequence(F.lit(-max_lag_days), F.lit(max_lag_days)))
    ).withColumn("credit_date", F.date_add("operation_date", F.col("lag_days")))
    # Exclude an entity's own credits from both the match count and the nearest match.
    is_same_entity = F.col("first.entity_id") == F.col("entity_id")
    matching_credit = F.when(is_same_entity, F.col("second")).otherwise(F.col("first"))
    sort_key = F.struct(F.abs("lag_days"), matching_credit.alias("mirror"), "lag_days")
    matches = (
        join_summary(candidate_dates, _credits_per_day(credits), _TRANSFER_MATCH_KEY)
        .join(own_credits, [*_TRANSFER_MATCH_KEY, "entity_id"], "left")
        .filter(matching_credit.isNotNull())
        .groupBy("line_id")
        .agg(
            F.sum(F.col("credits") - F.coalesce("own_credits", F.lit(0))).alias(
                "mirror_count"
            ),
            F.min(sort_key).alias("nearest"),
        )
    )
    return transfers.join(matches, "line_id", "left").select(
        "line_id",
        "entity_id",
        "amount",
        F.coalesce("mirror_count", F.lit(0)).alias("mirror_count"),
        F.col("nearest.mirror.line_id").alias("mirror_line_id"),
        F.col("nearest.mirror.entity_id").alias("mirror_entity_id"),
        "nearest.lag_days",
    )


def _find_transfers(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Return debits whose receiver account is used as a sender account by another entity."""
    account_users = materialize(
        ledger.select(F.col("sender_code").alias("receiver_code"), "entity_id")
        .distinct()
        .groupBy("receiver_code")
        .agg(F.count("*").alias("user_count"), F.min("entity_id").alias("a_user"))
    )
    return (
        join_lookup(
            filter_debits(ledger),
            account_users,
            "receiver_code",
            "line_id",
            sampled=filter_debits(lines),
        )
        .filter("user_count > 1 OR a_user != entity_id")
        .select("line_id", "entity_id", "operation_date", *_TRANSFER_MATCH_KEY[:-1])
    )


def _credits_per_entity(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Count credits per match key and entity, for account pairs that have transfers.

    Sender and receiver are swapped and the amount is negated so that credits join to debits.
    """
    pair_key = ["sender_code", "receiver_code"]
    credits = ledger.filter(F.col("amount") < 0).withColumns(
        {
            "sender_code": F.col("receiver_code"),
            "receiver_code": F.col("sender_code"),
            "amount": -F.col("amount"),
            "credit_date": F.col("operation_date"),
        }
    )
    counts = credits.groupBy(*_TRANSFER_MATCH_KEY, "entity_id").agg(
        F.count("*").alias("credits"), F.min("line_id").alias("line_id")
    )
    return join_summary(
        counts, transfers.select(*pair_key).distinct(), pair_key, "left_semi"
    ).select(
        *_TRANSFER_MATCH_KEY, "credits", F.struct("line_id", "entity_id").alias("first")
    )


def _credits_per_day(credits: DataFrame) -> DataFrame:
    """Count credits per match key and keep up to two candidate matches.

    `first` is the credit with the lowest line ID; `second` is the lowest from any other entity.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_TRANSFER_MATCH_KEY).orderBy("first.line_id")
    )
    top_two = credits.withColumn("place", row_number).filter(F.col("place") <= 2)
    second = top_two.filter(F.col("place") > 1).select(
        *_TRANSFER_MATCH_KEY, F.col("first").alias("second")
    )
    return (
        credits.groupBy(*_TRANSFER_MATCH_KEY)
        .agg(F.sum("credits").alias("credits"), F.min("first").alias("first"))
        .join(second, _TRANSFER_MATCH_KEY, "left")
    )
