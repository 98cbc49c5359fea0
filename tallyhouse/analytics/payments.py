"""Audit tests on single payments. Each takes the ledger: lines with their statement's entity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import HOME_CURRENCY, currency_code, total
from tallyhouse.functions.dates import month_number, month_number_to_period
from tallyhouse.operators.skew import join_summary, running_total
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.scratch import materialize

_PAYEE_KEY = ["entity_id", "receiver_code", "currency"]


def filter_debits(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("amount") > 0)


def duplicate_payments(ledger: DataFrame) -> DataFrame:
    """Debits that repeat an earlier one of their entity in payee, amount, date and description."""
    payment = [*_PAYEE_KEY, "amount", "operation_date", "description"]
    debits = filter_debits(ledger)
    # Written out, the repeats have a known size. When they are few, lines are shuffled only once.
    repeated = materialize(
        debits.groupBy(*payment)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("copy_count"))
        .filter(F.col("copy_count") > 1)
    )
    return (
        debits.join(repeated, payment)
        .filter(F.col("line_id") > F.col("first_line_id"))
        .select("line_id", "first_line_id", "entity_id", "amount", "copy_count")
    )


def recurring_payments(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of consecutive months in which an entity paid the same amount to the same account."""
    series = [*_PAYEE_KEY, "amount"]
    month = month_number("operation_date").alias("month")
    months = filter_debits(ledger).groupBy(*series, month).count()
    # Within a run of months, the month and its place in the series advance together.
    run = F.col("month") - F.row_number().over(
        Window.partitionBy(*series).orderBy("month")
    )
    return (
        months.withColumn("run", run)
        .groupBy(*series, "run")
        .agg(
            month_number_to_period(F.min("month")).alias("first_month"),
            month_number_to_period(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("count").alias("line_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("run")
    )


def split_payments(ledger: DataFrame, limit: int = 15_000) -> DataFrame:
    """Days on which an entity paid one account `limit` or more in debits that each stay below it.

    That is how a payment is taken past an approval or reporting limit. Only the home currency
    counts, however it is spelled, because the limit is stated in it.
    """
    is_below = (currency_code("currency") == HOME_CURRENCY) & (F.col("amount") < limit)
    return (
        filter_debits(ledger)
        .filter(is_below)
        .groupBy("entity_id", "receiver_code", "operation_date")
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("total_amount"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("total_amount") >= limit)
    )


def first_digit_test(ledger: DataFrame) -> DataFrame:
    """How far the first digits of each entity's amounts of 10 or more are from Benford's law.

    Invented amounts tend to miss it. `mean_deviation` is the mean gap between the nine digits'
    shares and the expected ones; a `chi_square` above 20.1 happens by chance once in a hundred.
    """
    size = F.abs("amount")
    first_digit = F.substring(size.cast("string"), 1, 1).cast("int").alias("digit")
    counts = (
        ledger.filter(size >= 10)
        .groupBy("entity_id", first_digit)
        .count()
        .groupBy("entity_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.map_from_entries(F.collect_list(F.struct("digit", "count"))).alias(
                "per_digit"
            ),
        )
    )
    expected = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
    gaps = {
        digit: F.zeroifnull(F.col("per_digit")[digit]) / F.col("line_count") - share
        for digit, share in expected.items()
    }
    squares = sum(gap * gap / expected[digit] for digit, gap in gaps.items())
    by_gap = (F.struct(gap, F.lit(digit).alias("digit")) for digit, gap in gaps.items())
    return counts.select(
        "entity_id",
        "line_count",
        F.round(sum(map(F.abs, gaps.values())) / len(gaps), 6).alias("mean_deviation"),
        F.round(squares * F.col("line_count"), 2).alias("chi_square"),
        F.greatest(*by_gap)["digit"].alias("most_excess_digit"),
    )


def unusual_amounts(
    ledger: DataFrame, factor: int = 10, min_group: int = 8
) -> DataFrame:
    """Debits above `factor` times the exact median of what their entity pays that account.

    The median is read off a running count of the distinct amounts, so no task holds a group.
    """
    debits = filter_debits(ledger)
    amounts = materialize(
        debits.groupBy(*_PAYEE_KEY, F.col("amount").alias("median_amount")).count()
    )
    counted = running_total(amounts, "up_to", "count", _PAYEE_KEY, ["median_amount"])
    groups = (
        amounts.groupBy(*_PAYEE_KEY)
        .agg(
            F.sum("count").alias("group_size"), F.max("median_amount").alias("greatest")
        )
        .filter(F.col("group_size") >= min_group)
    )
    middle = F.expr("(group_size + 1) div 2")
    threshold = F.col("median_amount") * factor
    medians = materialize(
        join_summary(counted, groups, _PAYEE_KEY)
        .filter((F.col("up_to") - F.col("count") < middle) & (middle <= F.col("up_to")))
        .filter(F.col("greatest") > threshold)
    )
    return (
        debits.join(medians, _PAYEE_KEY)
        .filter(F.col("amount") > threshold)
        .select("line_id", *_PAYEE_KEY, "amount", "median_amount", "group_size")
    )


def audit_sample(
    ledger: DataFrame, interval: int = 100_000, start: int = 50_000
) -> DataFrame:
    """A monetary-unit sample: the lines in which a selection point falls.

    Each entity's absolute amounts are laid end to end per currency, in date order. The first point
    is at `start`, which is above 0 and at most `interval`, and the others follow every `interval`.
    """
    if not 0 < start <= interval:
        raise ValueError("The first selection point must lie within the first interval")
    shown = ["line_id", "entity_id", "currency", "amount"]
    lines = running_total(
        materialize(ledger.select(*shown, "operation_date")),
        "running_total",
        F.abs("amount"),
        ["entity_id", "currency"],
        ["operation_date", "line_id"],
    ).withColumn("running_total", F.col("running_total").cast(MONEY_TOTAL))
    reach = f"running_total + {interval - start}"
    hits = F.expr(f"({reach}) div {interval} - ({reach} - abs(amount)) div {interval}")
    return lines.select(*shown, "running_total", hits.alias("hit_count")).filter(
        "hit_count > 0"
    )
