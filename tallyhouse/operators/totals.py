"""Control totals and the account numbers reported in filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    turnover_rollup_aggregates,
    net_amount,
    zero_if_null,
    turnover_aggregates,
)
from tallyhouse.operators.ledger import join_statements
from tallyhouse.operators.skew import join_lookup
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.sources.tables import Tables


def control_totals(tables: Tables) -> DataFrame:
    """Return counts and sums for every stored month, with the entity's total over all months.

    `control_count` is the number of lines reported in the month's filing: those whose entity,
    client and receiver account are known. The sums cover all lines.
    """
    receivers = _build_flag_lookup("receiver_code", tables["accounts"], "code")
    statement_totals = (
        join_lookup(
            tables["posted_lines"], receivers, "receiver_code", "line_id", "left"
        )
        .groupBy("statement_id")
        .agg(*turnover_aggregates(), F.count("known_receiver_code").alias("listable"))
    )
    statements = tables["posted_statements"].join(
        statement_totals, "statement_id", "left"
    )
    statements = _flag_known(
        statements, "client_id", tables["client_register"], "client_id"
    )
    monthly_totals = statements.groupBy(*MONTH_KEY).agg(
        *turnover_rollup_aggregates(),
        F.sum(F.when(F.col("known_client_id"), F.col("listable"))).alias("listable"),
    )
    reportable_count = F.when(F.col("known_entity_id"), F.col("listable"))
    entity_window = Window.partitionBy("entity_id")
    return _flag_known(
        monthly_totals, "entity_id", tables["entities"], "entity_id"
    ).select(
        *MONTH_KEY,
        "line_count",
        F.coalesce(reportable_count, F.lit(0)).alias("control_count"),
        F.col("debits").alias("month_debits"),
        F.col("credits").alias("month_credits"),
        zero_if_null(F.sum(net_amount()).over(entity_window)).alias("all_period_total"),
    )


def get_max_sender_account(tables: Tables) -> Column:
    """Return the maximum sender account number across all stored lines, as a scalar subquery."""
    return (
        _with_sender_account_no(tables.sender_codes(), tables)
        .agg(F.max("account_no"))
        .scalar()
    )


def month_accounts(tables: Tables) -> DataFrame:
    """Return the maximum sender `account_no` for each month that has a known sender."""
    statement_senders = (
        tables["posted_lines"].select("statement_id", "sender_code").distinct()
    )
    month_senders = join_statements(
        statement_senders, tables["posted_statements"]
    ).select(*MONTH_KEY, "sender_code")
    return (
        _with_sender_account_no(month_senders.distinct(), tables)
        .groupBy(*MONTH_KEY)
        .agg(F.max("account_no").alias("account_no"))
    )


def get_reporting_accounts(targets: DataFrame, tables: Tables) -> DataFrame:
    """Return each filing's cumulative-scope account, its monthly account and an `is_own` flag.

    The cumulative-scope account is the global maximum, so an entity uses it (`is_own`) if and only
    if it is also that entity's maximum.
    """
    months = (
        month_accounts(tables)
        .withColumnRenamed("account_no", "filing_account_no")
        .join(targets.withColumn("is_target", F.lit(True)), MONTH_KEY, "full")
        .withColumn(
            "greatest", F.max("filing_account_no").over(Window.partitionBy("entity_id"))
        )
    )
    is_own = F.coalesce(F.col("greatest") == F.col("account_no"), F.lit(False))
    return (
        months.filter("is_target")
        .withColumn("account_no", get_max_sender_account(tables))
        .select(*MONTH_KEY, "account_no", "filing_account_no", is_own.alias("is_own"))
    )


def _with_sender_account_no(df: DataFrame, tables: Tables) -> DataFrame:
    return df.join(
        tables["accounts"].withColumnRenamed("code", "sender_code"), "sender_code"
    )


def _flag_known(
    df: DataFrame, name: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Add `known_<name>`: true if the value exists in the lookup table, otherwise null."""
    return df.join(_build_flag_lookup(name, lookup, lookup_key), name, "left")


def _build_flag_lookup(name: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    return lookup.select(
        F.col(lookup_key).alias(name), F.lit(True).alias(f"known_{name}")
    )
