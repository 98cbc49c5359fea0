"""Compute the account number, balances and totals reported in a filing."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import balance_after, format_amount, zero_if_null
from tallyhouse.operators.balances import roll_forward_balances
from tallyhouse.operators.ledger import compute_entity_totals
from tallyhouse.operators.totals import month_accounts, get_max_sender_account
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Tables


class Scope(Enum):
    """The aggregation scope of a filing's figures.

    CUMULATIVE is the established format, designed for a single company. Totals and the closing
    balance cover all of the entity's months, credits are netted against debits, the account is the
    maximum sender account across all entities, and rows are labelled with their statement number.

    MONTHLY computes every figure from the filing's own entity and month, and numbers rows from 1.
    Use it when the tables contain more than one company.
    """

    CUMULATIVE = "cumulative"
    MONTHLY = "monthly"


@dataclass(frozen=True)
class Figures:
    """Totals (one row per filing) and balances (one row per section, zero or more per filing)."""

    totals: DataFrame
    balances: DataFrame


def filing_figures(targets: DataFrame, tables: Tables, scope: Scope) -> Figures:
    """Compute totals and balances for the filings in `targets`, preserving its columns in both."""
    if scope is Scope.MONTHLY:
        return _monthly_figures(targets, tables)
    cumulative = with_cumulative_totals(targets, tables.month_totals())
    totals = materialize(
        cumulative.withColumn("account_no", get_max_sender_account(tables))
    )
    balances = totals.join(tables["balances"], "entity_id").withColumn(
        "closing", balance_after("opening", "all_period_total")
    )
    return Figures(totals, balances)


def with_cumulative_totals(targets: DataFrame, month_totals: DataFrame) -> DataFrame:
    """Add the entity's `all_period_total`, its formatted value `debit_total`, and `credit_total`.

    Credits are netted against debits in this scope, so `credit_total` is always `0`.
    """
    return targets.join(
        compute_entity_totals(month_totals), "entity_id", "left"
    ).withColumns(
        {
            "debit_total": format_amount(zero_if_null("all_period_total")),
            "credit_total": F.lit("0"),
        }
    )


def control_count(targets: DataFrame, reportable_lines: DataFrame) -> DataFrame:
    """Add `row_count`, the number of reportable lines in each filing."""
    counts = reportable_lines.groupBy(*MONTH_KEY).agg(F.count("*").alias("row_count"))
    return targets.join(counts, MONTH_KEY, "left").fillna(0, "row_count")


def _monthly_figures(targets: DataFrame, tables: Tables) -> Figures:
    month_totals = tables.month_totals().unionByName(targets, allowMissingColumns=True)
    monthly_balances = roll_forward_balances(tables["balances"], month_totals)
    figures = materialize(
        targets.join(monthly_balances, MONTH_KEY)
        .join(month_accounts(tables.of_months(targets)), MONTH_KEY, "left")
        .select(
            *targets.columns,
            "account_no",
            "opening",
            "closing",
            format_amount("debits").alias("debit_total"),
            format_amount("credits").alias("credit_total"),
        )
    )
    return Figures(figures, figures.filter(F.col("opening").isNotNull()))
