"""Parses, classifies, aggregates and formats monetary amounts, using exact decimals throughout.

A positive amount is a debit (outflow) and a negative amount is a credit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, to_column
from tallyhouse.schemas import MONEY, MONEY_TOTAL

HOME_CURRENCY = "PLN"
UNKNOWN_CURRENCY = "unknown"
TURNOVER_COLUMNS = ["line_count", "debits", "credits"]

# A plain cast would also accept exponents, non-ASCII digits and surrounding control characters.
_NON_NUMERIC_PATTERN = "[^0-9 +,.-]"
# The uppercase home currency symbol, with and without its diacritic.
_HOME_CURRENCY_SYMBOLS = ("ZŁ", "ZL")


def currency_code(text: ColumnOrName) -> Column:
    """Normalize a currency code or home currency symbol to an uppercase code; blank is unknown."""
    code = F.upper(F.trim(text))
    mapped = F.when(code.isin(*_HOME_CURRENCY_SYMBOLS), HOME_CURRENCY).when(
        code == "", UNKNOWN_CURRENCY
    )
    return mapped.otherwise(code)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse amounts like `1 234,56`, `1,234.56` or `1.234,56`, returning null for invalid input.

    Commas followed by a dot are thousands separators. Otherwise a comma is the decimal separator.
    """
    text = to_column(text)
    comma = F.lit(",")
    dot = F.lit(".")
    with_decimal_dot = (
        F.when(text.rlike(_NON_NUMERIC_PATTERN), None)
        .when(~text.contains(comma), text)
        .when(
            F.position(dot, text, F.position(comma, text)) > 0, F.replace(text, comma)
        )
        .otherwise(F.replace(F.replace(text, dot), comma, dot))
    )
    return F.replace(with_decimal_dot, F.lit(" ")).try_cast(MONEY)


def format_amount(amount: ColumnOrName) -> Column:
    """Format as `1234.56`, rounding half away from zero. Null becomes an empty string."""
    return F.coalesce(F.round(amount, 2).cast("string"), F.lit(""))


def debit(amount: ColumnOrName) -> Column:
    """Return the amount if it is a debit, otherwise null."""
    return F.when(to_column(amount) > 0, to_column(amount))


def credit(amount: ColumnOrName) -> Column:
    """Return the absolute amount if it is a credit, otherwise null."""
    return F.when(to_column(amount) < 0, -to_column(amount))


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with zero and cast to `MONEY_TOTAL`."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts exactly, returning zero if there are no rows."""
    return zero_if_null(F.sum(amount))


def balance_after(opening: ColumnOrName, net_outflow: ColumnOrName) -> Column:
    """Subtract the signed `net_outflow` from the opening balance; null if `opening` is null."""
    return (to_column(opening) - zero_if_null(net_outflow)).cast(MONEY_TOTAL)


def turnover_aggregates() -> list[Column]:
    """Return expressions that aggregate lines into `line_count`, `debits` and `credits`."""
    return [
        F.count("*").alias("line_count"),
        total(debit("amount")).alias("debits"),
        total(credit("amount")).alias("credits"),
    ]


def turnover_rollup_aggregates() -> list[Column]:
    """Return expressions that roll up rows produced by `turnover_aggregates`."""
    return [
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        total("debits").alias("debits"),
        total("credits").alias("credits"),
    ]


def net_amount() -> Column:
    """Return debits minus credits for a row produced by `turnover_aggregates`."""
    return (F.col("debits") - F.col("credits")).cast(MONEY_TOTAL)
