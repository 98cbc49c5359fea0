"""DataFrame transformations that parse, clean or format columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import format_amount, parse_amount
from tallyhouse.functions.dates import format_date, parse_date, period_start
from tallyhouse.functions.text import (
    bare_tax_id,
    client_address,
    entity_address,
    report_text,
)

Rule = Callable[[str], Column]


def normalize_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse amount strings as decimals; unparseable values become null."""
    return _apply_rule(parse_amount, df, columns)


def normalize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse date strings as dates; unparseable values become null."""
    return _apply_rule(parse_date, df, columns)


def normalize_tax_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip the country prefix from tax ids."""
    return _apply_rule(bare_tax_id, df, columns)


def sanitize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sanitize free text for use in a filing."""
    return _apply_rule(report_text, df, columns)


def format_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format dates for reports."""
    return _apply_rule(format_date, df, columns)


def format_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format amounts for reports."""
    return _apply_rule(format_amount, df, columns)


def add_period_bounds(df: DataFrame, period_column: str = "period") -> DataFrame:
    """Add `date_from` and `date_to`, the period's first and last day; null for invalid periods."""
    return df.withColumn("date_from", period_start(period_column)).withColumn(
        "date_to", F.last_day("date_from")
    )


def add_client_address(addresses: DataFrame) -> DataFrame:
    """Add a single-line `address` column to `addresses`."""
    return addresses.withColumn("address", client_address("city", "street"))


def add_entity_address(entities: DataFrame) -> DataFrame:
    """Add a single-line `address` column to `entities`."""
    return entities.withColumn("address", entity_address())


def _apply_rule(rule: Rule, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: rule(name) for name in columns})
