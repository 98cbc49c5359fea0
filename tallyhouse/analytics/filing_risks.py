"""Data quality checks for filing errors that load validation does not catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    HOME_CURRENCY,
    currency_code,
    turnover_aggregates,
)
from tallyhouse.functions.columns import evaluate_once
from tallyhouse.functions.text import bare_tax_id
from tallyhouse.operators.views import get_reportable_lines
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.sources.tables import Tables

# Weights for a Polish tax ID's first nine digits. The weighted sum modulo 11 is the check digit.
_TAX_ID_WEIGHTS = (6, 5, 7, 2, 3, 4, 5, 6, 7)
# Numeric encoding of the country code PL, used in the IBAN (ISO 13616) checksum.
_COUNTRY_DIGITS = "2521"


def check_identifiers(entities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find invalid tax IDs and account numbers that would appear in filings.

    `problem` is `bad_format`, or `bad_check_digit` for a well-formed identifier that fails its
    checksum, most likely because of a typo.
    """
    tax_ids = entities.select(
        F.lit("entities").alias("table_name"),
        F.col("entity_id").alias("row_key"),
        evaluate_once(bare_tax_id("tax_id")).alias("identifier"),
    )
    account_numbers = accounts.select(
        F.lit("accounts"), "code", F.col("account_no").alias("identifier")
    )
    return (
        tax_ids.withColumn(
            "problem", _classify_identifier_problem(10, _has_valid_tax_id_checksum())
        )
        .union(
            account_numbers.withColumn(
                "problem",
                _classify_identifier_problem(26, _has_valid_account_checksum()),
            )
        )
        .dropna(subset="problem")
    )


def foreign_currency_lines(filings: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate reportable foreign-currency lines by filing and currency.

    A filing declares one currency and does not convert amounts, so these would be misread as home
    currency. Lines with no currency could be in any currency and are reported as `unknown`.
    """
    filing_tables = tables.of_months(filings)
    lines = filing_tables["posted_lines"].withColumn(
        "currency", currency_code("currency")
    )
    foreign_tables = filing_tables.replacing(
        posted_lines=lines.filter(F.col("currency") != HOME_CURRENCY)
    )
    return (
        get_reportable_lines(foreign_tables)
        .groupBy(*MONTH_KEY, "currency")
        .agg(*turnover_aggregates())
    )


def _classify_identifier_problem(num_digits: int, has_valid_checksum: Column) -> Column:
    has_valid_format = F.col("identifier").rlike(rf"^\d{{{num_digits}}}\z")
    return F.when(~has_valid_format, "bad_format").when(
        ~has_valid_checksum, "bad_check_digit"
    )


def _has_valid_tax_id_checksum() -> Column:
    characters = (F.substring("identifier", position, 1) for position in range(1, 11))
    *digits, check_digit = (F.ascii(character) - ord("0") for character in characters)
    weighted_sum = sum(
        weight * digit for weight, digit in zip(_TAX_ID_WEIGHTS, digits, strict=True)
    )
    return weighted_sum % 11 == check_digit


def _has_valid_account_checksum() -> Column:
    check_digits = F.substring("identifier", 1, 2)
    account = F.substring("identifier", 3, 24)
    rearranged = F.concat(account, F.lit(_COUNTRY_DIGITS), check_digits)
    return rearranged.try_cast("decimal(30,0)") % 97 == 1
