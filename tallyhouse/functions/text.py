"""Column expressions for normalizing keys, tax IDs, free text and postal addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, to_column

REPORT_TEXT_WIDTH = 255
CLIENT_ADDRESS_WIDTH = 100
STREET_SEPARATOR = ",ul."

_COUNTRY_PREFIX = r"(?s)^[\p{IsLatin}&&\p{L}]."


def fold(text: ColumnOrName) -> Column:
    """Normalize source text for comparison by uppercasing it and trimming trailing spaces."""
    return F.upper(F.rtrim(text))


def normalize_columns(*names: str) -> list[Column]:
    """Apply `fold` to each column, preserving its name."""
    return [fold(name).alias(name) for name in names]


def bare_tax_id(tax_id: ColumnOrName) -> Column:
    """Strip a tax ID's two-character country prefix. Values under three characters are unchanged."""
    trimmed = F.rtrim(tax_id)
    return F.when(F.length(trimmed) < 3, to_column(tax_id)).otherwise(
        F.regexp_replace(trimmed, _COUNTRY_PREFIX, "")
    )


def report_text(text: ColumnOrName) -> Column:
    """Sanitize text for filings: no markup or path characters, maximum length 255, never null."""
    trimmed = F.trim(F.substring(text, 1, REPORT_TEXT_WIDTH + 1))
    single_line = F.replace(trimmed, F.lit("\\n"), F.lit(" "))
    sanitized = F.replace(
        F.regexp_replace(single_line, r"[<>:\\]", "?"), F.lit("/"), F.lit("!")
    )
    return F.coalesce(F.rtrim(F.substring(sanitized, 1, REPORT_TEXT_WIDTH)), F.lit(""))


def client_address(city: ColumnOrName, street: ColumnOrName) -> Column:
    """Format a client's address as a single line, as stored in the register."""
    address = F.concat(F.trim(city), F.lit(STREET_SEPARATOR), street)
    return F.substring(address, 1, CLIENT_ADDRESS_WIDTH)


def entity_address() -> Column:
    """Format the address of an `entities` row as a single line, omitting a blank flat number."""
    flat_suffix = F.when(
        F.trim("flat_no") != "", F.concat(F.lit(" m: "), "flat_no")
    ).otherwise("")
    return F.format_string(
        "%s %s,%s %s%s", "postcode", "city", "street", "house_no", flat_suffix
    )
