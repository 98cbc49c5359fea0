"""Column expressions for dates in source formats and for periods (months in `yyyyMM` format)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, to_column

# Years must be 1753 or later. In year-first formats they must also be below 4000.
_YEAR = r"(?=175[3-9]|17[6-9]|1[89]|[2-9])\d{4}"
_LEADING_YEAR = rf"(?=[1-3]){_YEAR}"

_DATE_PATTERNS = (
    rf"({_LEADING_YEAR})(\d\d)(\d\d)",
    rf"({_LEADING_YEAR})[-./](\d\d)[-./](\d\d?)",
    rf"(\d\d?)[-./](\d\d?)[-./]({_YEAR})",
)
# Unmatched capture groups are empty, so one replacement string handles all three formats.
# Any other input matches the catch-all branch and becomes `--`, which casts to null.
_ANY_DATE_PATTERN = rf"(?s)^(?:(?:{'|'.join(_DATE_PATTERNS)}) *|.*)\z"
_ISO_DATE_REPLACEMENT = "$1$4$9-$2$5$8-$3$6$7"

_PERIOD_PATTERN = rf"^{_YEAR}(?:0[1-9]|1[0-2])\z"
_DATE_FIELD_WIDTH = 10


def parse_date(text: ColumnOrName) -> Column:
    """Parse `20240304`, `2024-03-04` or `4.3.2024` (never month first); otherwise return null."""
    truncated = F.substring(text, 1, _DATE_FIELD_WIDTH)
    return F.regexp_replace(
        truncated, _ANY_DATE_PATTERN, _ISO_DATE_REPLACEMENT
    ).try_cast("date")


def format_date(date: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM-dd`, preserving nulls."""
    return to_column(date).cast("string")


def is_period(text: ColumnOrName) -> Column:
    """Check whether the text is a valid `yyyyMM` period."""
    return to_column(text).rlike(_PERIOD_PATTERN)


def period_start(period: ColumnOrName) -> Column:
    """Return the first day of a period, or null if the period is invalid."""
    iso_month = F.concat_ws("-", F.substring(period, 1, 4), F.substring(period, 5, 2))
    return F.when(is_period(period), iso_month.try_cast("date"))


def month_number(date: ColumnOrName) -> Column:
    """Return a date's month index, which is consecutive across year boundaries."""
    return F.year(date) * 12 + F.month(date) - 1


def month_number_to_period(month_index: ColumnOrName) -> Column:
    """Convert a `month_number` index to a `yyyyMM` period."""
    month_index = to_column(month_index)
    return F.lpad(
        (F.floor(month_index / 12) * 100 + month_index % 12 + 1).cast("string"), 6, "0"
    )


def to_period(date: ColumnOrName) -> Column:
    """Return the period of a date or local timestamp, independent of the session time zone."""
    return month_number_to_period(month_number(date))
