"""Reads written filings back from the XML files alone.

Files are split after each line element and the fragments are parsed independently, so a large
filing is read in parallel across tasks. Parsing does not depend on indentation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filings import layout
from tallyhouse.functions.columns import evaluate_once
from tallyhouse.functions.xml import end_tag
from tallyhouse.schemas import FILED_MONEY, MONEY_TOTAL
from tallyhouse.sources.text_files import decode_path, read_records

_XML_READ_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "mode": "FAILFAST",
}
_LINE_START = f"<{layout.LINE}"


class CorruptFilingError(ValueError):
    """A filing's control count is missing or differs from its number of line elements."""


def scan_fragments(
    spark: SparkSession, folder: str, numbered: bool = True
) -> DataFrame:
    """Read the filings under `folder` as fragments, each ending in at most one line element.

    Returns `file_path`, `record_no` (if `numbered`), the fragment's `text`, and two flags:
    `has_line` if it contains a line element, and `is_line` if it contains only that element, which
    is true of every fragment except a file's first and last.
    """
    line_end = end_tag(layout.LINE)
    records = read_records(
        spark, [folder], layout.FILE_PATTERN, line_end, numbered=numbered
    )
    text = F.col("content").cast("string")
    with_end_tag = F.when(F.col("has_line"), F.concat(text, F.lit(line_end)))
    return (
        records.withColumn("is_line", text.rlike(rf"^\s*{_LINE_START}"))
        .withColumn("has_line", F.col("is_line") | text.contains(_LINE_START))
        .withColumn("text", with_end_tag.otherwise(text))
    )


def extract_line_element() -> Column:
    """Extract a fragment's line element, or null if it has none."""
    from_line_start = F.substr("text", F.instr("text", _LINE_START))
    return F.when(F.col("is_line"), F.col("text")).when(
        F.col("has_line"), from_line_start
    )


def extract_sections(tag: str) -> Column:
    """Extract a fragment's `tag` elements as an array, or null for a line-only fragment."""
    nested_end = rf"(?:\s*{end_tag(tag)})?"
    pattern = rf"(?s)<{tag}(?:\s[^>]*?)?(?:/>|>.*?{end_tag(tag)}{nested_end})"
    return F.when(~F.col("is_line"), F.regexp_extract_all("text", F.lit(pattern), 0))


def uri_to_path(uri_col: str) -> Column:
    """Convert a column of file URIs from a scan to the path format that the writer returns."""
    return F.regexp_replace(decode_path(uri_col), "^file:/+", "/")


def summarize_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's declared values with the actual count and sum of its line elements.

    If a file has multiple balance sections, the maximum opening and closing are returned.
    """
    return _summarize_fragments(scan_fragments(spark, folder, numbered=False))


def read_filed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per line element, with its position in the document.

    Raises `CorruptFilingError` unless every file's line count matches its control count.
    """
    fragments = scan_fragments(spark, folder)
    corrupt_files = _summarize_fragments(fragments).filter(
        "NOT control_count <=> line_elements"
    )
    if mismatch := corrupt_files.select(
        "file_path", "control_count", "line_elements"
    ).first():
        raise CorruptFilingError("{} states {} lines but has {}".format(*mismatch))
    return (
        fragments.filter("has_line")
        .withColumn("line", _parse_leaves(extract_line_element(), layout.LINE_LEAVES))
        .select(
            *layout.parse_filing_key("file_path"),
            (F.col("record_no") + 1).alias("line_position"),
            F.col("line.row_label").alias("statement_no"),
            F.col("line.operation_date").cast("date").alias("operation_date"),
            "line.client_name",
            "line.description",
            F.col("line.amount_text").cast(FILED_MONEY).alias("amount"),
            "line.account_no",
        )
    )


def _summarize_fragments(fragments: DataFrame) -> DataFrame:
    declared_values = {
        "account_no": _max_leaf_value(
            layout.ACCOUNT, layout.ACCOUNT_LEAVES, "account_no"
        ),
        "opening": _max_leaf_value(
            layout.BALANCES, layout.BALANCE_LEAVES, "opening", MONEY_TOTAL
        ),
        "closing": _max_leaf_value(
            layout.BALANCES, layout.BALANCE_LEAVES, "closing", MONEY_TOTAL
        ),
        "control_count": _max_leaf_value(
            layout.CONTROL, layout.CONTROL_LEAVES, "row_count", "bigint"
        ),
        "debit_total": _max_leaf_value(
            layout.CONTROL, layout.CONTROL_LEAVES, "debit_total"
        ),
        "credit_total": _max_leaf_value(
            layout.CONTROL, layout.CONTROL_LEAVES, "credit_total"
        ),
    }
    # Amounts need no unescaping, so use a regex to avoid the cost of an XML parser.
    amount = F.regexp_extract("text", f"<{layout.LINE_AMOUNT}[^>]*>([^<]*)", 1)
    values = F.struct(
        F.when(F.col("has_line"), amount.cast(FILED_MONEY)).alias("amount"),
        *(value.alias(name) for name, value in declared_values.items()),
    )
    return (
        fragments.select("file_path", "has_line", evaluate_once(values).alias("found"))
        .groupBy("file_path")
        .agg(
            *(F.max(f"found.{name}").alias(name) for name in declared_values),
            F.count_if("has_line").alias("line_elements"),
            F.zeroifnull(F.sum("found.amount")).cast(FILED_MONEY).alias("lines_total"),
        )
        .select(*layout.parse_filing_key("file_path"), "*")
        .withColumn("file_path", uri_to_path("file_path"))
    )


def _parse_leaves(xml: Column, leaves: Mapping[str, str]) -> Column:
    """Parse an element's leaves into a struct of untrimmed strings, keyed by column name."""
    schema = ", ".join(f"`{tag}` string" for tag in leaves)
    renamed_fields = ", ".join(f"{name}: string" for name in leaves.values())
    return F.from_xml(xml, schema, _XML_READ_OPTIONS).cast(f"struct<{renamed_fields}>")


def _max_leaf_value(
    tag: str, leaves: Mapping[str, str], field: str, dtype: str = "string"
) -> Column:
    """Return the maximum value of one leaf across a fragment's `tag` sections."""
    sections = extract_sections(tag)
    return F.array_max(
        F.transform(sections, lambda xml: _parse_leaves(xml, leaves)[field].cast(dtype))
    )
