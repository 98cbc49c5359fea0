"""Built-in queries for the filings requested in `report_requests`.

`data_path` is a warehouse or a folder of exported tables. Files go to the shared scratch folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filings import reader, schema_check, sections, writer
from tallyhouse.filings.figures import Scope
from tallyhouse.operators.balances import closing_balances
from tallyhouse.operators.requests import get_requested_filings
from tallyhouse.operators.totals import get_max_sender_account
from tallyhouse.plans.filing import file_months
from tallyhouse.schemas import FILED_MONEY, MONTH_KEY
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import open_tables

# A fixed creation timestamp keeps the generated documents deterministic.
CREATED_AT = datetime.fromisoformat("2024-10-01T06:00:00.125")


def xml_header(
    spark: SparkSession, data_path: str, created_at: datetime = CREATED_AT
) -> DataFrame:
    """Build the XML header for each requested filing.

    It contains the form metadata, creation time, month's date range and entity's tax office.
    """
    tables = open_tables(spark, data_path)
    return sections.xml_header(
        _get_requested_targets(tables), tables["entities"], created_at
    ).select(
        *MONTH_KEY,
        "date_from",
        "date_to",
        "office_code",
        F.col("heading_xml").alias("xml"),
    )


def xml_entity(spark: SparkSession, data_path: str) -> DataFrame:
    """Build the identity and address section for each entity."""
    return sections.xml_entity(open_tables(spark, data_path)["entities"]).select(
        "entity_id", "bare_tax_id", "full_name", F.col("entity_xml").alias("xml")
    )


def xml_account_balances(spark: SparkSession, data_path: str) -> DataFrame:
    """Build the account and balance sections for each entity, in cumulative scope."""
    tables = open_tables(spark, data_path)
    balances = closing_balances(tables["balances"], tables.month_totals())
    return sections.xml_account_balances(
        tables["entities"], balances, get_max_sender_account(tables)
    )


def xml_lines(spark: SparkSession, data_path: str) -> DataFrame:
    """Build the XML element for each reportable line, with its position in the filing."""
    return sections.xml_lines(open_tables(spark, data_path)).select(
        "line_id", *MONTH_KEY, "line_position", "amount_text", "xml"
    )


def xml_control(spark: SparkSession, data_path: str) -> DataFrame:
    """Build the control totals section for each requested filing, in cumulative scope."""
    tables = open_tables(spark, data_path)
    return sections.xml_control(_get_requested_targets(tables), tables)


def assemble_filings(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the requested filings as rows of XML fragments with sort keys, instead of files."""
    tables = open_tables(spark, data_path)
    _, fragments = writer.assemble_filings(
        _get_requested_targets(tables),
        tables,
        CREATED_AT,
        Scope.CUMULATIVE,
        in_parts=False,
    )
    return fragments.select(
        *MONTH_KEY, *writer.FRAGMENT_ORDER, writer.fragment_xml().alias("xml")
    )


def generate_filings(spark: SparkSession, data_path: str) -> DataFrame:
    """Write the requested filings in cumulative scope and summarize their contents.

    Returns one row per file. Values are read back from the file, so they match what would be
    submitted.
    """
    output_dir = _write_requested(spark, data_path, Scope.CUMULATIVE)
    return reader.summarize_filings(spark, output_dir).select(
        *MONTH_KEY,
        "file_path",
        "account_no",
        "closing",
        "line_elements",
        "control_count",
        "lines_total",
        "debit_total",
    )


def generate_monthly_filings(spark: SparkSession, data_path: str) -> DataFrame:
    """Write the requested filings in monthly scope and summarize their contents.

    The account, balances and totals come from each filing's own entity and month.
    """
    output_dir = _write_requested(spark, data_path, Scope.MONTHLY)
    return reader.summarize_filings(spark, output_dir).select(
        *MONTH_KEY,
        "file_path",
        "account_no",
        "opening",
        "closing",
        "line_elements",
        F.col("debit_total").cast(FILED_MONEY),
        F.col("credit_total").cast(FILED_MONEY),
    )


def read_back_filings(spark: SparkSession, data_path: str) -> DataFrame:
    """Write the requested filings and read every line back from the files.

    Compare the result with `detail_view` to verify that the filings match the stored data.
    """
    output_dir = _write_requested(spark, data_path, Scope.CUMULATIVE)
    return reader.read_filed_lines(spark, output_dir).drop("correction_no")


def validate_filing_schema(spark: SparkSession, data_path: str) -> DataFrame:
    """Write the requested filings and validate each file against the bundled XML schema.

    Returns one row per file with its invalid sections and any warnings, so they can be fixed
    before submission.
    """
    output_dir = _write_requested(spark, data_path, Scope.CUMULATIVE)
    return schema_check.validate_filings(spark, output_dir).drop("correction_no")


def _get_requested_targets(tables: Tables) -> DataFrame:
    return get_requested_filings(tables["report_requests"], tables["entities"])


def _write_requested(spark: SparkSession, data_path: str, scope: Scope) -> str:
    requests = open_tables(spark, data_path)["report_requests"]
    output_dir = new_scratch_path(spark, "filings")
    file_months(spark, data_path, requests, CREATED_AT, output_dir, scope)
    return output_dir
