"""Builds the XML sections of a filing. Each section is built for all filings at once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.filings import layout
from tallyhouse.filings.figures import control_count, with_cumulative_totals
from tallyhouse.functions.amounts import format_amount
from tallyhouse.functions.text import bare_tax_id, report_text
from tallyhouse.functions.xml import element, fixed_leaf, leaf, record
from tallyhouse.operators.normalize import add_period_bounds, format_dates
from tallyhouse.operators.skew import add_row_numbers
from tallyhouse.operators.views import FILING_ORDER, get_reportable_lines
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Tables


def xml_header(
    targets: DataFrame, entities: DataFrame, created_at: datetime
) -> DataFrame:
    """Add the period bounds, the entity columns, and the header section as `heading_xml`."""
    is_first_filing = F.col("correction_no") == 0
    purpose = F.when(is_first_filing, layout.PURPOSE_FIRST_FILING).otherwise(
        layout.PURPOSE_CORRECTION
    )
    header = element(
        layout.HEADING,
        fixed_leaf("tns:KodFormularza", layout.FORM_CODE, layout.FORM_ATTRIBUTES),
        fixed_leaf("tns:WariantFormularza", layout.FORM_VARIANT),
        element("tns:CelZlozenia", purpose),
        fixed_leaf(
            "tns:DataWytworzeniaJPK", created_at.isoformat(timespec="milliseconds")
        ),
        leaf("tns:DataOd", "date_from"),
        leaf("tns:DataDo", "date_to"),
        fixed_leaf("tns:DomyslnyKodWaluty", layout.DEFAULT_CURRENCY),
        leaf("tns:KodUrzedu", "office_code"),
    )
    months = format_dates(
        add_period_bounds(with_correction_no(targets)), ["date_from", "date_to"]
    )
    return months.join(entities, "entity_id").withColumn("heading_xml", header)


def with_correction_no(targets: DataFrame) -> DataFrame:
    """Add `correction_no` with a default of 0 (first filing) if the column is missing."""
    if "correction_no" in targets.columns:
        return targets
    return targets.withColumn("correction_no", F.lit(0))


def xml_entity(entities: DataFrame) -> DataFrame:
    """Add `bare_tax_id`, `full_name`, and the identity and address section as `entity_xml`."""
    section = element(
        layout.ENTITY,
        record("tns:IdentyfikatorPodmiotu", layout.IDENTITY_LEAVES),
        record("tns:AdresPodmiotu", layout.ADDRESS_LEAVES),
    )
    identity_cols = {
        "bare_tax_id": bare_tax_id("tax_id"),
        "full_name": report_text("entity_name"),
    }
    return entities.withColumns(identity_cols).withColumn("entity_xml", section)


def account_xml() -> Column:
    """Build the account section from `account_no`."""
    return record(layout.ACCOUNT, layout.ACCOUNT_LEAVES)


def balance_xml() -> Column:
    """Build a balance section from `opening` and `closing`, preserving four decimal places."""
    return record(layout.BALANCES, layout.BALANCE_LEAVES)


def xml_account_balances(
    entities: DataFrame, closing_balances: DataFrame, account_no: Column
) -> DataFrame:
    """Return each entity's account and balance sections, along with their values as strings."""
    balances = closing_balances.select(
        "entity_id",
        F.col("opening").cast("string").alias("opening_text"),
        F.col("closing").cast("string").alias("closing_text"),
        balance_xml().alias("balance_xml"),
    )
    return (
        entities.select("entity_id", account_no.alias("account_no"))
        .join(balances, "entity_id", "left")
        .select(
            "entity_id",
            "account_no",
            "opening_text",
            "closing_text",
            account_xml().alias("account_xml"),
            "balance_xml",
        )
    )


def shown_lines(tables: Tables, filing_key: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Select the reportable lines, materialized because they are also counted and partitioned."""
    output_cols = [
        "operation_date",
        "client_name",
        "description",
        "amount",
        "account_no",
    ]
    return materialize(
        get_reportable_lines(tables).select(*filing_key, *FILING_ORDER, *output_cols)
    )


def with_line_texts(lines: DataFrame, label_col: str) -> DataFrame:
    """Add the columns required by `line_xml`: `amount_text`, and `label_col` as `row_label`."""
    text_cols = {
        "row_label": F.col(label_col).cast("string"),
        "amount_text": format_amount("amount"),
    }
    return lines.withColumns(text_cols)


def line_xml() -> Column:
    """Build the XML element for a line."""
    return record(layout.LINE, layout.LINE_LEAVES)


def xml_lines(tables: Tables) -> DataFrame:
    """Return reportable lines with their cumulative-scope `xml` and per-filing `line_position`."""
    numbered_lines = add_row_numbers(
        shown_lines(tables), "line_position", MONTH_KEY, FILING_ORDER
    )
    return with_line_texts(numbered_lines, "statement_no").withColumn("xml", line_xml())


def control_xml() -> Column:
    """Build the control section from `row_count`, `debit_total` and `credit_total`."""
    return record(layout.CONTROL, layout.CONTROL_LEAVES)


def xml_control(targets: DataFrame, tables: Tables) -> DataFrame:
    """Return each target's three control totals in cumulative scope and their section as `xml`."""
    row_counts = control_count(targets, get_reportable_lines(tables.of_months(targets)))
    totals = with_cumulative_totals(row_counts, tables.month_totals()).drop(
        "all_period_total"
    )
    return totals.withColumn("xml", control_xml())
