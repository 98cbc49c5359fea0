"""Tabular reports for filings, using the column names that downstream consumers expect.

A line is reported only if its statement, client, entity and the account shown (sender or receiver)
all exist. Use `Tables.of_months` to restrict a report to specific filings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import format_amount
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import format_date
from tallyhouse.functions.text import entity_address
from tallyhouse.operators.ledger import join_statements
from tallyhouse.operators.skew import join_lookup
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.sources.tables import Tables

# A filing's lines are sorted by statement number (as a string), then by load order.
FILING_ORDER = ["statement_no", "line_id"]

_HEADER_COLUMNS = [
    "period",
    "src",
    "bank_sta",
    "bank_no",
    "cust_name",
    "cust_addr",
    "seler_name",
    "seler_addr",
    "iban_no",
]
# Columns of the header report that are the same on every row.
_HEADER_CONSTANTS = {
    "seler_reason": "",
    "bank_type": "WB",
    "corr_reason": "",
    "corr_no": "",
    "corr_period": "",
}
_LOT_SIZE = 32


def header_view(tables: Tables) -> DataFrame:
    """Return the statement, client, company and sender account for each line, in filing order.

    Lines with the same statement and sender account produce identical rows, so they are aggregated
    into chunks, joined and sorted as one row per chunk, and exploded only at the end. Small chunks
    keep the sort's range partitions balanced.
    """
    chunks = (
        tables["posted_lines"]
        .groupBy(
            "statement_id",
            "sender_code",
            F.expr(f"line_id div {_LOT_SIZE}").alias("lot"),
        )
        .agg(F.count("*").cast("int").alias("copies"))
    )
    return (
        _build_headers(chunks, tables)
        .orderBy("src", "period", "bank_no", "lot")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
        .select(*_header_columns())
    )


def header_view_distinct(tables: Tables) -> DataFrame:
    """Return the header report deduplicated by statement and sender account, without constants."""
    senders = tables["posted_lines"].select("statement_id", "sender_code").distinct()
    return _build_headers(senders, tables).select(*_HEADER_COLUMNS).distinct()


def get_reportable_lines(tables: Tables) -> DataFrame:
    """Return the lines reported in filings, with the client name and receiver `account_no`."""
    receivers = tables["accounts"].withColumnRenamed("code", "receiver_code")
    lines = join_statements(tables["posted_lines"], _get_reportable_statements(tables))
    return join_lookup(
        lines, receivers, "receiver_code", "line_id", sampled=tables["posted_lines"]
    )


def detail_view(tables: Tables) -> DataFrame:
    """Return the reportable lines in filing order, with dates and amounts formatted as strings."""
    return (
        get_reportable_lines(tables)
        .orderBy(*MONTH_KEY, *FILING_ORDER)
        .select(*_detail_columns())
    )


def header_rows(tables: Tables) -> DataFrame:
    """Return unsorted `header_view` rows as `report` structs, with their month and sort keys."""
    return _build_headers(tables["posted_lines"], tables).select(
        *(F.col("src").alias("entity_id"), "period"),
        *(F.col("bank_no").alias("statement_no"), "line_id"),
        F.struct(*_header_columns()).alias("report"),
    )


def detail_rows(tables: Tables) -> DataFrame:
    """Return unsorted `detail_view` rows as `report` structs, with their month and sort keys."""
    report = F.struct(*_detail_columns()).alias("report")
    return get_reportable_lines(tables).select(*MONTH_KEY, *FILING_ORDER, report)


def _header_columns() -> list[ColumnOrName]:
    constants = (F.lit(value).alias(name) for name, value in _HEADER_CONSTANTS.items())
    return [*_HEADER_COLUMNS, *constants]


def _detail_columns() -> list[ColumnOrName]:
    return [
        "line_id",
        *MONTH_KEY,
        F.col("statement_id").alias("wb_id"),
        F.col("statement_no").alias("wb_no"),
        F.col("account_no").alias("klient_iban"),
        F.col("description").alias("item_desc"),
        "currency",
        format_date("operation_date").alias("date_operation"),
        format_amount("amount").alias("value"),
        F.col("client_name").alias("kli_name"),
    ]


def _get_reportable_statements(tables: Tables) -> DataFrame:
    clients = tables["client_register"].select("client_id", "client_name", "address")
    entities = tables["entities"].select(
        "entity_id", "entity_name", entity_address().alias("entity_address")
    )
    return (
        tables["posted_statements"]
        .join(clients, "client_id")
        .join(entities, "entity_id")
    )


def _build_headers(lines: DataFrame, tables: Tables) -> DataFrame:
    senders = tables["accounts"].withColumnRenamed("code", "sender_code")
    return (
        join_statements(
            lines.join(senders, "sender_code"), _get_reportable_statements(tables)
        )
        .withColumn("bank_sta", format_date("issued_on"))
        .withColumnsRenamed(
            {
                "entity_id": "src",
                "statement_no": "bank_no",
                "client_name": "cust_name",
                "address": "cust_addr",
                "entity_name": "seler_name",
                "entity_address": "seler_addr",
                "account_no": "iban_no",
            }
        )
    )
