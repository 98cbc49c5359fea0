"""Query entry points for the operators. `data_path` is a warehouse or a folder of exported tables.

Queries never modify the input tables. Any writes go to the shared scratch folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import (
    balances,
    checks,
    clients,
    constraints,
    error_log,
    normalize,
    requests,
    statements,
    totals,
    validation,
    views,
)
from tallyhouse.operators.validation import Fault, StagedBatches
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import Tables, write_table
from tallyhouse.sources.warehouse import Warehouse, open_tables

_TAX_ID_COLUMNS = {
    "entities": "tax_id",
    "addresses": "tax_id",
    "raw_headers": "tax_id",
    "raw_lines": "counterparty_tax_id",
}


def normalize_amounts(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the raw and parsed value of each staged amount, flagging parse failures.

    Amount formats vary by sender locale. Unparseable values do not fail the query, so the result
    shows every amount that a load would reject.
    """
    lines = open_tables(spark, data_path)["raw_lines"]
    raw_amounts = lines.select(
        "batch_id", "line_no", F.col("amount").alias("amount_text"), "amount"
    )
    return normalize.normalize_amounts(raw_amounts, ["amount"]).withColumn(
        "rejected", F.isnull("amount")
    )


def normalize_dates(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the raw and parsed value of each staged date field, flagging parse failures.

    The result has one row for each of a header's three dates and for each line's operation date.
    """
    tables = open_tables(spark, data_path)
    date_columns = {
        "raw_headers": statements.HEADER_DATES,
        "raw_lines": ["operation_date"],
    }
    raw_dates = reduce(
        DataFrame.unionByName,
        (
            tables[table].unpivot("batch_id", columns, "column_name", "date_text")
            for table, columns in date_columns.items()
        ),
    ).withColumn("date_value", F.col("date_text"))
    parsed_dates = normalize.normalize_dates(raw_dates, ["date_value"])
    return parsed_dates.withColumn("rejected", F.isnull("date_value"))


def normalize_tax_ids(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each table's distinct raw tax ids with their row counts and unprefixed forms.

    A tax id can appear with or without its country prefix; both map to the form used in filings.
    """
    tables = open_tables(spark, data_path)
    tax_ids = reduce(
        DataFrame.unionByName,
        (
            tables[table].select(
                F.lit(table).alias("table_name"), F.col(column).alias("tax_id")
            )
            for table, column in _TAX_ID_COLUMNS.items()
        ),
    )
    tax_id_counts = tax_ids.groupBy(*tax_ids.columns).agg(
        F.count("*").alias("row_count")
    )
    tax_id_counts = tax_id_counts.withColumn("bare_tax_id", F.col("tax_id"))
    return normalize.normalize_tax_ids(tax_id_counts, ["bare_tax_id"])


def sanitize_text(spark: SparkSession, data_path: str) -> DataFrame:
    """Sanitize stored descriptions for filing and flag those that changed."""
    lines = open_tables(spark, data_path)["posted_lines"]
    descriptions = lines.withColumn("clean_text", F.col("description"))
    return normalize.sanitize_text(descriptions, ["clean_text"]).select(
        "line_id",
        "clean_text",
        (F.col("clean_text") != F.col("description")).alias("changed"),
    )


def format_dates(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the three dates of each stored statement in report format."""
    posted_statements = open_tables(spark, data_path)["posted_statements"]
    date_columns = statements.HEADER_DATES
    return normalize.format_dates(posted_statements, date_columns).select(
        "statement_id", *date_columns
    )


def format_amounts(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each stored amount with its report-formatted string."""
    lines = open_tables(spark, data_path)["posted_lines"]
    amounts = lines.select("line_id", "amount", F.col("amount").alias("amount_text"))
    return normalize.format_amounts(amounts, ["amount_text"])


def add_period_bounds(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the first and last day of every stored month."""
    months = (
        open_tables(spark, data_path)["posted_statements"].select(*MONTH_KEY).distinct()
    )
    return normalize.add_period_bounds(months)


def add_client_address(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the address line used to register a new client with each tax id."""
    addresses = open_tables(spark, data_path)["addresses"]
    return normalize.add_client_address(addresses).select("tax_id", "address")


def add_entity_address(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each entity's address line as shown in reports."""
    entities = open_tables(spark, data_path)["entities"]
    return normalize.add_entity_address(entities).select("entity_id", "address")


def validate_batches(spark: SparkSession, data_path: str) -> DataFrame:
    """Run the nine ordered checks and return each staged batch's first failure, if any.

    The result has one row per batch, with the violation count for the failed check. Date and
    amount parsing is checked separately by `check_load_constraints`.
    """
    return _run_batch_checks(open_tables(spark, data_path)).summary()


def log_batch_errors(spark: SparkSession, data_path: str) -> DataFrame:
    """Log the staged batches that fail one of the nine checks, and read the log back.

    The result has one row per violation, with its event's fault, batch sender and timestamp.
    """
    log_warehouse = Warehouse.new(spark, new_scratch_path(spark, "log"))
    error_log.log_errors(
        log_warehouse, _run_batch_checks(open_tables(spark, data_path))
    )
    return error_log.read_log(log_warehouse)


def check_not_empty(spark: SparkSession, data_path: str) -> DataFrame:
    """Return staged batches that have no headers, with their orphan line counts."""
    staging = StagedBatches.of(open_tables(spark, data_path))
    return checks.check_not_empty(staging.batches, staging.headers, staging.lines)


def check_single_entity_and_period(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the conflicting values for batches with more than one entity or period.

    A load overwrites one month for one entity, so these batches cannot be loaded.
    """
    return checks.check_single_entity_and_period(
        open_tables(spark, data_path)["raw_headers"]
    )


def check_known_entity(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the entities of batches that do not belong to a reporting company."""
    tables = open_tables(spark, data_path)
    return checks.check_known_entity(tables["raw_headers"], tables["entities"])


def check_closed_period(spark: SparkSession, data_path: str) -> DataFrame:
    """Return periods that had not ended when their batch was received.

    Their statements cannot be complete yet. Periods are compared as strings.
    """
    staging = StagedBatches.of(open_tables(spark, data_path))
    return checks.check_closed_period(staging.headers, staging.batches)


def check_unique_numbers(spark: SparkSession, data_path: str) -> DataFrame:
    """Return statements whose number is duplicated within their batch.

    Lines reference their statement by number, so duplicates make the join ambiguous.
    """
    return checks.check_unique_numbers(open_tables(spark, data_path)["raw_headers"])


def check_headers_have_lines(spark: SparkSession, data_path: str) -> DataFrame:
    """Return staged headers with no matching lines."""
    tables = open_tables(spark, data_path)
    return checks.check_headers_have_lines(tables["raw_headers"], tables["raw_lines"])


def check_account_codes(spark: SparkSession, data_path: str) -> DataFrame:
    """Return unknown sender and receiver codes on staged lines."""
    tables = open_tables(spark, data_path)
    return checks.check_account_codes(tables["raw_lines"], tables["accounts"])


def check_load_constraints(spark: SparkSession, data_path: str) -> DataFrame:
    """Return staged values that cannot be loaded.

    Reports unparseable dates and amounts, and tax ids without an address, each with its raw value
    and row count.
    """
    tables = open_tables(spark, data_path)
    return checks.check_load_constraints(
        tables["raw_headers"], tables["raw_lines"], tables["addresses"]
    )


def audit_warehouse_constraints(spark: SparkSession, data_path: str) -> DataFrame:
    """Return not-null, length, unique and foreign key constraint violations in stored tables.

    Parquet enforces none of these constraints, and orphan lines are silently dropped from filings.
    """
    return constraints.audit_tables(open_tables(spark, data_path))


def add_new_clients(spark: SparkSession, data_path: str) -> DataFrame:
    """Append new clients from staged headers to a copy of the register, and return them."""
    tables = open_tables(spark, data_path)
    existing = tables["client_register"]
    scratch_warehouse = Warehouse.new(spark, new_scratch_path(spark, "register"))
    scratch_warehouse.append("client_register", existing)
    new_clients = clients.add_new_clients(
        tables["raw_headers"], tables["addresses"], existing
    )
    scratch_warehouse.append("client_register", new_clients)
    inserted = scratch_warehouse["client_register"].join(
        existing, "client_id", "left_anti"
    )
    return inserted.select(*new_clients.columns)


def resolve_clients(spark: SparkSession, data_path: str) -> DataFrame:
    """Look up the registered client for each staged header.

    A `match_count` of 0 indicates a new client; above 1 indicates duplicates in the register.
    """
    tables = open_tables(spark, data_path)
    headers = tables["raw_headers"].select(
        "batch_id", "statement_no", "client_name", "tax_id"
    )
    return clients.resolve_clients(headers, tables["client_register"])


def assign_statement_ids(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the id that would be assigned to each staged statement.

    Ids continue from the stored ones without gaps, ordered by batch, entity, period and number.
    """
    tables = open_tables(spark, data_path)
    return statements.assign_statement_ids(
        tables["raw_headers"], tables["posted_statements"]
    )


def build_statements(spark: SparkSession, data_path: str) -> DataFrame:
    """Convert staged headers to typed statements.

    Every header is kept. `is_complete` is false for those with an unparseable date or an
    unregistered client.
    """
    tables = open_tables(spark, data_path)
    return statements.build_statements(tables["raw_headers"], tables["client_register"])


def build_lines(spark: SparkSession, data_path: str) -> DataFrame:
    """Parse and number staged lines. Unparseable lines are written to a separate table."""
    tables = open_tables(spark, data_path)
    parsed_lines, unparseable_lines = statements.build_lines(
        tables["raw_lines"], tables["raw_headers"]
    )
    write_table(unparseable_lines, new_scratch_path(spark, "unreadable-lines"))
    return parsed_lines


def dropped_lines(spark: SparkSession, data_path: str) -> DataFrame:
    """Report the lines and amounts that a load would drop because they have no header."""
    tables = open_tables(spark, data_path)
    return statements.dropped_lines(tables["raw_lines"], tables["raw_headers"])


def closing_balances(spark: SparkSession, data_path: str) -> DataFrame:
    """Write the balances table with every closing balance recomputed, and return it.

    The closing balance is the opening balance minus the entity's stored lines across all periods.
    """
    tables = open_tables(spark, data_path)
    updated = balances.closing_balances(tables["balances"], tables.month_totals())
    return write_table(updated, new_scratch_path(spark, "balances"))


def monthly_balances(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each entity's running balance by month.

    Months without lines are included, so each opening balance equals the previous closing balance.
    """
    tables = open_tables(spark, data_path)
    return balances.monthly_balances(tables["balances"], tables.month_totals())


def daily_balances(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each entity's daily balance, with overdrawn days flagged."""
    tables = open_tables(spark, data_path)
    return balances.daily_balances(tables["balances"], tables.ledger())


def reporting_accounts(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each requested filing's account number and whether it belongs to the entity.

    In cumulative scope every filing shows the same account. The result identifies the entities
    that would be misreported and the account that monthly scope shows instead.
    """
    tables = open_tables(spark, data_path)
    filings = requests.get_requested_filings(
        tables["report_requests"], tables["entities"]
    )
    return totals.get_reporting_accounts(filings, tables)


def control_totals(spark: SparkSession, data_path: str) -> DataFrame:
    """Return control counts and sums for every stored month.

    A `control_count` below `line_count` means that the filing would omit lines.
    """
    return totals.control_totals(open_tables(spark, data_path))


def header_view(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the header report for every stored filing.

    Each statement appears once per line, with its client, company and sender account.
    """
    return views.header_view(open_tables(spark, data_path))


def header_view_distinct(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the deduplicated header report."""
    return views.header_view_distinct(open_tables(spark, data_path))


def detail_view(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the detail report for every stored filing.

    It contains the same lines as the XML output, in the same order.
    """
    return views.detail_view(open_tables(spark, data_path))


def resolve_versions(spark: SparkSession, data_path: str) -> DataFrame:
    """Look up the report version for each request, flagging unmatched requests as `rejected`.

    Forms change over time, so each month is reported using the version in effect for that month.
    """
    tables = open_tables(spark, data_path)
    return requests.resolve_versions(
        tables["report_requests"], tables["report_versions"]
    ).select(
        "request_id",
        "report_type",
        "period",
        "from_period",
        "handler_name",
        F.isnull("from_period").alias("rejected"),
    )


def _run_batch_checks(tables: Tables) -> validation.ValidationResult:
    return validation.validate_batches(
        StagedBatches.of(tables), tables, Fault.UNKNOWN_RECEIVER
    )
