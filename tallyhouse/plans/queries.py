"""Dry runs of the jobs against a folder of exported tables, which is never modified.

Each function copies its inputs to the shared scratch folder, runs the real job there and reports
the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filings.queries import CREATED_AT
from tallyhouse.filings.reader import summarize_filings
from tallyhouse.filings.tabular import summarize_reports
from tallyhouse.operators.skew import join_summary
from tallyhouse.operators.validation import StagedBatches
from tallyhouse.plans import filing, importing, posting, reporting, setup
from tallyhouse.schemas import FILED_MONEY, MONEY_TOTAL, MONTH_KEY
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import Inbox, scratch_inbox
from tallyhouse.sources.statement_files import ALL_FILE_KINDS, HEADER_FILE, FileKind
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Warehouse

_CORE_TABLES = (
    "entities",
    "accounts",
    "balances",
    "addresses",
    "report_versions",
    "client_register",
    "posted_statements",
    "posted_lines",
    "raw_headers",
    "raw_lines",
    "error_events",
    "error_details",
)
# Tables modified by posting, each mapped to the column to sum, if any.
_POSTED_TOTALS = {
    "client_register": None,
    "posted_statements": None,
    "posted_lines": "amount",
    "balances": "closing",
    "error_events": None,
}


def set_up_warehouse(spark: SparkSession, data_path: str) -> DataFrame:
    """Run warehouse setup twice and return each table's row count after each run.

    Equal counts show that setup is idempotent and safe to run on every deployment.
    """
    path = new_scratch_path(spark, "warehouse")
    seeds = TableFolder(spark, data_path)

    def set_up_and_count_rows(count_column: str) -> DataFrame:
        counts = _summarize_tables(
            setup.set_up(spark, path, seeds), dict.fromkeys(_CORE_TABLES)
        )
        return materialize(
            counts.select("table_name", F.col("row_count").alias(count_column))
        )

    return set_up_and_count_rows("rows_first").join(
        set_up_and_count_rows("rows_second"), "table_name"
    )


def stage_batch(spark: SparkSession, data_path: str) -> DataFrame:
    """Stage both files of each pending batch and count its staged and quarantined rows."""
    inbox, warehouse = _prepare_inbox_and_minimal_warehouse(
        spark, data_path, ALL_FILE_KINDS
    )
    importing.stage_batches(warehouse, inbox, materialize(inbox.deliveries()))
    batches = warehouse["batches"].select("batch_id", "staged")
    aliases = {
        "raw_headers": "header_rows",
        "raw_lines": "line_rows",
        "quarantine": "bad_records",
    }
    for table, alias in aliases.items():
        counts = warehouse[table].groupBy("batch_id").agg(F.count("*").alias(alias))
        batches = batches.join(counts, "batch_id", "left")
    return batches.fillna(0)


def load_header_files(spark: SparkSession, data_path: str) -> DataFrame:
    """Stage and validate the pending header files, and return each batch's validation result.

    No line file is needed, so senders learn of faults 0 to 6 before the full import.
    """
    inbox, warehouse = _prepare_inbox_and_minimal_warehouse(
        spark, data_path, [HEADER_FILE]
    )
    return importing.load_headers(spark, inbox.path, warehouse.path)


def import_batches(spark: SparkSession, data_path: str) -> DataFrame:
    """Import the pending batches and return their statuses.

    Runs every step: decode, stage, validate, log, add clients, replace months and update balances.
    """
    inbox, warehouse = _prepare_inbox_and_warehouse(spark, data_path)
    return importing.import_inbox(spark, inbox.path, warehouse.path)


def post_staged_batches(spark: SparkSession, data_path: str) -> DataFrame:
    """Post the staged batches and return the full updated ledger.

    `batch_id` is null for lines in months that no batch has replaced.
    """
    warehouse = setup.scratch_copy(
        spark, TableFolder(spark, data_path), with_staging=True
    )
    posting.post_staged(spark, warehouse.path)
    updated_warehouse = Warehouse(spark, warehouse.path)
    return updated_warehouse.labelled_ledger().select(
        *MONTH_KEY,
        "statement_no",
        "operation_date",
        "amount",
        "currency",
        "description",
        "sender_code",
        "receiver_code",
        "batch_id",
    )


def resume_stopped_import(spark: SparkSession, data_path: str) -> DataFrame:
    """Simulate failure recovery: stop posting halfway, rerun it, and summarize the warehouse.

    The first attempt writes only the error log, the new clients and the months from the earlier
    half of the deliveries. The second is a normal run, independent of the first.
    """
    warehouse = setup.scratch_copy(
        spark, TableFolder(spark, data_path), with_staging=True
    )
    attempt = posting.PostingAttempt(warehouse, StagedBatches.of(warehouse))
    verdicts = attempt.judgement.verdicts
    median_batch_id = verdicts.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    first_half = verdicts.filter(F.col("batch_id") <= F.lit(median_batch_id))
    run_concurrently(spark, attempt.log_errors, partial(attempt.store, first_half))

    posting.post_staged(spark, warehouse.path)
    return _summarize_tables(Warehouse(spark, warehouse.path), _POSTED_TOTALS)


def files_to_filings(spark: SparkSession, data_path: str) -> DataFrame:
    """Import the pending batches, then write and summarize filings for the loaded months."""
    inbox, warehouse = _prepare_inbox_and_warehouse(spark, data_path)
    output = new_scratch_path(spark, "filings")
    files = filing.run_month_end(spark, inbox.path, warehouse.path, output, CREATED_AT)
    return _read_written_filings(spark, files, output).drop("correction_no")


def generate_correction_filings(spark: SparkSession, data_path: str) -> DataFrame:
    """File the requested months, post staged batches, and file corrections for reloaded months."""
    tables = TableFolder(spark, data_path)
    output = new_scratch_path(spark, "filings")
    path = setup.scratch_copy(spark, tables, with_staging=True).path
    filing.file_on_record(
        spark, path, tables["report_requests"], CREATED_AT, f"{output}/first"
    )
    posting.post_staged(spark, path)
    files = filing.file_corrections(spark, path, CREATED_AT, f"{output}/corrections")
    return _read_written_filings(spark, files, f"{output}/corrections")


def run_report_requests(spark: SparkSession, data_path: str) -> DataFrame:
    """Process all recorded report requests and return their results.

    The effective report version determines the output. A failed request does not block the others.
    """
    tables = TableFolder(spark, data_path)
    context = reporting.ReportContext(
        tables, new_scratch_path(spark, "reports"), CREATED_AT
    )
    return reporting.dispatch_reports(tables["report_requests"], context).select(
        "request_id", "handler_name", "status", "result_kind", "row_count"
    )


def export_filing_reports(spark: SparkSession, data_path: str) -> DataFrame:
    """Write every requested header or detail report and summarize each output file.

    The counts cover the whole file, so a `filing_count` above 1 would indicate that another
    company's rows leaked into it.
    """
    requests = TableFolder(spark, data_path)["report_requests"]
    output = new_scratch_path(spark, "reports")
    completed = reporting.export_reports(spark, data_path, requests, output).filter(
        "status = 'done'"
    )
    summaries = summarize_reports(spark, output).withColumnRenamed(
        "file_path", "result_path"
    )
    count_columns = ["row_count", "filing_count", "number_count", "account_count"]
    value_total = F.when(F.col("result_kind") == "details", F.zeroifnull("value_total"))
    request_columns = ["request_id", "result_kind", *MONTH_KEY, "result_path"]
    return (
        join_summary(
            completed.select(*request_columns), summaries, "result_path", "left"
        )
        .fillna(0, count_columns)
        .select(
            *request_columns,
            *count_columns,
            value_total.cast(FILED_MONEY).alias("value_total"),
        )
    )


def _prepare_inbox_and_warehouse(
    spark: SparkSession, data_path: str
) -> tuple[Inbox, Warehouse]:
    """Create a scratch inbox of the pending batches and a scratch copy of the stored tables."""
    tables = TableFolder(spark, data_path)
    inbox, warehouse = run_concurrently(
        spark,
        partial(scratch_inbox, tables["batches"]),
        partial(setup.scratch_copy, spark, tables),
    )
    return inbox, warehouse


def _prepare_inbox_and_minimal_warehouse(
    spark: SparkSession, data_path: str, kinds: Sequence[FileKind]
) -> tuple[Inbox, Warehouse]:
    """Create a scratch inbox of the pending batches and a warehouse containing only entities."""
    tables = TableFolder(spark, data_path)
    warehouse = Warehouse.new(spark, new_scratch_path(spark, "warehouse"))
    warehouse.append("entities", tables["entities"])
    warehouse.finish(warehouse.begin())
    return scratch_inbox(tables["batches"], kinds), warehouse


def _read_written_filings(
    spark: SparkSession, files: DataFrame, folder: str
) -> DataFrame:
    join_keys = [*MONTH_KEY, "correction_no"]
    summary_columns = [
        "file_path",
        "line_elements",
        "lines_total",
        "debit_total",
        "closing",
    ]
    summaries = summarize_filings(spark, folder).select(*join_keys, *summary_columns)
    return files.select(*join_keys, "batch_id").join(summaries, join_keys)


def _summarize_tables(
    warehouse: Warehouse, sum_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return each table's `row_count` and the `total` of its column in `sum_columns`, if any."""
    summaries = [
        warehouse[table].agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.sum(column) if column else F.lit(None)).cast(MONEY_TOTAL).alias("total"),
        )
        for table, column in sum_columns.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
