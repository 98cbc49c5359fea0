"""Run the streaming jobs on a directory of exported tables until all available data is processed.

`state_path` holds a job's output table and checkpoint, and defaults to a new scratch directory.
When rerun with the same path, a job reads only the files added since its last run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.amounts import net_amount
from tallyhouse.operators.ledger import month_totals
from tallyhouse.plans.setup import scratch_copy
from tallyhouse.schemas import MONTH_KEY, Table
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import bursts, summaries
from tallyhouse.streaming.inbox_watch import watch_inbox
from tallyhouse.streaming.live_table import LiveTable, run_available_now


def import_inbox_stream(spark: SparkSession, data_path: str) -> DataFrame:
    """Import pending batches as a stream and return the resulting totals for every stored month.

    This is a dry run on a copy of the tables. The stream stops after the first half of the
    deliveries, then restarts from its checkpoint once the rest have arrived. The totals are
    computed from the written lines.
    """
    tables = TableFolder(spark, data_path)
    scratch_dir = new_scratch_path(spark, "watch")
    inbox = Inbox(spark, f"{scratch_dir}/inbox")
    warehouse_path = scratch_copy(spark, tables).path
    pending_batches = tables["batches"].filter(~F.col("staged"))
    median_batch_id = pending_batches.agg(F.percentile_approx("batch_id", 0.5)).first()[
        0
    ]
    is_first_half = F.col("batch_id") <= F.lit(median_batch_id)
    for batches in (
        pending_batches.filter(is_first_half),
        pending_batches.filter(~is_first_half),
    ):
        inbox.deliver(batches)
        run_available_now(
            watch_inbox(spark, inbox.path, warehouse_path, f"{scratch_dir}/checkpoint")
        )
    total_cols = ["statement_count", "line_count", net_amount().alias("total_amount")]
    warehouse = Warehouse(spark, warehouse_path)
    statements = warehouse["posted_statements"]
    source_batches = statements.groupBy(*MONTH_KEY).agg(
        F.max("batch_id").alias("batch_id")
    )
    posted_totals = month_totals(warehouse["posted_lines"], statements)
    return posted_totals.join(source_batches, MONTH_KEY).select(
        *MONTH_KEY, "batch_id", *total_cols
    )


def stream_closing_balances(
    spark: SparkSession, data_path: str, state_path: str | None = None
) -> DataFrame:
    """Return each entity's closing balance, updated incrementally from new lines."""
    tables = TableFolder(spark, data_path)
    inputs = (
        tables.stream("posted_lines"),
        tables["posted_statements"],
        tables["balances"],
    )
    build_writer = partial(summaries.keep_closing_balances, *inputs)
    return _run_stream_and_read(
        spark, build_writer, summaries.CLOSING_BALANCES, state_path
    )


def stream_weekly_turnover(
    spark: SparkSession, data_path: str, state_path: str | None = None
) -> DataFrame:
    """Return weekly debits and credits per sender account, including all late-arriving lines."""
    lines = TableFolder(spark, data_path).stream("posted_lines")
    build_writer = partial(summaries.keep_weekly_turnover, lines)
    return _run_stream_and_read(
        spark, build_writer, summaries.WEEKLY_TURNOVER, state_path
    )


def stream_match_headers_and_lines(
    spark: SparkSession, data_path: str, state_path: str | None = None
) -> DataFrame:
    """Return each staged statement's completeness status from separate header and line streams."""
    tables = TableFolder(spark, data_path)
    inputs = (tables.stream("raw_headers"), tables.stream("raw_lines"))
    build_writer = partial(summaries.keep_statement_status, *inputs)
    return _run_stream_and_read(
        spark, build_writer, summaries.STATEMENT_STATUS, state_path
    )


def stream_report_requests(
    spark: SparkSession, data_path: str, state_path: str | None = None
) -> DataFrame:
    """Return the request bursts for each filing, so that a report runs once per burst."""
    requests = TableFolder(spark, data_path).stream("report_requests")
    build_writer = partial(bursts.keep_request_bursts, requests)
    return _run_stream_and_read(spark, build_writer, bursts.REQUEST_BURSTS, state_path)


def _run_stream_and_read(
    spark: SparkSession,
    build_writer: Callable[[str, str], DataStreamWriter],
    table: Table,
    state_path: str | None,
) -> DataFrame:
    state_dir = state_path or new_scratch_path(spark, table.name)
    run_available_now(build_writer(f"{state_dir}/table", f"{state_dir}/checkpoint"))
    return LiveTable(spark, f"{state_dir}/table", table).read()
