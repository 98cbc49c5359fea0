"""Tests that streaming matches batch results despite out-of-order data, restarts and replays."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import crosscheck
from tallyhouse.schemas import Field, Table
from tallyhouse.sources.inbox import Inbox
from tallyhouse.streaming import queries
from tallyhouse.streaming.inbox_watch import watch_inbox
from tallyhouse.streaming.live_table import LiveTable, run_available_now
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    rows_of,
    make_pending_batch,
)

STREAMED_TABLES = {
    queries.stream_closing_balances: ["posted_lines"],
    queries.stream_weekly_turnover: ["posted_lines"],
    queries.stream_match_headers_and_lines: ["raw_headers", "raw_lines"],
    queries.stream_report_requests: ["report_requests"],
}


def add_file(base_dir, table_name, rows):
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def fail_after(monkeypatch, target, method_name):
    """Patch a method to raise after it completes, forcing its micro-batch to be replayed."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise ConnectionError("made up for the test")

    monkeypatch.setattr(target, method_name, call_then_raise)


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_exactly_once_across_restarts_and_failure(
    spark, awkward, tmp_path, monkeypatch, query
):
    tables = make_edge_case_tables()
    state_path = str(tmp_path / "state")
    for name, rows in tables.items():
        Random(1).shuffle(rows)
        if name not in STREAMED_TABLES[query]:
            add_file(tmp_path, name, rows)

    def append_chunk_and_run(chunk_index):
        for name in STREAMED_TABLES[query]:
            add_file(tmp_path, name, tables[name][chunk_index::3])
        return query(spark, str(tmp_path), state_path)

    append_chunk_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, LiveTable, "update")
        append_chunk_and_run(1)
    result_df = append_chunk_and_run(2)
    assert_matches_sql(
        result_df, crosscheck.load_expected_sql(crosscheck.sql_name(query)), awkward
    )


def test_late_request_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*minutes):
        requests = [
            {
                "request_id": minute,
                "requested_at": datetime(2024, 6, 1, *divmod(minute, 60)),
            }
            for minute in minutes
        ]
        add_file(tmp_path, "report_requests", requests)
        sessions_df = queries.stream_report_requests(
            spark, str(tmp_path), str(tmp_path / "state")
        )
        return rows_of(sessions_df, "last_request_id", "request_count")

    assert ingest_and_get_session_sizes(0, 60, 91) == [(0, 1), (60, 1), (91, 1)]
    assert ingest_and_get_session_sizes(30, 0) == [(60, 3), (91, 1)]


def test_live_table_reads_only_latest_folders(spark, tmp_path):
    schema = Table("scores", (Field("key"), Field("score", "int")), key=("key",))
    table = LiveTable(spark, str(tmp_path), schema, epochs_per_folder=2)
    updates = [[("a", 1), ("a", 2), ("b", 0)], [("b", 1)], [], [("c", 3)], [("b", 4)]]
    for epoch in (0, 1, 2, 2, 3, 4, 4):
        table.update(spark.createDataFrame(updates[epoch], schema.ddl), epoch)
    assert rows_of(table.read()) == [("a", 1), ("a", 2), ("b", 4), ("c", 3)]
    assert rows_of(table.read(before=4)) == [("a", 1), ("a", 2), ("b", 1), ("c", 3)]
    assert rows_of(table.read(only=spark.sql("SELECT 'b' AS key"))) == [("b", 4)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {"1", "2"}


def test_watch_inbox_recovers_from_failure_and_keeps_highest_batch_id(
    site, monkeypatch
):
    def run_inbox_stream(**options):
        paths = (site.inbox_path, site.warehouse_path, str(site.folder / "checkpoint"))
        run_available_now(watch_inbox(site.spark, *paths, **options))

    def list_batch_ids(subfolder):
        files = Path(site.inbox_path, subfolder).rglob("*.txt")
        return sorted({int(file.name.split(".")[0]) for file in files})

    site.deliver(make_pending_batch(15, [5]), make_pending_batch(16, entity_id="gone"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after(patch, Inbox, "archive")
        run_inbox_stream(archive_loaded=True)
    site.deliver(
        make_pending_batch(13, [3]), make_pending_batch(14, [4], entity_id="e2")
    )
    run_inbox_stream()

    assert site.amounts() == [
        ("E1", "202402", 7),
        ("E1", "202403", 5),
        ("e2", "202403", 4),
    ]
    assert site.closings() == {"E1": 988, "e2": 46}
    assert rows_of(site.warehouse["error_events"], "batch_id") == [(16,)]
    assert (list_batch_ids("files"), list_batch_ids("archive")) == ([13, 14, 16], [15])
    assert site.run_import() == {13: "superseded", 14: "loaded", 16: "rejected"}
