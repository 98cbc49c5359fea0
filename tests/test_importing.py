"""Integration tests for import and posting on an on-disk warehouse, including partial failures."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.filings.reader import read_filed_lines
from tallyhouse.operators import error_log, ledger
from tallyhouse.operators.constraints import audit_tables
from tallyhouse.plans import filing, importing
from tallyhouse.plans.importing import import_inbox, load_headers
from tallyhouse.plans.posting import get_batch_lineage, post_staged
from tallyhouse.plans.setup import add_accounts, copy_tables, set_up
from tallyhouse.sources.statement_files import HEADER_FILE, LINE_FILE
from tallyhouse.sources.warehouse import ConcurrentLoadError, Warehouse
from tallyhouse.streaming.inbox_watch import watch_inbox
from tallyhouse.streaming.live_table import run_available_now
from tests.support import (
    DICTIONARIES,
    make_file_bytes,
    make_dataframe,
    rows_of,
    make_tables,
    make_pending_batch,
)

FEBRUARY_ROW = ("E1", "202402", 7)
STORED_AMOUNTS = [FEBRUARY_ROW, ("E1", "202403", -30), ("E1", "202403", 100)]
POSTED_TABLES = ("posted_statements", "posted_lines", "posted_months", "balances")


def with_client_name(batch, name):
    return {
        **batch,
        "header_file": make_file_bytes(HEADER_FILE, [{"client_name": name}]),
    }


def test_import_stores_typed_rows_client_and_balances(site):
    march_dates = (date(2024, 3, 1), date(2024, 3, 31), date(2024, 4, 2))
    assert site.contents("client_register", "posted_statements") == {
        "client_register": [(1, "Client", "Town,ul.Road", "PL111")],
        "posted_statements": [
            (1, 1, "E1", "202402", "W1", *march_dates, 11),
            (2, 1, "E1", "202403", "W1", *march_dates, 10),
        ],
    }
    assert rows_of(site.warehouse["posted_months"].drop("drop")) == [
        ("E1", "202402", 11, 1, 1, 7, 0),
        ("E1", "202403", 10, 1, 2, 100, 30),
    ]
    assert rows_of(site.warehouse["posted_lines"], "line_id", "amount") == [
        (1, 7),
        (2, 100),
        (3, -30),
    ]
    assert site.closings() == {"E1": 923, "e2": 50}
    assert audit_tables(site.warehouse).collect() == []


def test_latest_valid_batch_overwrites_month_and_rerun_is_idempotent(site):
    snapshot = site.warehouse
    snapshot["balances"].collect()
    site.deliver(
        make_pending_batch(9, [1], period="202402"),
        with_client_name(make_pending_batch(12, [2]), "Superseded name"),
        with_client_name(make_pending_batch(13, [5, 5]), "New name"),
        with_client_name(make_pending_batch(14, ["unreadable"]), "Rejected name"),
    )
    statuses = {9: "superseded", 12: "superseded", 13: "loaded", 14: "rejected"}
    assert site.run_import() == statuses
    assert site.amounts() == [FEBRUARY_ROW, ("E1", "202403", 5), ("E1", "202403", 5)]
    assert site.closings()["E1"] == 983
    client_ids = dict(
        rows_of(site.warehouse["client_register"], "client_name", "client_id")
    )
    assert sorted(client_ids) == ["Client", "New name", "Superseded name"]
    assert rows_of(
        site.warehouse["posted_statements"], "statement_id", "client_id"
    ) == [
        (1, client_ids["Client"]),
        (3, client_ids["New name"]),
    ]
    # Snapshot isolation: a reader that started before the import still sees the old data.
    assert rows_of(snapshot.ledger(), "entity_id", "period", "amount") == STORED_AMOUNTS

    changed_tables = (
        *POSTED_TABLES,
        "client_register",
        "raw_headers",
        "raw_lines",
        "error_details",
    )
    after_first_run = site.contents(*changed_tables)
    assert site.run_import() == statuses
    assert site.contents(*changed_tables) == after_first_run


@pytest.mark.parametrize("by_watch", [False, True])
def test_redelivered_batch_overwrites_month_and_produces_correction(site, by_watch):
    spark = site.spark
    folders = (site.inbox_path, site.warehouse_path)
    march = make_dataframe(spark, "posted_statements", [{}])
    filing.file_on_record(
        spark, site.warehouse_path, march, datetime.now(), site.output_path
    )
    site.deliver(make_pending_batch(10, [1, 2, 3]))
    if by_watch:
        run_available_now(
            watch_inbox(
                spark, *folders, str(site.folder / "progress"), archive_loaded=True
            )
        )
        assert len(list(Path(site.inbox_path, "archive").rglob("10.*.txt"))) == 2
    else:
        statuses = import_inbox(spark, *folders)
        assert rows_of(statuses, "status", "line_count", "total_amount") == [
            ("loaded", 3, 6)
        ]
    assert site.amounts() == [
        FEBRUARY_ROW,
        *(("E1", "202403", amount) for amount in (1, 2, 3)),
    ]
    assert site.closings()["E1"] == 987
    filing.file_corrections(
        spark, site.warehouse_path, datetime.now(), site.output_path
    )
    filed_lines = rows_of(
        read_filed_lines(spark, site.output_path), "correction_no", "amount"
    )
    assert filed_lines == [(0, -30), (0, 100), (1, 1), (1, 2), (1, 3)]


def test_repeated_import_skips_file_reads_and_writes(site, monkeypatch):
    monkeypatch.setattr(importing, "DROPS_PER_LOAD", 1)
    site.deliver(make_pending_batch(13, [5]))
    site.deliver(make_pending_batch(11, ["unreadable"], period="202402"))
    statuses = {11: "rejected", 13: "loaded"}
    assert site.run_import() == statuses
    assert site.amounts() == [FEBRUARY_ROW, ("E1", "202403", 5)]

    paths_before = set(Path(site.warehouse_path).rglob("*"))
    monkeypatch.delattr(importing.Inbox, "read")
    assert site.run_import() == statuses
    assert set(Path(site.warehouse_path).rglob("*")) == paths_before


def test_posted_rows_use_canonical_keys_and_source_line_order(site):
    key = {"entity_id": "E2 ", "statement_no": "w9"}
    lines = [
        {**key, "line_no": line_no, "description": line_no, "sender_code": "Own2"}
        for line_no in ("10", "", "9")
    ]
    lines.append({"statement_no": "lost"})
    site.deliver(
        {
            **make_pending_batch(20, **key),
            "line_file": make_file_bytes(LINE_FILE, lines),
        }
    )
    site.run_import()
    warehouse = site.warehouse
    posted_lines = ledger.join_statements(
        warehouse["posted_lines"], warehouse["posted_statements"]
    )
    columns = ("line_id", "description", "entity_id", "statement_no", "sender_code")
    assert rows_of(posted_lines.filter("batch_id = 20"), *columns) == [
        (4, "9", "e2", "w9", "own2 "),
        (5, "10", "e2", "w9", "own2 "),
        (6, "", "e2", "w9", "own2 "),
    ]


@pytest.mark.parametrize("failing_table", ["posted_lines", "balances"])
def test_failed_write_is_not_visible_and_retry_completes_load(
    site, monkeypatch, failing_table
):
    site.deliver(
        with_client_name(make_pending_batch(12, [5]), "New name"),
        make_pending_batch(13, entity_id="gone"),
    )
    before = site.contents(*POSTED_TABLES)
    original_write = Warehouse.write

    def write_then_fail(warehouse, load, **tables):
        original_write(warehouse, load, **tables)
        if failing_table in tables:
            raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "write", write_then_fail)
        site.run_import()
    assert site.contents(*POSTED_TABLES) == before
    assert rows_of(site.warehouse["error_events"], "batch_id") == [(13,)]

    post_staged(site.spark, site.warehouse_path)
    assert site.amounts() == [FEBRUARY_ROW, ("E1", "202403", 5)]
    assert site.closings()["E1"] == 988
    assert site.warehouse["client_register"].count() == 2
    assert rows_of(site.warehouse["error_details"], "detail") == [("GONE",)]


def test_rejected_batch_is_logged_on_retry_and_reimported_after_staging_reset(
    site, monkeypatch
):
    line_file = make_file_bytes(LINE_FILE, [{"receiver_code": "NEW"}])
    site.deliver({**make_pending_batch(12), "line_file": line_file})
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(error_log, "log_errors")
        site.run_import()
    assert site.run_import() == {12: "rejected"}
    assert rows_of(site.warehouse["error_details"], "detail") == [("NEW",)]

    set_up(
        site.spark,
        site.warehouse_path,
        make_tables(site.spark, accounts=[{"code": "NEW"}]),
    )
    assert site.run_import() == {12: "loaded"}


def test_orphaned_files_from_killed_append_are_never_committed(spark, tmp_path):
    warehouse = Warehouse.new(spark, str(tmp_path))
    account = make_dataframe(spark, "accounts", [{"code": "A"}])
    warehouse.append("accounts", account.coalesce(1))
    # Move the file back to _temporary to simulate a crash between task commit and job commit.
    (file,) = tmp_path.rglob("*.parquet")
    task_dir = file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    task_dir.mkdir(parents=True)
    file.rename(task_dir / file.name)

    warehouse.append_once("accounts", account)
    assert rows_of(warehouse["accounts"], "code") == [("A",)]


def test_load_fails_if_concurrent_load_commits_first(site):
    slow_writer = site.warehouse
    fast_writer = site.warehouse
    load = slow_writer.begin()
    fast_writer.finish(fast_writer.begin())
    with pytest.raises(ConcurrentLoadError):
        slow_writer.finish(load)


def test_rejected_batch_is_posted_after_missing_account_is_added(site):
    def collect_lineage():
        return rows_of(get_batch_lineage(site.warehouse).drop("judged_by"))

    line_file = make_file_bytes(LINE_FILE, [{"receiver_code": "NEW", "amount": "3"}])
    site.deliver({**make_pending_batch(12), "line_file": line_file})
    assert site.run_import() == {12: "rejected"}
    assert site.amounts() == STORED_AMOUNTS
    assert collect_lineage() == [
        (10, None, 0, 0, 2),
        (11, None, 0, 0, 1),
        (12, 9, 1, 1, 0),
    ]

    add_accounts(
        site.spark,
        site.warehouse_path,
        make_dataframe(site.spark, "accounts", [{"code": "new"}]),
    )
    statuses = post_staged(site.spark, site.warehouse_path)
    assert rows_of(statuses, "batch_id", "status") == [(12, "loaded")]
    assert site.amounts() == [FEBRUARY_ROW, ("E1", "202403", 3)]
    assert collect_lineage() == [
        (10, None, 0, 0, 0),
        (11, None, 0, 0, 1),
        (12, None, 0, 0, 1),
    ]
    assert site.run_import() == {12: "loaded"}


def test_load_headers_overwrites_only_headers_of_incoming_batches(site):
    site.deliver(
        make_pending_batch(8, entity_id="gone"),
        make_pending_batch(9, [1, 2], entity_id="gone"),
    )
    site.run_import()
    site.deliver(
        make_pending_batch(9, statement_no="W7"),
        {**make_pending_batch(12), "header_file": b"names\r\nshort"},
    )
    results = load_headers(site.spark, site.inbox_path, site.warehouse_path)
    assert rows_of(results) == [(9, None, 1, "E1", "202403"), (12, 0, 0, None, None)]
    warehouse = site.warehouse
    assert rows_of(warehouse["raw_headers"], "batch_id", "statement_no") == [
        (8, "W1"),
        (9, "W7"),
    ]
    assert rows_of(warehouse["raw_lines"], "batch_id") == [(8,), (9,), (9,)]
    # New headers must not be posted with stale lines from the previous file drop.
    assert rows_of(warehouse["batches"].filter("staged"), "batch_id") == [(8,)]
    assert rows_of(warehouse["quarantine"], "batch_id", "content") == [(12, b"short")]
    assert rows_of(warehouse["error_details"], "detail") == [
        ("GONE",),
        ("GONE",),
        ("header file, record 1: too_few_fields",),
    ]
    assert site.amounts() == STORED_AMOUNTS


def test_setup_rerun_inserts_missing_keys_and_truncates_staging(site):
    seeds = make_tables(
        site.spark,
        entities=[{"entity_id": "E3"}],
        accounts=[{"code": "own", "account_no": "0"}, {"code": "X"}, {"code": "x "}],
        balances=[{"opening": 1}, {"entity_id": "E3", "opening": 3}],
    )
    warehouse = set_up(site.spark, site.warehouse_path, seeds)
    assert rows_of(warehouse["entities"], "entity_id") == [("E1",), ("e2",)]
    assert rows_of(warehouse["accounts"], "code") == [
        ("FAR",),
        ("OWN",),
        ("own2 ",),
        ("x ",),
    ]
    assert rows_of(warehouse["balances"]) == [
        ("E1", 1000, 923),
        ("E3", 3, None),
        ("e2", 50, 50),
    ]
    assert site.contents("raw_headers", "raw_lines", "batches") == dict.fromkeys(
        ("raw_headers", "raw_lines", "batches"), []
    )
    assert site.amounts() == STORED_AMOUNTS


def test_new_ids_skip_dangling_foreign_keys(spark, tmp_path):
    source = make_tables(
        spark,
        **DICTIONARIES,
        posted_statements=[{"client_id": 40, "period": "202401"}],
        posted_lines=[{"line_id": 6, "statement_id": 2}],
        batches=[{"batch_id": 1}],
        raw_headers=[{}],
        raw_lines=[{}],
    )
    path = copy_tables(spark, source, str(tmp_path), with_staging=True).path
    post_staged(spark, path)
    warehouse = Warehouse(spark, path)
    assert rows_of(warehouse["posted_lines"], "line_id", "statement_id") == [
        (6, 2),
        (7, 3),
    ]
    assert rows_of(warehouse["client_register"], "client_id") == [(41,)]
    assert rows_of(warehouse.ledger(), "line_id") == [(7,)]


def test_retried_copy_reproduces_tables_in_single_load(site, monkeypatch):
    path = f"file://{site.folder}/copy"
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "finish", lambda *_: None)
        copy_tables(site.spark, site.warehouse, path)
    copy = copy_tables(site.spark, site.warehouse, path)
    table_names = (
        *POSTED_TABLES,
        "client_register",
        "accounts",
        "verdicts",
        "month_senders",
    )
    assert {name: rows_of(copy[name]) for name in table_names} == site.contents(
        *table_names
    )
    assert copy.last_load.number == 1
    with pytest.raises(FileExistsError):
        copy_tables(site.spark, copy, site.warehouse_path)


def test_invalid_warehouse_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        post_staged(spark, str(tmp_path))
