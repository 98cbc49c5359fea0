"""Tests that warehouse read cost stays bounded as the number of loads grows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.plans.setup import copy_tables
from tallyhouse.sources import warehouse as warehouses
from tallyhouse.sources.loads import worth_merging
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.warehouse import MAX_LIVE_LOADS, ConcurrentLoadError, Warehouse
from tallyhouse.sources.warehouse_tables import WAREHOUSE_TABLES
from tests.support import (
    get_final_plan,
    make_dataframe,
    rows_of,
    settings,
    make_pending_batch,
    write_export_folder,
)


def test_only_folders_with_replaced_rows_are_joined(site):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(site.spark, no_broadcast_conf):
        assert "Exchange" not in get_final_plan(site.warehouse["posted_lines"])
    site.deliver(make_pending_batch(12, [5]))
    site.run_import()
    warehouse = site.warehouse
    assert [
        month for load in warehouse.last_load.live for month in load.touched_months
    ] == [202403]
    with settings(site.spark, no_broadcast_conf):
        plan = get_final_plan(warehouse["posted_lines"])
    plan_nodes = re.findall(r"Union|FileScan|\w*Join|\w*Exchange", plan)
    assert plan_nodes[:3] == ["Union", "FileScan", "BroadcastHashJoin"]
    assert "Exchange" not in plan_nodes


def test_compaction_bounds_live_load_count(spark, tmp_path):
    warehouse = Warehouse.new(spark, str(tmp_path))
    live_load_counts = []
    for i in range(200):
        if i % 10 == 0:
            warehouse.append(
                "accounts", make_dataframe(spark, "accounts", [{"code": str(i)}])
            )
        warehouse.finish(warehouse.begin())
        warehouse.merge_small_loads()
        live_load_counts.append(len(warehouse.last_load.live))
    assert max(live_load_counts) == max(live_load_counts[:20]) == MAX_LIVE_LOADS
    accounts_df = Warehouse(spark, str(tmp_path))["accounts"]
    assert len(accounts_df.inputFiles()) <= MAX_LIVE_LOADS
    assert sorted(int(row.code) for row in accounts_df.collect()) == list(
        range(0, 200, 10)
    )


def test_compaction_preserves_table_contents(site, monkeypatch):
    site.deliver(make_pending_batch(12, [5]), make_pending_batch(13, entity_id="gone"))
    site.run_import()
    table_names = [
        name for name in WAREHOUSE_TABLES if not name.startswith("replaced_")
    ]
    expected = site.contents(*table_names)
    snapshot_df = site.warehouse["posted_lines"]
    monkeypatch.setattr(warehouses, "MAX_LIVE_LOADS", 1)
    # Compact only the latest load, which replaced rows in earlier loads, then compact all loads.
    for select_loads in (lambda sizes: {max(sizes)}, set):
        monkeypatch.setattr(warehouses.loads, "worth_merging", select_loads)
        site.warehouse.merge_small_loads()
        assert site.contents(*table_names) == expected
    assert [load.replaced for load in site.warehouse.last_load.live] == [0]
    assert rows_of(snapshot_df) == expected["posted_lines"]


def test_compaction_skips_large_loads():
    assert worth_merging({1: 10**9, 2: 40, 3: 0, 4: 5, 5: 9, 6: 5}) == {3, 4, 5, 6}


def test_append_from_stale_writer_raises(site):
    stale_writer = site.warehouse
    concurrent_writer = site.warehouse
    accounts_df = stale_writer["accounts"]
    concurrent_writer.finish(concurrent_writer.begin())
    with pytest.raises(ConcurrentLoadError):
        stale_writer.append("accounts", accounts_df)


def test_copy_shuffles_lines_once_without_broadcast(spark, tmp_path, monkeypatch):
    lines = [{"line_id": 1}, {"line_id": 2, "statement_id": 9, "sender_code": "LOST"}]
    export_path = write_export_folder(
        tmp_path / "export", {"posted_statements": [{}], "posted_lines": lines}
    )
    shuffle_keys = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, path):
        if "/posted_lines/" in path:
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            shuffle_keys.extend(re.findall(r"Exchange \w+\((\w+)", plan))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse_copy = copy_tables(
            spark, TableFolder(spark, export_path), str(tmp_path / "copy")
        )
    assert shuffle_keys == ["statement_id", "statement_id"]
    assert rows_of(warehouse_copy["month_senders"]) == [
        (None, None, "LOST"),
        ("E1", "202403", "OWN"),
    ]
    assert rows_of(warehouse_copy.labelled_ledger(), "line_id", "statement_no") == [
        (1, "W1")
    ]


def test_missing_line_labels_are_filled_from_statements(site):
    warehouse = site.warehouse
    label_cols = ["statement_no", "batch_id"]
    lines_df = warehouse.in_force("posted_lines")
    load = warehouse.begin()
    expected = [("W1", 10), ("W1", 10), ("W1", 11)]
    assert rows_of(lines_df, *label_cols) == expected
    warehouse.write(
        load, posted_lines=lines_df.withColumns(dict.fromkeys(label_cols, F.lit(None)))
    )
    warehouse.finish(load)
    assert rows_of(warehouse.labelled_ledger(), *label_cols) == sorted(expected * 2)


def test_excludes_other_months_when_filter_limit_is_exceeded(site, monkeypatch):
    site.deliver(
        make_pending_batch(12, [5]), make_pending_batch(13, [9], entity_id="E2")
    )
    assert site.run_import() == {12: "loaded", 13: "loaded"}
    expected_amounts = site.amounts()
    monkeypatch.setattr(warehouses, "_MAX_ENTITIES_IN_FILTER", 0)
    monkeypatch.setattr(warehouses, "_MAX_REPLACED_TO_BROADCAST", 0)
    march_df = make_dataframe(site.spark, "posted_statements", [{}]).select(
        "entity_id", "period"
    )
    with settings(site.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert site.amounts() == expected_amounts
        assert rows_of(
            site.warehouse.of_months(march_df)["posted_lines"], "amount"
        ) == [(5,)]
