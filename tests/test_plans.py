"""Tests that physical query plans scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.catalog import discover_queries
from tallyhouse.operators.totals import month_accounts, get_max_sender_account
from tallyhouse.operators.views import detail_view, header_view
from tests.support import get_final_plan, make_dataframe, settings, make_pending_batch

QUERIES = discover_queries()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FORBIDDEN_LINE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|BroadcastHashJoin|EvalPython"
)


@pytest.mark.parametrize(
    "name",
    [
        "control_totals",
        "monthly_balances",
        "daily_balances",
        "header_view",
        "detail_view",
        "check_load_constraints",
        "audit_warehouse_constraints",
        "duplicate_payments",
        "resolve_versions",
    ],
)
def test_queries_avoid_non_scalable_operators(spark, awkward, name):
    with settings(spark, NO_BROADCASTS):
        plan = get_final_plan(QUERIES[name](spark, awkward))
    assert not re.search(f"{FORBIDDEN_LINE_OPERATORS}|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["normalize_amounts", "normalize_dates", "sanitize_text"]
)
def test_column_transforms_avoid_python_udfs_and_shuffles(spark, awkward, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan(QUERIES[name](spark, awkward))
    )


def test_dropped_lines_uses_one_shuffle_and_no_joins(spark, awkward):
    plan = get_final_plan(QUERIES["dropped_lines"](spark, awkward))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_final_plan(QUERIES["recurring_payments"](spark, awkward))
    assert "GreaterThan(amount,0.0000)" in plan
    assert "description" not in plan


def test_warehouse_monthly_balances_do_not_scan_lines(spark, first_import):
    result = QUERIES["monthly_balances"](spark, first_import.warehouse_path)
    assert not [file for file in result.inputFiles() if "posted_lines" in file]


def test_single_filing_prunes_partitions_by_period(spark, first_import):
    march = make_dataframe(spark, "posted_statements", [{}]).select(
        "entity_id", "period"
    )
    files = detail_view(first_import.warehouse.of_months(march)).inputFiles()
    assert set(re.findall(r"(\w+)/load_id=\d+/month=(\d+)", " ".join(files))) == {
        ("posted_statements", "202403"),
        ("posted_lines", "202403"),
    }


@pytest.mark.parametrize("report", [header_view, detail_view, month_accounts])
def test_single_filing_pushes_down_entity_filter(spark, first_import, report):
    march = make_dataframe(spark, "posted_statements", [{}]).select(
        "entity_id", "period"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(report(first_import.warehouse.of_months(march)))
    scans = [line for line in plan.splitlines() if "/posted_lines/" in line]
    assert scans and all(
        re.search(r"PushedFilters: .*EqualTo\(entity_id,E1\)", scan) for scan in scans
    )


def test_max_sender_account_does_not_scan_lines(spark, first_import):
    account = spark.range(1).select(get_max_sender_account(first_import.warehouse))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(account)
    assert "month_senders" in plan and "posted_lines" not in plan
    assert account.first()[0] == "1" * 26


def test_import_shuffles_file_names_not_records(site, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        if {"record_no", "description"} <= set(writer._df.columns):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    site.deliver(make_pending_batch(12, [5]))
    with settings(site.spark, NO_BROADCASTS):
        assert site.run_import() == {12: "loaded"}
    assert site.amounts() == [("E1", "202402", 7), ("E1", "202403", 5)]
    (plan,) = plans
    assert "Exchange" not in plan.partition("MapInArrow")[0]
