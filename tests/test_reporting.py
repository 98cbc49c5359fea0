"""Tests for report dispatch, tabular report sort order, and the CLI."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.catalog import discover_queries
from tallyhouse.filings.layout import BUNDLED_SCHEMA
from tallyhouse.operators import queries
from tallyhouse.plans.reporting import ReportContext, dispatch_reports, export_reports
from tallyhouse.sources.tables import TableFolder
from tests.support import (
    DICTIONARIES,
    make_dataframe,
    with_sequential_ids,
    rows_of,
    parse_xml_tree,
    make_pending_batch,
    write_export_folder,
)


def test_dispatch_returns_status_and_result_per_request(site):
    spark = site.spark
    versions = [
        ("BANK", "202001", "v2"),
        ("BANK", "202301", "v3"),
        ("VAT", "202001", "vat"),
    ]
    columns = ("report_type", "from_period", "handler_name")
    versions = make_dataframe(
        spark, "report_versions", [dict(zip(columns, row)) for row in versions]
    )
    requests = [
        {"output_kind": "Headers "},
        {"output_kind": "details", "period": "202402"},
        {"output_kind": "pdf", "entity_id": "e1"},
        {"output_kind": "details", "entity_id": "E2"},
        {"period": "202212"},
        {"period": "201912"},
        {"period": "202413"},
        {"entity_id": None},
        {"report_type": "vat"},
    ]

    def queue_requests(requests_df, context):
        return requests_df.select("request_id", F.lit("queued").alias("status"))

    tables = site.warehouse.replacing(report_versions=versions)
    outcomes = dispatch_reports(
        make_dataframe(
            spark, "report_requests", with_sequential_ids("request_id", requests) * 2
        ),
        ReportContext(tables, site.output_path, datetime(2024, 6, 1)),
        handlers={"vat": queue_requests},
    )
    outcomes = sorted(outcomes.collect())
    assert [
        (row.handler_name, row.status, row.result_kind, row.row_count)
        for row in outcomes
    ] == [
        ("v3", "done", "headers", 2),
        ("v3", "done", "details", 1),
        ("v3", "done", "xml", 2),
        ("v3", "done", "details", 0),
        ("v2", "echoed", None, None),
        (None, "no_version", None, None),
        ("v3", "bad_period", None, None),
        ("v3", "unknown_entity", None, None),
        ("vat", "queued", None, None),
    ]
    headers_path, details_path, xml_path, empty_path = (
        row.result_path for row in outcomes[:4]
    )
    assert (
        rows_of(spark.read.json(headers_path), "period", "bank_no")
        == [("202403", "W1")] * 2
    )
    assert rows_of(spark.read.json(details_path), "period", "value") == [
        ("202402", "7.00")
    ]
    assert Path(empty_path).read_text() == ""
    assert parse_xml_tree(Path(xml_path).read_bytes())[0] == "tns:JPK"


@pytest.mark.parametrize(
    ("view", "order"),
    [
        (queries.header_view, ("src", "period", "bank_no")),
        (queries.detail_view, ("entity_id", "period", "wb_no", "line_id")),
    ],
)
def test_tabular_reports_are_sorted_in_filing_order(spark, awkward, view, order):
    sort_keys = [
        [row[name] for name in order] for row in view(spark, awkward).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_exported_reports_match_views_after_rerun(spark, awkward, tmp_path):
    requests_df = TableFolder(spark, awkward)["report_requests"]
    for _ in range(2):
        outcomes_df = export_reports(spark, awkward, requests_df, str(tmp_path))
    views = {
        "headers": ("src", queries.header_view(spark, awkward).collect()),
        "details": ("entity_id", queries.detail_view(spark, awkward).collect()),
    }
    for outcome in outcomes_df.filter("status = 'done'").collect():
        entity_col, view_rows = views[outcome.result_kind]
        filing_key = (outcome.entity_id, outcome.period)
        expected = [
            row for row in view_rows if (row[entity_col], row.period) == filing_key
        ]
        actual = [
            json.loads(line)
            for line in Path(outcome.result_path).read_bytes().splitlines()
        ]
        assert sorted(tuple(row.values()) for row in actual) == sorted(expected)
        statement_numbers = [row.get("bank_no", row.get("wb_no")) for row in actual]
        assert statement_numbers == sorted(statement_numbers)


def test_cli_monthly_workflow(spark, tmp_path, capsys):
    batches = [make_pending_batch(1, [40]), make_pending_batch(2, period="202405")]
    export_path = write_export_folder(
        tmp_path / "export", {**DICTIONARIES, "batches": batches}
    )
    inbox, warehouse, output, result_path = (str(tmp_path / name) for name in "abcd")

    def run_cli(*args, exit_code=0):
        assert cli.main(args, spark) == exit_code
        return capsys.readouterr().out

    run_cli("set-up", export_path, warehouse)
    run_cli("deliver", export_path, inbox)
    assert "loaded" in run_cli(
        "import", inbox, warehouse, exit_code=cli.EXIT_SOME_REJECTED
    )
    assert "The month had not ended" in run_cli("errors", warehouse)
    assert "202403_E1.xml" in run_cli(
        "file", warehouse, output, "202403", "e1", "--scope", "monthly"
    )
    run_cli("validate", output, "--schema", *BUNDLED_SCHEMA)
    assert "no_version" in run_cli(
        "request", warehouse, output, "201901", "E1", exit_code=cli.EXIT_SOME_REJECTED
    )
    run_cli("query", warehouse, "monthly_balances", "--save", result_path)
    assert rows_of(spark.read.parquet(result_path), "period", "closing") == [
        ("202403", 960)
    ]


def test_cli_month_end_and_maintenance_commands(site, capsys):
    def run_cli(*args):
        assert cli.main(args, site.spark) == 0
        return capsys.readouterr().out

    inbox = site.inbox_path
    warehouse = site.warehouse_path
    output = site.output_path
    compacted = str(site.folder / "compacted")
    site.deliver(make_pending_batch(12))
    assert "202403" in run_cli("load-headers", inbox, warehouse)
    assert "202403_E1.xml" in run_cli("month-end", inbox, warehouse, output)
    run_cli("copy", warehouse, compacted, "--with-staging")
    run_cli("add-accounts", warehouse, compacted)
    assert "E1" not in run_cli("post", compacted)
    assert "|12 " in run_cli("batches", compacted)
    assert ".xml" not in run_cli("correct", compacted, output)
    assert "202403_e2.xml" in run_cli(
        "file", compacted, f"{output}-drafts", "202403", "--draft"
    )


def test_every_query_is_listed_by_cli_and_documented_in_readme(capsys):
    assert cli.main(["queries"]) == 0
    query_names = [line.split(": ")[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert query_names == list(discover_queries())
    assert [name for name in query_names if f"`{name}`" not in readme] == []
