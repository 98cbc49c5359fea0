"""Tests that each catalog query matches its DuckDB reference SQL, where available."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse import crosscheck
from tallyhouse.catalog import discover_queries
from tallyhouse.plans.setup import scratch_copy
from tallyhouse.sources.tables import TableFolder
from tests.awkward import make_skewed_tables
from tests.support import assert_matches_sql, write_export_folder

QUERIES = discover_queries()
SQL_NAMES = {name: crosscheck.sql_name(query) for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name for name in QUERIES if crosscheck.has_expected_sql(SQL_NAMES[name])
]
# Queries in the other packages read uploads or streams, which exist only in an export folder.
WAREHOUSE_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if SQL_NAMES[name].startswith(("operators", "filings", "analytics"))
]
# These queries use a different code path for large groups or files.
CUTTING_UP = [
    "audit_sample",
    "build_lines",
    "export_filing_reports",
    "generate_monthly_filings",
    "header_view",
    "post_staged_batches",
    "quarantine_file_records",
    "read_back_filings",
    "read_line_files",
    "unusual_amounts",
    "xml_lines",
]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    return write_export_folder(tmp_path_factory.mktemp("crowded"), make_skewed_tables())


@pytest.fixture(scope="module")
def warehouse(spark, awkward):
    return scratch_copy(spark, TableFolder(spark, awkward), with_staging=True).path


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def run_comparison(name: str, input_path: str, export_path: str) -> None:
        sql = crosscheck.load_expected_sql(SQL_NAMES[name])
        check_all_columns = crosscheck.covers_all_columns(SQL_NAMES[name])
        assert_matches_sql(
            QUERIES[name](spark, input_path), sql, export_path, check_all_columns
        )

    def submit_comparison(name: str, input_fixture: str) -> Future:
        export_fixture = "awkward" if input_fixture == "warehouse" else input_fixture
        return pool.submit(
            run_comparison,
            name,
            *map(request.getfixturevalue, (input_fixture, export_fixture)),
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: submit_comparison(*case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "generated", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("tables", ["warehouse"])
@pytest.mark.parametrize("name", WAREHOUSE_QUERIES)
def test_query_matches_reference_sql_on_warehouse(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("tables", ["crowded"])
@pytest.mark.parametrize("name", CUTTING_UP)
def test_query_matches_reference_sql_on_skewed_data(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []
