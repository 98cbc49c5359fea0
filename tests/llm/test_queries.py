"""Test corpus queries against reference SQL and check the physical plans of JVM-only queries."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import crosscheck
from tallyhouse.llm import queries
from tests.support import assert_matches_sql, get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.license_labels,
        queries.secret_spans,
        queries.source_mix,
    ],
)
def test_query_matches_reference_sql(spark, generated, query):
    name = crosscheck.sql_name(query)
    sql = f"CREATE VIEW documents AS FROM '{generated}/documents.parquet';"
    sql += crosscheck.load_expected_sql(name)
    assert_matches_sql(
        query(spark, generated), sql, generated, crosscheck.covers_all_columns(name)
    )


@pytest.mark.parametrize("query", [queries.exact_copies, queries.secret_spans])
def test_physical_plans_have_no_python_operators(spark, generated, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_final_plan(query(spark, generated)))
    assert len(plans) > 1
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
