"""Tests that salting hot keys in account lookup joins does not change query results."""

from __future__ import annotations

import pytest

from tallyhouse import crosscheck
from tallyhouse.catalog import discover_queries
from tallyhouse.operators import skew
from tallyhouse.scratch import materialize_counting
from tests.support import assert_matches_sql, settings

SMALL_SALT_BUCKET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    skew.ROWS_PER_SALT_BUCKET_SETTING: "8",
}


@pytest.fixture
def hot_key_counts(monkeypatch):
    """Record the number of hot keys detected by each salted lookup."""
    counts = []

    def materialize_spy(*args):
        df, count = materialize_counting(*args)
        counts.append(count)
        return df, count

    monkeypatch.setattr(skew, "materialize_counting", materialize_spy)
    return counts


@pytest.mark.parametrize(
    "name",
    [
        "audit_warehouse_constraints",
        "control_totals",
        "detail_view",
        "match_intercompany_transfers",
    ],
)
def test_salting_preserves_query_results(spark, generated, hot_key_counts, name):
    query = discover_queries()[name]
    sql_name = crosscheck.sql_name(query)
    sql = crosscheck.load_expected_sql(sql_name)
    check_all_columns = crosscheck.covers_all_columns(sql_name)
    with settings(spark, SMALL_SALT_BUCKET_CONF):
        assert_matches_sql(query(spark, generated), sql, generated, check_all_columns)
    assert any(hot_key_counts)
