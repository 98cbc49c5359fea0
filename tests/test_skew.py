"""Tests that skew handling splits large groups and keeps row numbers, totals and joins exact."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.scratch import materialize
from tests.support import get_final_plan, rows_of, settings

SCHEMA = (
    "id int, team string, label string, day date, score double, value decimal(19,4)"
)


@pytest.fixture(scope="module")
def records():
    rng = Random(3)
    return [
        (
            row_id,
            rng.choice(["hot"] * 10 + ["", "warm", "warm", f"t{row_id % 150}"] * 3),
            rng.choice([None, "", "10", "2", 'ż"\\', "\U0001f4b6", "Ａ"]),
            date(2024, 1, 1) + timedelta(rng.randrange(5)),
            rng.choice([0.1, -1e-300, rng.random()]),
            Decimal(rng.randrange(-500, 500)) / 100,
        )
        for row_id in range(2000)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return materialize(spark.createDataFrame(records, SCHEMA))


@pytest.mark.parametrize("rows_per_slice", [1, 70, 100_000])
def test_running_total_matches_sequential_sum(rows, records, rows_per_slice):
    order_by = ["label", "day", -F.col("score"), "value", "id"]
    slicer = skew.RangeSlicer(rows, ["team"], order_by, rows_per_slice)
    result_df = skew.running_total(rows, "so_far", "value", ["team"], order_by, slicer)

    totals, expected = defaultdict(Decimal), {}
    sorted_records = sorted(
        records, key=lambda r: (r[2] is not None, r[2], r[3], -r[4], r[5], r[0])
    )
    for row_id, team, *_, value in sorted_records:
        totals[team] += value
        expected[row_id] = totals[team]
    assert rows_of(result_df, "id", "so_far") == sorted(expected.items())


def test_slicer_splits_only_large_groups_into_balanced_slices(rows):
    sliced_df = skew.RangeSlicer(rows, ["team"], ["id"], 100).add_slice(rows, "slice")
    slice_counts = sliced_df.groupBy("team", "slice").count().collect()
    assert max(row["count"] for row in slice_counts) < 200
    assert {row.team for row in slice_counts if row.slice is not None} == {
        "hot",
        "warm",
        "",
    }


def test_long_sort_keys_keep_boundaries_short_and_row_numbers_exact(spark):
    text_col = F.concat(
        F.lpad(F.col("id") % 20, 2, "0"), F.lit("x" * 5000), F.lpad("id", 3, "0")
    )
    df = materialize(
        spark.range(200).select(F.lit("hot").alias("team"), text_col.alias("text"))
    )
    slicer = skew.RangeSlicer(df, ["team"], ["text"], 10)
    assert 0 < max(len(boundary.key) for boundary in slicer._cuts) < 200
    numbered_df = skew.add_row_numbers(df, "place", ["team"], ["text"], slicer)
    assert [row_num for _, row_num in rows_of(numbered_df, "text", "place")] == list(
        range(1, 201)
    )


def test_slice_size_grows_to_respect_boundary_limit(rows, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_CUTS", 5)
    slicer = skew.RangeSlicer(rows, ["team"], ["id"], rows_per_slice=1)
    numbered_df = skew.add_row_numbers(rows, "place", ["team"], ["id"], slicer).filter(
        "team = 'hot'"
    )
    assert 1 < slicer.add_slice(rows, "slice").select("slice").distinct().count() <= 12
    assert [row_num for _, row_num in rows_of(numbered_df, "id", "place")] == [
        *range(1, numbered_df.count() + 1)
    ]


def test_row_numbering_splits_hot_key_across_tasks_by_default(spark):
    df = materialize(spark.range(150_000).withColumn("team", F.lit("hot")))
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf):
        numbered_df = skew.add_row_numbers(df, "place", ["team"], ["id"])
        task_stats_df = numbered_df.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("rows"),
            F.bool_and(F.col("place") == F.col("id") + 1).alias("right"),
        )
        task_stats = task_stats_df.collect()
    assert all(task.right and task.rows < 100_000 for task in task_stats)


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_sequential_for_any_partitioning(
    spark, rows, records, partitions
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keyed_df = skew.assign_surrogate_keys(
            rows.repartition(partitions), "key", 40, ["team"]
        )
    teams = sorted(record[1] for record in records)
    assert rows_of(keyed_df, "key", "team") == list(enumerate(teams, 41))


def test_join_summary_uses_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew.join_summary(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_lookup_distributes_hot_keys_without_aqe(spark, how):
    code_expr = "CASE WHEN id < 2000 THEN 1 WHEN id < 4000 THEN -1 WHEN id > 4009 THEN id % 50 END"
    lines_df = spark.range(4500).selectExpr("id", f"{code_expr} AS code")
    accounts_df = spark.range(45).selectExpr("id % 40 AS code", "id AS account")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        joined_df = skew.join_lookup(
            lines_df, accounts_df, "code", "id", how, rows_per_lane=50
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected_df = lines_df.join(accounts_df, "code", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, expected_df.collect())
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_small_lookup_is_broadcast_without_salting(spark):
    lines_df = spark.range(1000).selectExpr("id", "id DIV 900 AS code")
    joined_df = skew.join_lookup(
        lines_df, spark.range(3).toDF("code"), "code", "id", rows_per_lane=50
    )
    plan = get_final_plan(joined_df)
    assert "BroadcastHashJoin" in plan and "_lane" not in plan


@pytest.mark.parametrize(("words", "most_let_through"), [(1, 5000), (1 << 18, 510)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    keys_df = spark.range(0, 5000, 10)
    candidates, unmatched = map(
        rows_of,
        skew.split_by_bloom_filter(spark.range(5000), keys_df.union(keys_df), ["id"]),
    )
    assert sorted(candidates + unmatched) == [(row_id,) for row_id in range(5000)]
    assert set(rows_of(keys_df)) <= set(candidates)
    assert len(candidates) <= most_let_through
