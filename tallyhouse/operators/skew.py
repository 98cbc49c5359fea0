"""Skew-resistant joins, row numbering and running totals.

Adaptive query execution (AQE) splits skewed join partitions automatically, but only if the join has
its own shuffles and the next step does not rely on their partitioning. Lines are therefore
aggregated before a join rather than after it, and aggregates are joined back with `join_summary`.
Lines are joined to accounts with `join_lookup`, which does not depend on AQE. Window partitions are
never split, so windows over lines go through `running_total` or `add_row_numbers`.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tallyhouse.functions.columns import ColumnOrName, evaluate_once
from tallyhouse.scratch import materialize, materialize_counting

ROWS_PER_SLICE = 25_000
# Sampling several rows per range boundary keeps the slices evenly sized.
_SAMPLES_PER_BOUNDARY = 32
# Slices grow beyond their target size to keep the number of boundaries within this limit.
_MAX_CUTS = 50_000
# A boundary need not match an actual key, so long strings are truncated before entering the plan.
_MAX_BOUNDARY_TEXT_LENGTH = 100

ROWS_PER_SALT_BUCKET = 1_000_000
ROWS_PER_SALT_BUCKET_SETTING = "spark.tallyhouse.rowsPerLane"
_SAMPLES_PER_SALT_BUCKET = 32
# Hot keys are broadcast. Beyond this limit, the least frequent ones are joined without salting.
_MAX_HOT_KEYS = 10_000

# Maximum size of the Bloom filter bitmap in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 18


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that is grouped by the join key.

    Spark would reuse the aggregate's shuffle, which prevents AQE from splitting skewed partitions.
    The rebalance hint gives the join its own shuffle. A small summary is still broadcast.
    """
    return df.join(summary.hint("rebalance"), on, how)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_by: str,
    how: str = "inner",
    sampled: DataFrame | None = None,
    rows_per_lane: int | None = None,
) -> DataFrame:
    """Inner- or left-join `df` to a lookup table with few rows per key, salting the hot keys.

    A lookup within the session's broadcast threshold is simply broadcast. Otherwise the rows of a
    hot key are hashed into salt buckets by `salt_by`, and its lookup rows are replicated to each
    bucket. Hot keys are detected by sampling, which affects task balance but not the result. The
    sample is drawn from `df`, or from `sampled` if that has the same keys and is cheaper to read.
    `rows_per_lane` is the bucket size and defaults to the session's `ROWS_PER_SALT_BUCKET_SETTING`.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, on, how)
    if rows_per_lane is None:
        rows_per_lane = int(
            df.sparkSession.conf.get(
                ROWS_PER_SALT_BUCKET_SETTING, str(ROWS_PER_SALT_BUCKET)
            )
        )
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, rows_per_lane)
    keys = (df if sampled is None else sampled).select(on).dropna()
    counts = keys.sample(samples_per_bucket / rows_per_lane, seed=0).groupBy(on).count()
    hot_keys = counts.select(
        on, F.expr(f"count DIV {samples_per_bucket} AS _lanes")
    ).filter("_lanes > 1")
    hot_keys, hot_key_count = materialize_counting(
        hot_keys.orderBy(F.desc("_lanes")).limit(_MAX_HOT_KEYS)
    )
    if not hot_key_count:
        return df.join(lookup, on, how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys), on, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )

    bucket_count = F.coalesce("_lanes", F.lit(1))
    salted = add_salt(df, F.pmod(F.xxhash64(salt_by), bucket_count))
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), bucket_count - 1)))
    return salted.join(replicated, [on, "_lane"], how).drop("_lane")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys` and rows that do not.

    A bitmap of the key hashes is broadcast. It has no false negatives but allows false positives,
    so an exact join must follow. The `on` columns must have the same types in both DataFrames.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 6), {_SIEVE_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


class RangeSlicer:
    """Splits large groups into ordered ranges (slices) that can be processed in parallel.

    Range boundaries come from a sample, which affects only how evenly the slices are sized.
    `order_by` is ascending and must uniquely identify each row within its group.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> None:
        self._key = F.struct(*partition_by, *order_by)
        self._group_hash = f"xxhash64({', '.join(partition_by)})"
        slice_size = max(rows_per_slice, df.count() // _MAX_CUTS)
        samples_per_boundary = min(_SAMPLES_PER_BOUNDARY, slice_size)
        sample = df.sample(samples_per_boundary / slice_size, seed=0).withColumn(
            "_key", self._key
        )
        self._key_type = sample.schema["_key"].dataType
        sample = sample.withColumn("_key", _truncate_key(F.col("_key"), self._key_type))
        group_window = Window.partitionBy(*partition_by).orderBy("_key")
        self._cuts = (
            sample.withColumn("_place", F.row_number().over(group_window))
            .filter(F.col("_place") % samples_per_boundary == 0)
            .orderBy("_key")
            .select(
                F.to_json("_key").alias("key"),
                F.expr(self._group_hash).alias("group_hash"),
            )
            .take(2 * _MAX_CUTS)
        )

    def add_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add the slice index as `name`: non-decreasing within a large group, null in other groups.

        A binary search counts the boundaries at or before each row. Each step is a separate
        projection over only the boundaries it can reach, which keeps the search in generated code
        and avoids a join.
        """
        if not self._cuts:
            return df.withColumn(name, F.lit(None).cast("int"))
        large_group_hashes = ", ".join(
            map(str, sorted({boundary.group_hash for boundary in self._cuts}))
        )
        start = F.when(F.expr(f"{self._group_hash} IN ({large_group_hashes})"), 0)
        df = df.withColumns({"_key": self._key, name: start})
        for step in (1 << bit for bit in reversed(range(len(self._cuts).bit_length()))):
            keys = ",".join(
                boundary.key for boundary in self._cuts[step - 1 :: 2 * step]
            )
            midpoint = F.get(
                F.from_json(F.lit(f"[{keys}]"), ArrayType(self._key_type)), name
            )
            in_upper_half = F.when(midpoint <= F.col("_key"), 1).otherwise(0)
            df = df.withColumn(name, 2 * F.col(name) + in_upper_half)
        return df.withColumn(name, evaluate_once(F.col(name))).drop("_key")


def running_total(
    df: DataFrame,
    name: str,
    value: ColumnOrName,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slicer: RangeSlicer | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row, as `name`.

    A plain window would sort a whole group in one task. Here each slice of a large group is summed
    independently and then offset by the total of the preceding slices.

    `df` is read several times, so pass a stored or materialized table. Neither `value` nor the
    `partition_by` columns may be null.
    """
    sliced = (slicer or RangeSlicer(df, partition_by, order_by)).add_slice(df, "_slice")
    slice_key = [*partition_by, "_slice"]
    preceding_slices = (
        Window.partitionBy(*partition_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(F.isnotnull("_slice"))
        .groupBy(*slice_key)
        .agg(F.sum(value).alias("_subtotal"))
        .select(*slice_key, F.sum("_subtotal").over(preceding_slices).alias("_carried"))
    )
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # `offsets` is safe to broadcast: at most two rows per boundary, and boundaries are capped.
    return (
        sliced.withColumn(name, F.sum(value).over(slice_window))
        .join(F.broadcast(offsets), slice_key, "left")
        .select(
            *df.columns, (F.col(name) + F.coalesce("_carried", F.lit(0))).alias(name)
        )
    )


def add_row_numbers(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slicer: RangeSlicer | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `name`. See `running_total` for input requirements."""
    return running_total(df, name, F.lit(1), partition_by, order_by, slicer)


def assign_surrogate_keys(
    df: DataFrame,
    name: str,
    start_after: int | Column,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add consecutive ids after `start_after` as `name`, in the given order, using one shuffle."""
    # The source partition id breaks ties, so even many identical rows are spread across partitions.
    # Unlike a random salt, it stays the same when a lost task is retried.
    ordered = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    # These ids are consecutive within a partition, and stable once materialized.
    with_ids = materialize(ordered.withColumn(name, F.monotonically_increasing_id()))
    # Collects one row per shuffle partition, regardless of the input size.
    partition_stats = (
        with_ids.groupBy("_range").agg(F.count("*"), F.max(name)).collect()
    )
    offsets, cumulative_count = {}, 0
    for partition_id, row_count, max_id in sorted(partition_stats):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_id
    offsets_json = json.dumps(
        [offsets.get(i) for i in range(max(offsets, default=0) + 1)]
    )
    offset = F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), "_range")
    return with_ids.withColumn(name, F.col(name) + offset + start_after).drop("_range")


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, unless `df` can be broadcast, so the other side is never sorted.

    `df` should have about one row per join key.
    """
    return df if fits_broadcast(df) else df.hint("shuffle_hash")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    size_in_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_in_bytes <= conf.autoBroadcastJoinThreshold()


def _truncate_key(key: Column, key_type: StructType) -> Column:
    def truncate_field(name: str) -> Column:
        is_string = isinstance(key_type[name].dataType, StringType)
        return (
            F.substring(key[name], 1, _MAX_BOUNDARY_TEXT_LENGTH)
            if is_string
            else key[name]
        ).alias(name)

    return F.struct(*map(truncate_field, key_type.names))
