"""Mix corpus sources to target weights by sampling whole documents to fit word budgets.

Each source's target splits into full passes over the source and a remainder. The remainder is a
subset-sum problem over the source's document size histogram, which stays small even for large
sources: `n` distinct sizes require about `n * n / 2` words. The solution gives the number of
documents to sample at each size, and a seeded hash selects them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten_bytes, text_slices
from tallyhouse.llm.corpus import (
    NUM_SALT_BUCKETS,
    document_id,
    repeat_rows,
    text_hash,
    text_or_empty,
)
from tallyhouse.operators.skew import assign_surrogate_keys
from tallyhouse.scratch import materialize, materialize_counting

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

# Words of each remainder reserved for the knapsack solver, whose DP table is twice this size.
KNAPSACK_WORDS = 1 << 16


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a function that weights sources by name. Null and unlisted sources get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source") == name, float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns `weights` round-robin in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = assign_surrogate_keys(
            sources, "place", -1, [F.isnull("source"), "source"]
        )
        weight = F.get(
            F.lit(list(map(float, weights))),
            (F.col("place") % len(weights)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
    lanes: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `source`, `size`, `source_size`, `target` and `copies` per row.

    Sizes are word counts, split on ASCII whitespace. A `budget_share` fraction of all words is
    allocated to sources by weight. Each `target` is capped at `max_passes` times the source size,
    and the excess is redistributed. `copies` is the number of times a document appears in the mix,
    at most `max_passes`. A source meets its target exactly if its document sizes allow, and
    otherwise gets the closest total found. The result depends on `seed` and the rows, but not on
    row order, partitioning or `lanes` (the number of salt buckets).

    A null source is treated as a separate source. Null and empty texts have size 0 and are included
    only in full passes. Texts are never truncated. Rows with null or duplicate ids are counted
    independently. Empty input produces empty output.
    """
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct("source").alias("stratum")
    size = F.arrow_udf(_count_words, "bigint")(text_or_empty()).alias("size")
    doc_sizes = docs.select(document_id(), text_hash(), stratum, size)
    # The sampling hash cannot distinguish identical rows, so collapse them and keep a count.
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("twins"))
    )
    # Buckets are hash ranges, so bucket order matches document order within each size.
    sample_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text_hash", F.lit(seed)), 24
    )
    doc_sizes = doc_sizes.withColumns(
        {"draw": sample_hash, "lane": F.shiftright(sample_hash * lanes, 40)}
    )

    bucket_keys = ["stratum", "size", "lane"]
    bucket_counts = doc_sizes.groupBy(*bucket_keys).agg(F.sum("twins").alias("in_lane"))
    histogram = doc_sizes.groupBy("stratum", "size").agg(F.sum("twins").alias("count"))
    histogram = materialize(histogram.hint("rebalance"))
    sources = histogram.groupBy("stratum.source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = allocate_source_targets(weight_fn(sources), budget_share, max_passes)
    quotas = _compute_quotas(
        histogram.join(targets.select(stratum, "target"), "stratum"), seed
    )

    bucket_window = Window.partitionBy("stratum", "size").orderBy("lane")
    n_preceding = F.sum("in_lane").over(bucket_window) - F.col("in_lane")
    bucket_offsets = bucket_counts.withColumn("ahead", n_preceding).join(
        quotas, ["stratum", "size"]
    )
    doc_window = Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id", "text_hash")
    n_preceding = F.col("ahead") + F.sum("twins").over(doc_window) - F.col("twins")
    ranked = doc_sizes.join(bucket_offsets, bucket_keys).withColumn(
        "ahead", n_preceding
    )
    is_sampled = F.col("ahead") + F.col("copy") <= F.col("quota")
    return repeat_rows(ranked, F.col("twins")).select(
        *("doc_id", "text_hash", "stratum.source", "size", "source_size", "target"),
        (F.col("passes") + is_sampled.cast("int")).alias("copies"),
    )


def allocate_source_targets(
    sources: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Add `target` to (`source_size`, `weight`) rows by water-filling up to each source's cap."""
    sources, total_words = materialize_counting(sources, F.sum("source_size"))
    cap = (F.col("source_size") * max_passes).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_rate = (
            (budget_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_rate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_rate


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return per-size document quotas, capped at `counts`, whose total is closest to `budget`.

    All but `KNAPSACK_WORDS` words are allocated proportionally across sizes to preserve the
    source's document length distribution. The knapsack solver fills the remainder.
    """
    quotas = np.zeros_like(counts)
    fraction = max(budget - KNAPSACK_WORDS, 0) / max(int(sizes @ counts), 1)
    carry = 0.0
    for idx in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        carry += fraction * sizes[idx] * counts[idx]
        quotas[idx] = min(counts[idx], carry // sizes[idx])
        carry -= quotas[idx] * sizes[idx]
    return quotas + _bounded_knapsack(
        sizes, counts - quotas, budget - int(sizes @ quotas), seed
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Find the subset sum closest to `budget` by dynamic programming, taking the lower on ties."""
    # Any sum above twice the budget is further from it than the empty subset.
    max_sum = 2 * budget
    items = [
        (size_idx, quantity)
        for size_idx in np.flatnonzero((sizes > 0) & (sizes <= max_sum))
        for quantity in _binary_split(min(counts[size_idx], max_sum // sizes[size_idx]))
    ]
    is_reachable = np.zeros(max_sum + 1, bool)
    is_reachable[0] = True
    last_item = np.zeros(max_sum + 1, np.int32)
    for item_idx in np.random.default_rng(seed).permutation(len(items)):
        if is_reachable[budget]:
            break
        size_idx, quantity = items[item_idx]
        n_words = sizes[size_idx] * quantity
        new_sums = (
            np.flatnonzero(is_reachable[:-n_words] & ~is_reachable[n_words:]) + n_words
        )
        is_reachable[new_sums], last_item[new_sums] = True, item_idx
    sums = np.flatnonzero(is_reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros_like(counts)
    while remaining:
        size_idx, quantity = items[last_item[remaining]]
        selected_counts[size_idx] += quantity
        remaining -= sizes[size_idx] * quantity
    return selected_counts


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover 0 through `count`."""
    power = 1
    while count > 0:
        yield min(power, count)
        count, power = count - power, 2 * power


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute the full `passes` and the `quota` of extra documents for each source and size."""

    def compute_source_quotas(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("size")
        sizes = bins["size"].to_numpy()
        counts = bins["count"].to_numpy()
        source_size = int(sizes @ counts)
        target_words = math.floor(bins["target"][0].as_py() + 0.5)
        passes, remainder = divmod(target_words, max(source_size, 1))
        return pa.table(
            {
                **{name: bins[name] for name in ("stratum", "size", "target")},
                "source_size": np.full(len(bins), source_size),
                "passes": np.full(len(bins), passes),
                "quota": fit_budget(sizes, counts, remainder, seed),
            }
        )

    return histogram.groupBy("stratum").applyInArrow(
        compute_source_quotas,
        "stratum struct<source: string>, size bigint, target double, source_size bigint,"
        " passes bigint, quota bigint",
    )


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in text_slices(texts, 1 << 20):
        data, offsets = flatten_bytes(texts[row_slice])
        is_space = (data == 32) | ((data >= 9) & (data <= 13))
        follows_boundary = np.concatenate([[True], is_space])
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        counts[row_slice] = np.diff(np.searchsorted(word_starts, offsets))
    return pa.array(counts)
