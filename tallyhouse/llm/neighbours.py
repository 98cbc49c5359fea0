"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a fixed set of *pivots* by distance in nearly the same order. Each vector is
represented by its ranked nearest pivots and added to each pivot's posting list with that rank. A
query reads only the posting lists of its own pivots, scores candidates by Spearman's footrule, and
reranks the best by exact distance (Amato and Savino, "Approximate Similarity Search in Metric
Spaces Using Inverted Files", 2008).

The index is hash-partitioned by id into shards and the queries into blocks, and each task searches
one shard for one block. Partitioning by id avoids skew from clustered or duplicate vectors.
Vectors are stored and shuffled at their original precision and upcast to double only within a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from tallyhouse.llm.corpus import bounded_sample
from tallyhouse.scratch import materialize

# Pivot ids are stored as 16-bit integers.
MAX_PIVOTS = 1 << 15
_VECTORS_PER_BATCH = 256
_UPCAST_TYPES = {"vector": pa.list_(pa.float64()), "permutation": pa.list_(pa.int32())}
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """Holds the `pivots` and `size` indexed `entries` of (`vec_id`, `vector`, `permutation`)."""

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame
    size: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_fraction: float = 0.1,
        task_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Find `k` approximate neighbours per (`vec_id`, `embedding`) query, excluding itself.

        Returns `query_id`, one-based `rank`, `vec_id` and `score`, the exact Euclidean distance.
        Ties go to the smaller id. In each shard, the top `rerank_fraction` of candidates by
        footrule are reranked (at least `20 * k`, plus ties). A fraction of 1 gives an exact search.

        Queries that `build_index` would filter out return no rows. An id with several vectors is
        deduplicated to its minimum distance. If fewer than `k` neighbours exist, all are returned.
        """
        row_bytes = 8 * self.pivots.shape[1] + 4 * self.prefix_length + 16
        rows_per_task = max(task_bytes // row_bytes, 1)
        queries = _filter_valid_vectors(queries)
        n_shards = max(math.ceil(self.size / rows_per_task), 1)
        n_blocks = max(math.ceil(queries.count() / rows_per_task), 1)

        def bucket_and_replicate(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ):
            df = df.withColumn(
                bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
            )
            df = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return df.groupBy("shard", "block")

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, rerank_fraction)

        queries = _with_permutation(queries, self.pivots, self.prefix_length)
        candidates = (
            bucket_and_replicate(self.entries, "shard", n_shards, "block", n_blocks)
            .cogroup(
                bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
            )
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        )
        # Spark limits each task's output to the top `k` rows per query before the shuffle.
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(f"rank <= {k}")


def build_index(
    vectors: DataFrame, n_pivots: int = 4096, prefix_length: int = 128, seed: int = 0
) -> PermutationIndex:
    """Index each (`vec_id`, `embedding`) row by the nearest `prefix_length` of `n_pivots` pivots.

    The pivots are distinct vectors from a seeded sample of `2 * n_pivots` rows. Rows with a null
    id are dropped, as are vectors that are null, empty or zero, or have a null or non-finite
    component. Shorter vectors are treated as zero-padded. Searching an empty index returns no
    rows.
    """
    if not 1 <= n_pivots <= MAX_PIVOTS:
        raise ValueError(f"n_pivots must be between 1 and {MAX_PIVOTS}")
    valid_vectors = _filter_valid_vectors(vectors)
    sample = bounded_sample(valid_vectors, "vec_id", 2 * n_pivots, seed).toArrow()
    candidates = _to_padded_matrix(sample["vector"].combine_chunks()).astype(np.float64)
    pivots = candidates[
        np.sort(np.unique(candidates, axis=0, return_index=True)[1])[:n_pivots]
    ]
    prefix_length = min(prefix_length, len(pivots))
    entries = materialize(_with_permutation(valid_vectors, pivots, prefix_length))
    return PermutationIndex(pivots, prefix_length, entries, entries.count())


class InvertedIndex:
    """Maps each pivot to the rows whose permutations contain it, and its rank in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int) -> None:
        self._n_rows, self._length = permutations.shape
        pivot_order = np.argsort(permutations.ravel()).astype(np.int32)
        self._rows, self._places = np.divmod(pivot_order, self._length)
        self._sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        self._starts = lengths_to_offsets(self._sizes)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance, ranking missing pivots just past the end.

        With no shared pivots, the distance is `length * (length + 1)`. Each shared pivot reduces it
        by twice `length` minus twice the larger of its two ranks, so only shared pivots are read.
        """
        sizes = self._sizes[permutation]
        postings = concat_ranges(self._starts[permutation], sizes)
        max_ranks = np.maximum(
            self._places[postings], np.repeat(np.arange(self._length), sizes)
        )
        overlap_scores = np.bincount(
            self._rows[postings], self._length - max_ranks, self._n_rows
        )
        return self._length * (self._length + 1) - 2 * overlap_scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
    # Spark treats NaN as greater than infinity.
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~F.exists("vector", F.isnull)
    )
    return df.filter(
        F.isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _with_permutation(
    df: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    # Centre on the pivots' median to keep dot products accurate for data far from the origin.
    centre = np.median(pivots, axis=0) if len(pivots) else 0.0
    centred = pivots - centre

    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        nearest = np.empty((len(vectors), prefix_length), np.int16)
        squared_norms = (centred**2).sum(axis=1)
        for start in range(0, len(vectors), _VECTORS_PER_BATCH):
            batch = slice(start, start + _VECTORS_PER_BATCH)
            points = _to_padded_matrix(vectors[batch], centred.shape[1])[
                :, : centred.shape[1]
            ]
            distance_scores = squared_norms - 2 * (points - centre) @ centred.T
            top_pivots = np.argpartition(distance_scores, prefix_length - 1)[
                :, :prefix_length
            ]
            order = np.argsort(np.take_along_axis(distance_scores, top_pivots, 1))
            nearest[batch] = np.take_along_axis(top_pivots, order, 1)
        return list_array(nearest.ravel(), np.arange(len(vectors) + 1) * prefix_length)

    return df.withColumn(
        "permutation", F.arrow_udf(find_nearest_pivots, "array<smallint>")("vector")
    )


def _to_padded_matrix(lists: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding the rows to equal width."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, rerank_fraction: float
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    vectors, permutations = (
        _to_padded_matrix(
            pa.concat_arrays(
                [table[name].combine_chunks().cast(dtype) for table in (shard, block)]
            )
        )
        for name, dtype in _UPCAST_TYPES.items()
    )
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    inverted_index = InvertedIndex(permutations[: len(shard)], permutations.max() + 1)
    n_rerank = max(math.ceil(rerank_fraction * len(shard)), 20 * k)
    nearest: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for row, query_id in enumerate(query_ids.tolist(), len(shard)):
        candidates = np.flatnonzero(ids != query_id)
        if n_rerank < len(candidates):
            footrule = inverted_index.footrule(permutations[row])[candidates]
            candidates = candidates[
                footrule <= np.partition(footrule, n_rerank - 1)[n_rerank - 1]
            ]
        scored = ids[candidates], np.sqrt(
            ((vectors[candidates] - vectors[row]) ** 2).sum(axis=1)
        )
        if query_id in nearest:
            scored = map(np.concatenate, zip(scored, nearest[query_id], strict=True))
        nearest[query_id] = _select_top_k(*scored, k)
    neighbour_ids, scores = zip(*nearest.values(), strict=True)
    result_query_ids = np.repeat(list(nearest), list(map(len, scores)))
    return pa.table(
        [result_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` lowest-scoring distinct ids and their scores."""
    order = np.lexsort([ids, scores])
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]
