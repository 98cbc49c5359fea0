"""Test the permutation index against brute-force nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import InvertedIndex, build_index
from tests.llm.support import table


def make_embeddings(spark, rows):
    return table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))


def recall(neighbours, points):
    """Return recall@10 against the exact nearest neighbours. Ids are indices into `points`."""
    hits = 0
    for row in neighbours:
        distances = np.linalg.norm(points - points[row.query_id], axis=1)
        assert row.vec_id != row.query_id
        assert row.score == pytest.approx(distances[row.vec_id], rel=1e-12)
        hits += distances[row.vec_id] <= np.partition(distances, 10)[10]
    return hits / (10 * len(points[::100]))


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    rankings = [rng.permutation(12)[:5].tolist() for _ in range(30)]

    def get_rank(ranking, pivot):
        return ranking.index(pivot) if pivot in ranking else 5

    expected = [
        sum(abs(get_rank(r, p) - get_rank(rankings[0], p)) for p in range(12))
        for r in rankings
    ]
    assert (
        InvertedIndex(np.array(rankings), 12).footrule(np.array(rankings[0])).tolist()
        == expected
    )


def test_recall_on_generated_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    neighbours = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert recall(neighbours, np.array(embeddings["embedding"].to_pylist())) >= 0.95


def test_recall_across_shards_and_blocks_with_heavily_duplicated_vector(spark):
    points = np.random.default_rng(0).normal(1000, 1, (3000, 16))
    points[::3] = points[0]
    vectors_df = make_embeddings(spark, enumerate(points.tolist()))
    neighbours = (
        build_index(vectors_df)
        .search(vectors_df, task_bytes=500_000)
        .filter("query_id % 100 = 0")
    )
    neighbours = sorted(neighbours.collect())
    assert recall(neighbours, points) >= 0.95
    assert [row.vec_id for row in neighbours[:10]] == list(range(3, 33, 3))


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 3]),
        (2, [1, 3]),
        (2, [1, 9]),
        (3, [4]),
        (4, [1, 0, 4]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
    ]
    vectors_df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    neighbours = sorted(build_index(vectors_df).search(vectors_df).collect())
    assert neighbours[:6] == [
        *((1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, 4.0)),
        *((2, 1, 1, 3.0), (2, 2, 3, math.sqrt(18)), (2, 3, 4, 5.0)),
    ]
    assert len(neighbours) == 12


def test_float32_vectors_keep_their_type_and_distances_use_float64(spark):
    vectors_df = table(
        spark, [(1, [0.1, 3e38])], vec_id="int64", embedding=pa.list_(pa.float32())
    )
    index = build_index(vectors_df)
    assert dict(index.entries.dtypes)["vector"] == "array<float>"
    (neighbour,) = index.search(make_embeddings(spark, [(2, [0.1, -3e38])])).collect()
    assert neighbour.score == pytest.approx(float(np.float32(3e38)) + 3e38, rel=1e-15)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_no_rows_when_index_has_no_other_vectors(spark, rows):
    index = build_index(make_embeddings(spark, rows))
    assert index.search(make_embeddings(spark, [(1, [1.0])])).collect() == []
