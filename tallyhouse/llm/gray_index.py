"""Find 64-bit fingerprints within a small Hamming distance, using a Gray-ordered tree index.

When sorted by Gray code rank, neighbouring fingerprints share many bits. Each node of a tree over
that order stores the bits shared by all fingerprints below it, as masks of their common `ones` and
common `zeros`. The lower bound on the distance between two nodes can only grow with depth, so once
it exceeds the threshold, the whole pair of subtrees is pruned (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce", 2015).

Fingerprints that differ in `d` bits agree in at least one of any `d + 1` blocks of bits. The order
is therefore built once with each block as the prefix (`lead`), and the prefix ranges of two nodes
must also overlap. This prunes much earlier without missing any match.

The levels above the fixed-size *pages* are DataFrames, traversed with joins. Each remaining pair of
pages is searched within a task, so task size stays bounded even when prefixes are skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Batches
from tallyhouse.operators.skew import assign_surrogate_keys

PAGE_SIZE = 1 << 14
_FAN_OUT = 64
_PAIRS_PER_BATCH = 1 << 15


class _TreeLevel(NamedTuple):
    """The nodes on one level of a page's binary tree."""

    ones: np.ndarray
    zeros: np.ndarray
    first_lead: np.ndarray
    last_lead: np.ndarray


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`source`, `target`) spanning the connected components of matching fingerprints.

    Fingerprints match if they differ in at most `max_distance` bits. The `fingerprint` column of
    `fingerprints_df` must be unique. Each task reduces its matches to a spanning forest, so a dense
    cluster does not emit all of its pairs.
    """
    entries_df = assign_surrogate_keys(
        _rotate_fingerprints(fingerprints_df, max_distance),
        "place",
        -1,
        ["lead", "rank"],
    )
    entries_df = entries_df.withColumn("node", F.expr(f"place DIV {page_size}"))
    summaries_df = entries_df.groupBy("node").agg(
        F.bit_and("fingerprint").alias("ones"),
        F.bit_and(F.bitwise_not("fingerprint")).alias("zeros"),
        F.min("lead").alias("first_lead"),
        F.max("lead").alias("last_lead"),
    )
    pairs_df = _find_candidate_node_pairs(
        summaries_df, -(-entries_df.count() // page_size), max_distance
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", "fingerprint", "lead"))
    )
    pages_df = entries_df.groupBy("node").agg(sorted_entries.alias("entries"))
    pages_df = pages_df.select("node", "entries.fingerprint", "entries.lead")
    for side in ("left", "right"):
        pairs_df = pairs_df.join(
            pages_df.toDF(side, f"{side}_codes", f"{side}_leads"), side
        )

    def search_page_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield _link_pages(batch.slice(row, 1), max_distance)

    return pairs_df.mapInArrow(search_page_pairs, "source bigint, target bigint")


def gray_rank(code: Column) -> Column:
    """Return the position of a 64-bit `code` in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _rotate_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return a row per fingerprint and block, with its Gray `rank` when that block is the prefix."""
    n_blocks = max_distance + 1
    if not 1 <= n_blocks <= 64:
        raise ValueError("max_distance must be between 0 and 63")
    width = min(64 // n_blocks, 32)
    code = F.col("fingerprint")
    rotated = [
        F.shiftleft(code, block * width).bitwiseOR(
            F.shiftrightunsigned(code, 64 - block * width)
        )
        for block in range(n_blocks)
    ]
    entries_df = fingerprints_df.select(code, F.posexplode(F.array(*rotated)))
    entries_df = entries_df.withColumn("rank", gray_rank(F.col("col")))
    # The leading bits of a rank map one-to-one to the leading bits of the code.
    prefix = F.shiftleft(F.col("pos").cast("bigint"), width) + F.shiftright(
        "rank", 64 - width
    )
    return entries_df.select(code, "rank", prefix.alias("lead"))


def _find_candidate_node_pairs(
    nodes_df: DataFrame, n_nodes: int, max_distance: int
) -> DataFrame:
    """Return the node pairs (`left` <= `right`) on one level whose subtrees may contain a match."""
    if n_nodes <= 1:
        return nodes_df.sparkSession.range(n_nodes).selectExpr(
            "id AS left", "id AS right"
        )
    nodes_df = nodes_df.withColumn("parent", F.expr(f"node DIV {_FAN_OUT}"))
    parents_df = nodes_df.groupBy(F.col("parent").alias("node")).agg(
        F.bit_and("ones").alias("ones"),
        F.bit_and("zeros").alias("zeros"),
        F.min("first_lead").alias("first_lead"),
        F.max("last_lead").alias("last_lead"),
    )
    children_df = nodes_df.select("parent", F.struct("*"))
    return (
        _find_candidate_node_pairs(parents_df, -(-n_nodes // _FAN_OUT), max_distance)
        .join(children_df.toDF("left", "a"), "left")
        .join(children_df.toDF("right", "b"), "right")
        .filter("a.node <= b.node AND b.first_lead <= a.last_lead")
        .filter(
            F.expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)") <= max_distance
        )
        .selectExpr("a.node AS left", "b.node AS right")
    )


def _link_pages(pair: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches between two pages, or within a single page."""
    left, left_prefixes, right, right_prefixes = (
        pair[f"{side}_{name}"].flatten().to_numpy()
        for side in ("left", "right")
        for name in ("codes", "leads")
    )
    is_same_page = pair["left"].equals(pair["right"])
    codes, right_offset = (
        (left, 0) if is_same_page else (np.concatenate([left, right]), len(left))
    )
    height = (max(len(left), len(right)) - 1).bit_length()
    trees = _build_tree(left, left_prefixes, height), _build_tree(
        right, right_prefixes, height
    )
    roots = np.arange(len(codes))
    for a, b in _iter_candidate_leaf_pairs(*trees, is_same_page, max_distance):
        roots = _union_sets(roots, a, b + right_offset)
    linked = np.flatnonzero(codes != codes[roots])
    return pa.record_batch({"source": codes[linked], "target": codes[roots[linked]]})


def _build_tree(
    codes: np.ndarray, prefixes: np.ndarray, height: int
) -> list[_TreeLevel]:
    """Build a page's tree levels, root first. Padding leaves never match or affect a parent."""

    def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
        return np.concatenate(
            [values, np.full((1 << height) - len(values), fill_value)]
        )

    limits = np.iinfo(np.int64)
    masks = (pad(mask, -1).view(np.uint64) for mask in (codes, ~codes))
    levels = [_TreeLevel(*masks, pad(prefixes, limits.max), pad(prefixes, limits.min))]
    merge_ops = (np.bitwise_and, np.bitwise_and, np.minimum, np.maximum)
    for _ in range(height):
        fields = zip(merge_ops, levels[-1], strict=True)
        levels.append(
            _TreeLevel(*(merge(values[::2], values[1::2]) for merge, values in fields))
        )
    return levels[::-1]


def _iter_candidate_leaf_pairs(
    left: list[_TreeLevel],
    right: list[_TreeLevel],
    is_same_tree: bool,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching leaf pairs by traversing both trees depth-first, in bounded batches."""
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        x, y = left[depth], right[depth]
        min_distance = np.bitwise_count(x.ones[a] & y.zeros[b] | x.zeros[a] & y.ones[b])
        overlap = (x.first_lead[a] <= y.last_lead[b]) & (
            y.first_lead[b] <= x.last_lead[a]
        )
        is_candidate = overlap & (min_distance <= max_distance)
        if is_same_tree:
            is_candidate &= a <= b
        a, b = a[is_candidate], b[is_candidate]
        if depth == len(left) - 1:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((depth + 1, a[batch_slice], b[batch_slice]))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`a`, `b`) pair in a union-find forest with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
