"""Tests for SimHash near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.gray_index import gray_rank, find_spanning_edges
from tallyhouse.llm.simhash import find_near_duplicates
from tests.llm.support import (
    collect_multiset,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    table,
    split_words,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(500).select(F.xxhash64("id").alias("rank"))
    gray_code = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    assert ranks_df.filter(gray_rank(gray_code) != F.col("rank")).count() == 0


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 1 << 14), (3, 21), (6, 300), (0, 300)]
)
def test_index_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(10):
            flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
            fingerprint ^= sum(1 << bit for bit in flipped_bits)
            fingerprints.add(fingerprint)
    fingerprints |= {0xABCDEF << 40 | rng.getrandbits(18) << 7 for _ in range(400)}
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = table(spark, zip(fingerprints, strict=True), fingerprint="int64")
    edges = find_spanning_edges(fingerprints_df, distance, page_size).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_exact_duplicates_near_duplicates_and_edge_cases(spark):
    original = generate_text(1500, 1)
    rows = [
        (n, f"{original[: n * 90]} edit {original[n * 90 :]}") for n in range(10, 40)
    ]
    rows += [
        (n, generate_text(n % 7, n)) for n in range(100, 160)
    ] + make_edge_case_documents()
    rows += [(n, "One\tTWO  three\x0cfour") for n in range(200, 260)] + [
        (3, "one two three four")
    ]
    fingerprints = [simhash(text) for _, text in rows]
    components = find_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 3)
    )
    assert len(set(components.values())) < len(components)
    doc_fingerprints = [
        (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]
    docs_with_id = sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    )
    min_doc_ids = {components[fp]: doc_id for doc_id, fp in docs_with_id}

    result_df = find_near_duplicates(documents(spark, rows))
    expected = Counter(
        (doc_id, fp, min_doc_ids.get(components[fp])) for doc_id, fp in doc_fingerprints
    )
    assert (
        collect_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected
    )
    assert result_df.filter("is_first").count() == len(set(components.values()))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
