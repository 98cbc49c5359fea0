"""Test exact deduplication against a reference that groups by the full text."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.exact_dedup import build_index, find_exact_duplicates
from tests.llm.support import (
    collect_multiset,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
)

ROWS = [
    *((n, generate_text(20, n)) for n in range(100)),
    *(
        (n, generate_text(20, 7).title().replace("Ó", "ó").replace("Ü", "ü"))
        for n in range(100, 170)
    ),
    *(
        (200, "Żółć A"),
        (201, "Żółć a"),
        (202, "żółć a"),
        (203, "żółć a "),
        (None, generate_text(20, 8)),
    ),
    *make_edge_case_documents(),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), not rank, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_bytes": 1500}, {"bucket_bytes": 500, "key_bits": 3}],
    ids=["one bucket", "overflow pages", "colliding keys"],
)
def test_duplicate_groups_match_brute_force(spark, settings):
    result_df = find_exact_duplicates(documents(spark, ROWS), **settings).drop(
        "text_hash"
    )
    assert collect_multiset(result_df) == Counter(brute_force_dedup(ROWS))


def test_directory_doubles_until_buckets_fit_and_distributes_duplicates(spark):
    index = build_index(
        documents(spark, ROWS[:170]), True, bucket_bytes=1500, key_bits=62
    )
    slots = index.directory.collect()
    assert sorted(row.slot for row in slots) == list(range(2**index.depth))
    pointer_counts = Counter((row.bucket, row.local_depth) for row in slots)
    assert all(
        n == 2 ** (index.depth - depth) for (_, depth), n in pointer_counts.items()
    )
    assert len({depth for _, depth in pointer_counts}) > 1
    assert max(collect_multiset(index.entries, "bucket", "page").values()) < 25


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_rows_are_distributed_across_pages_and_deduplicated(spark, doc_id):
    rows = [(doc_id, generate_text(20, 1))] * 120 + [(3, generate_text(20, 2))]
    docs_df = documents(spark, rows).repartition(12)
    index = build_index(docs_df, True, bucket_bytes=500, key_bits=62)
    assert max(collect_multiset(index.entries, "bucket", "page").values()) <= 40
    result_df = find_exact_duplicates(docs_df, bucket_bytes=500).drop("text_hash")
    assert collect_multiset(result_df) == Counter(brute_force_dedup(rows))


def test_case_sensitive_deduplication(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "A"), (3, "a")]), ignore_case=False
    )
    assert collect_multiset(result_df, "doc_id", "keep_id") == Counter(
        [(1, 3), (2, 2), (3, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
