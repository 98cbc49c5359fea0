"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.prefix_free import (
    ParsingParams,
    rank_strings,
    sort_suffixes,
    enumerate_windows,
)
from tallyhouse.llm.repeats import _TextBlock, remove_duplicate_spans
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_remove_repeats(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans, deduplicated, offset = [], b"", 0
        for is_duplicate, run in groupby(duplicate_mask):
            end = offset + len(list(run))
            spans += [(offset, end)] * is_duplicate
            deduplicated += b"" if is_duplicate else data[offset:end]
            offset = end
        yield doc_id, len(data), tuple(spans), deduplicated


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_duplicate_spans(documents(spark, rows), window, **options).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )
    assert actual == Counter(brute_force_remove_repeats(rows, window))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(b"\0\1\xff"), max_size=30).map(bytes), min_size=1)
)
def test_rank_strings_uses_lexicographic_byte_order(strings):
    strings += [b"common prefix, " + string for string in strings]
    offsets = lengths_to_offsets(list(map(len, strings)))
    ranks = rank_strings(
        np.frombuffer(b"".join(strings), np.uint8), offsets[:-1], offsets[1:]
    )
    assert ranks.tolist() == list(map(sorted(set(strings)).index, strings))


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=40, max_size=300), st.sampled_from([3, 4, 9, 20, 40]))
def test_prefix_free_parsing_yields_sorted_suffixes(text, window):
    params = ParsingParams(window)
    docs = pa.table({"doc_id": [1], "draw": [0], "block": [0], "text": [text.encode()]})
    contexts = np.concatenate(list(_TextBlock(docs).contexts(params)))
    suffixes = [
        contexts["text"][
            row, params.anchor - lead : params.width - contexts["near"][row]
        ]
        for row, lead in zip(*enumerate_windows(contexts), strict=True)
    ]
    all_windows = [
        text[start : start + window] for start in range(len(text) - window + 1)
    ]
    assert [suffix[:window].tobytes().decode() for suffix in suffixes] == all_windows

    order, is_new_window = sort_suffixes(params, contexts)
    sorted_suffixes = [suffixes[index].tobytes() for index in order]
    assert sorted_suffixes == sorted(sorted_suffixes)
    pairs = zip(sorted_suffixes, [b"", *sorted_suffixes], strict=False)
    assert is_new_window.tolist() == [
        curr[:window] != prev[:window] for curr, prev in pairs
    ]


def test_duplicate_span_requires_100_bytes_within_one_document(spark):
    passage = generate_text(100, 1).encode("ascii", "ignore").decode()[:100]
    rows = [
        (1, f"<{passage}>"),
        (2, passage[:99]),
        (3, passage[99:]),
        (4, f"[{passage}]"),
    ]
    result = (
        remove_duplicate_spans(documents(spark, rows))
        .filter("size(removed) > 0")
        .collect()
    )
    assert [(row.doc_id, row.removed, row.kept) for row in result] == [
        (4, [(1, 101)], b"[]")
    ]


@pytest.mark.parametrize("settings", [{}, {"block_bytes": 20_000, "crowd": 3}])
def test_duplicate_documents_shared_passages_and_edge_cases(spark, settings):
    passage = generate_text(80, 1)
    line = generate_text(13, 2)
    rows = [
        (n, f"{generate_text(30, n)} {passage[n:]} {generate_text(9, -n)}\n{line}\n{n}")
        for n in range(10, 70)
    ]
    rows += [(n, generate_text(70, 3)) for n in range(100, 130)]
    rows += [(200, "a" * 1000), (201, "żó" * 400), (202, passage * 3), (None, passage)]
    assert_matches_brute_force(
        spark, rows + make_edge_case_documents(), 100, **settings
    )


@pytest.mark.parametrize(("window", "crowd"), [(3, 1), (12, 5), (17, 10**6)])
def test_random_texts_over_binary_alphabet(spark, window, crowd):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, window, block_bytes=1000, crowd=crowd)


def test_many_duplicate_rows(spark):
    repeated_text = generate_text(40, 1) * 2
    rows = (
        [(5, repeated_text)] * 60
        + [(None, None)] * 300
        + [(6, "y" * 99), (7, "z" * 100)] * 40
    )
    rows += [
        (1, repeated_text[:120]),
        (9, f"{repeated_text[50:200]} and more"),
        (8, "z" * 100),
    ]
    assert_matches_brute_force(spark, rows, 100, block_bytes=2000)


def test_large_shard_sorted_in_multiple_steps(spark):
    rows = [(n, generate_text(9000, n % 20)) for n in range(30)] + [(50, "x" * 300_000)]
    assert_matches_brute_force(spark, rows, 16)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_generated_documents(spark, data_root):
    records = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"]) for row in records]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(rows, 100)
    )
    assert any(row[2] for row in expected)
    assert (
        collect_multiset(queries.repeated_text(spark, str(data_root / "sf0.001")))
        == expected
    )
