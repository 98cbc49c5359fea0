"""Test sequence packing against naive first-fit and by unpacking sequences into documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    CapacityTree,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tallyhouse.llm.tokens import load_tokenizer, read_vocabulary
from tests.llm.support import documents, make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return load_tokenizer(vocabulary)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_capacity_tree_matches_naive_first_fit(lengths):
    tree = CapacityTree(len(lengths), 20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            n for n, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_sequences_contain_every_token_exactly_once(spark, vocabulary, tokenizer):
    rows = [
        (n, generate_text(3 * n, n)) for n in range(80)
    ] + make_edge_case_documents()
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), vocabulary, 2, capacity=100, docs_per_group=20
    )
    actual = Counter()
    for sequence in assemble_sequences(pack_chunks(chunks_df, 100), 7, 100).collect():
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            offset += chunk.length
            actual[chunk.doc_id, *ids[chunk.offset : offset]] += 1
        assert ids[offset:] == [7] * (0 if offset.bit_count() == 1 else 100 - offset)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, *ids[start : start + 100]) for start in range(0, len(ids), 100)
        )
    assert actual == expected


def test_identical_rows_are_distributed_across_groups(spark, vocabulary):
    chunks_df = tokenize_and_chunk(
        documents(spark, [(1, "same")] * 600), vocabulary, 2, docs_per_group=60
    )
    assert max(Counter(row.group for row in chunks_df.collect()).values()) < 120


def test_generated_documents_pack_with_minimal_padding(spark, generated):
    sequence_lengths = defaultdict(int)
    for chunk in queries.packed_pieces(spark, generated).collect():
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 4096
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 4096 + 2


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pack_chunks(tokenize_and_chunk(documents(spark, []), vocabulary, 2)).collect()
        == []
    )
