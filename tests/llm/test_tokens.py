"""Tests that per-word encoding and lookup-table decoding match the reference tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import lengths_to_offsets, split_words
from tallyhouse.llm.tokens import (
    Decoder,
    Encoder,
    load_tokenizer,
    read_vocabulary,
    split_before_spaces,
)

EDGE_CASE_FRAGMENTS = [*"aΣİ's1.   \n\x0b\x1c\x85\xa0\u0301\u2003🙂", "<|endoftext|>"]
TEXTS = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join) | st.text()
)


@pytest.mark.parametrize(
    ("name", "split"),
    [("word_bpe_49k.json", split_words), ("byte_bpe_50k.json", split_before_spaces)],
)
def test_word_cache_preserves_token_ids(name, split):
    tokenizer = load_tokenizer(read_vocabulary(name))
    encoder = Encoder(tokenizer, split, max_words=50)

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(TEXTS, min_size=1))
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decoder_matches_tokenizer_for_all_token_ids(name):
    tokenizer = load_tokenizer(read_vocabulary(name))
    sequences = [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    sequences += [
        [],
        tokenizer.encode("".join([*EDGE_CASE_FRAGMENTS, *map(chr, range(0x800))])).ids,
    ]
    token_ids = np.array([token_id for sequence in sequences for token_id in sequence])
    decoded = Decoder(tokenizer).decode(
        token_ids, lengths_to_offsets(list(map(len, sequences)))
    )
    assert decoded == tokenizer.decode_batch(sequences, skip_special_tokens=False)
