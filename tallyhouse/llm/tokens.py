"""Executor-side token encoding and decoding, using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    text_slices,
)

# A pre-tokenizer: returns words that can be tokenized independently, and each text's word offset.
# Use `arrays.split_words` for tokenizers that discard whitespace.
WordSplit = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# The tokenizer needs a few hundred bytes of memory per input byte in a call.
_BYTES_PER_CALL = 64 << 10

_Built = TypeVar("_Built")


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory`, which defaults to `$TOKENIZER_DIR`.

    The contents are shipped with the tasks, so executors do not need access to the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(vocabulary: str) -> Tokenizer:
    # Disable parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(vocabulary)


def cache_per_worker(
    spark: SparkSession, vocabulary: str, factory: Callable[[str], _Built]
) -> Callable[[], _Built]:
    """Return a getter that lazily calls `factory(vocabulary)` and caches the result per worker.

    A Python worker reuses a broadcast value across tasks, including anything stored in it.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create() -> _Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["vocabulary"])
        return cache["built"]

    return get_or_create


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, without adding special tokens."""
    ids, lengths = [np.zeros(0, np.int32)], []
    for rows in text_slices(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        ids.append(
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
        )
        lengths += map(len, encodings)
    return np.concatenate(ids), lengths_to_offsets(lengths)


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that keep their leading space; the `WordSplit` for byte-level BPE."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    # Do not split before a non-ASCII character, since it may itself be whitespace.
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) & (data[1:] > ord(" ")) & (data[1:] < 127)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).cast(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class Encoder:
    """Applies `encode_texts` to successive batches, with an optional word cache.

    With a `split` compatible with the tokenizer, it produces the same ids several times faster by
    caching the first `max_words` distinct words seen, which in practice include the frequent ones.
    """

    def __init__(
        self, tokenizer: Tokenizer, split: WordSplit | None, max_words: int = 1 << 20
    ) -> None:
        self._tokenizer = tokenizer
        self._split = split
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._split is None:
            return encode_texts(self._tokenizer, texts)
        words, word_offsets = self._split(texts)
        words = words.dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return (
            ids_per_word.flatten().to_numpy(),
            lengths_to_offsets(ids_per_word.value_lengths())[word_offsets],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `words`, encoding any cache misses."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, list_array(*encode_texts(self._tokenizer, new_words))]
        )
        self._words = pa.concat_arrays([self._words, new_words])[: self._max_words]
        self._ids = ids[: self._max_words]
        return ids.take(indices)


class Decoder:
    """Decodes the output of `encode_texts` back to text, including special tokens.

    In byte-level BPE each id maps to fixed bytes, so a whole batch is decoded with a single table
    lookup. Other tokenizers decode each text separately.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        is_byte_level = isinstance(tokenizer.decoder, decoders.ByteLevel)
        self._tokenizer = None if is_byte_level else tokenizer
        self._bytes = _token_bytes(tokenizer) if is_byte_level else None

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        if self._bytes is None:
            texts = list_array(ids, offsets).to_pylist()
            return self._tokenizer.decode_batch(texts, skip_special_tokens=False)
        data, token_offsets = flatten_bytes(self._bytes.take(ids))
        texts = binary_array(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the lookup table from token id to bytes for a byte-level BPE tokenizer."""
    # In tokens, visible Latin-1 characters represent their own byte. Other bytes map to U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
    id_to_bytes = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", errors="replace")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        id_to_bytes[token_id] = token.content.encode()
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )
