"""Small helpers for working on Arrow batches with NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# 2**64 divided by the golden ratio. Multiplying by it spreads a value into the upper bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Ranges of rows with about `max_bytes` of text each. No text is cut."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    cuts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // max_bytes))
    return (slice(*bounds) for bounds in pairwise([*cuts.tolist(), len(texts)]))


def split_batches(batches: Batches, max_bytes: int) -> Batches:
    """The same rows in batches with about `max_bytes` in the column `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], max_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, split at ASCII white space, and the offsets of the texts in them."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = pieces.flatten()
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each place belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For large integer arrays this is faster than `np.unique`."""
    values = np.sort(values)
    return values[is_run_start(values)]
