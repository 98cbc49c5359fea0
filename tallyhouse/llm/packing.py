"""Pack tokenized documents into training sequences with little padding.

Documents are randomly assigned to groups, and each group is packed by first-fit decreasing: each
chunk, longest first, goes into the first sequence with enough capacity. A tournament tree of
remaining capacities finds that sequence in logarithmic time (Johnson, "Fast Algorithms for Bin
Packing", 1974). A document is split only if it exceeds the sequence length.

    chunks = tokenize_and_chunk(docs, vocabulary, eos_id=2)
    sequences = assemble_sequences(pack_chunks(chunks), pad_id=0)
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from tallyhouse.llm.corpus import document_id, text_or_empty
from tallyhouse.llm.tokens import Encoder, WordSplit, load_tokenizer, cache_per_worker

SEQUENCE_LENGTH = 4096
_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary,"
    " identity bigint, copy bigint"
)


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Allocate `length` in the first bin where it fits, and return the bin index and offset."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(
                f"No sequence of {self._capacity} tokens has room for {length}"
            )
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    docs_per_group: int = 4096,
    seed: int = 0,
    split: WordSplit | None = None,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `capacity` tokens.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens`, `token_ids` as little-endian unsigned
    32-bit integers, and its document's random `group`. See `Encoder` for `split`.

    A null or empty text yields one chunk containing only `eos_id`. Rows with null or duplicate ids
    are separate documents, and even identical rows are assigned to groups independently. Empty
    input produces empty output.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        vocabulary,
        lambda content: Encoder(load_tokenizer(content), split),
    )

    def chunk_partition(batches: Batches) -> Batches:
        seen_counts = Counter()
        for batch in split_batches(batches, 8 << 20):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype(_TOKEN_ID_DTYPE)
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_idx = parent_indices(n_chunks)
            start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "token_ids": binary_array(
                        ids, lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
                    ),
                    "identity": batch["identity"].take(doc_idx),
                    "copy": _number_duplicates(
                        batch["identity"].to_pylist(), seen_counts
                    )[doc_idx],
                }
            )

    n_groups = max(math.ceil(docs.count() / docs_per_group), 1)
    row_hash = F.xxhash64(document_id(), text_or_empty()).alias("identity")
    chunks = docs.select(document_id(), text_or_empty(), row_hash).mapInArrow(
        chunk_partition, _CHUNK_SCHEMA
    )
    group = F.pmod(F.xxhash64("identity", "copy", F.lit(seed)), F.lit(n_groups))
    return chunks.withColumn("group", group).drop("identity", "copy")


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, and drop `group`.

    Chunks of equal length are placed in order of `doc_id` and `start`. All other columns are
    passed through, so drop `token_ids` first if only the packing plan is needed.
    """

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens")
        ]
        group = group.sort_by([("length", "descending"), *tiebreakers])
        tree = CapacityTree(len(group), capacity)
        bins, offsets = np.array(
            [tree.place(length) for length in group["length"].to_pylist()]
        ).T
        group = group.append_column(
            "sequence_id", [(group["group"].to_numpy() << 32) + bins]
        )
        return group.append_column("offset", [offsets])

    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    schema = StructType([*chunks.schema, *placement_fields])
    return (
        chunks.groupBy("group").applyInArrow(first_fit_decreasing, schema).drop("group")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return `n_tokens`, `token_ids` padded to `capacity`, and `pieces` for each `sequence_id`.

    `pieces` lists each chunk's (`offset`, `length`, `doc_id`) to mark attention boundaries.
    Sequences whose length is a power of two need no padding and are left unpadded.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id"))).alias(
            "pieces"
        ),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little"))
    padded = F.rpad(
        "token_ids", (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"), padding
    )
    return sequences.withColumn("token_ids", padded)


def _number_duplicates(row_hashes: list[int], seen_counts: Counter) -> np.ndarray:
    """Return each row's zero-based occurrence index within the task, updating `seen_counts`."""
    occurrences = []
    for row_hash in row_hashes:
        occurrences.append(seen_counts[row_hash])
        seen_counts[row_hash] += 1
    return np.array(occurrences)
