"""Exact substring deduplication using a sharded suffix array.

Identical byte *windows* are adjacent in suffix order, and all but the earliest are removed (Lee
et al., "Deduplicating Training Data Makes Language Models Better", 2022). With the prefix-free
parsing in `prefix_free`, identical windows also share their first trigger. The suffix order can
therefore be partitioned by trigger into *shards* that tasks sort independently. Documents are
hash-partitioned into *blocks* once, and blocks and shards then exchange messages:

1. Blocks send their trigger counts, and shards reply with the triggers repeated in the corpus.
2. Blocks send the contexts around those triggers. All other text is unique and is not sent.
3. Shards sort the suffixes and reply with the windows that duplicate an earlier one.
4. Blocks remove those windows.

Hashes are used only for filtering and routing. All removed text has been compared byte for byte.

To avoid skew, a *hot* trigger (`is_crowded`) is not sent to a single shard. Its contexts are first
partitioned by their full content, which resolves exact duplicates. The rest go to a second sort in
strides of three windows, partitioned by all the bytes that a stride's windows share. Only two bytes
of a window can then vary, so no shard has to hold more than 3 * 256 ** 2 distinct windows per key.

Rows with the same id and text hash to the same block. If they would overflow it, they are counted
up front and only one is processed, since every window in the others is a duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_start,
    binary_array,
    distinct,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tallyhouse.llm.corpus import document_id, repeat_rows, text_or_empty
from tallyhouse.llm.parcels import (
    MESSAGE_SCHEMA,
    as_table,
    iter_record_chunks,
    pack_messages,
    iter_payloads,
    unpack_records,
)
from tallyhouse.llm.prefix_free import ParsingParams, sort_suffixes, enumerate_windows
from tallyhouse.scratch import materialize

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_TRIGGER_COUNT_DTYPE = np.dtype([("key", "i8"), ("block", "u4"), ("count", "u4")])
_WINDOW_RUN_DTYPE = np.dtype([("first", "u4"), ("count", "u4")])
_STRIDE = 3
_BYTES_PER_BATCH = 1 << 17
_CONTEXTS_PER_BATCH = 1 << 16


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 4 << 20,
    crowd: int = 50_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` duplicate spans and the `kept` bytes for each row.

    A UTF-8 byte is removed if it lies in a window of `min_bytes` bytes that also occurs earlier:
    under a smaller `doc_id`, or at a lower offset in the same text. Matches may overlap but never
    cross texts, and are evaluated against the original input. Spans are maximal and given as byte
    offsets with an exclusive end. A span may split a character, so `kept` is binary. A trigger is
    a hot key if it occurs more than `crowd` times; `crowd` and `block_bytes` do not affect results.

    Null, empty and short texts have nothing removed, and long texts are not truncated. Null ids
    sort last. Rows with the same id are ordered by a hash of their text, and the second of two
    identical rows is a duplicate of the first. Empty input produces empty output.
    """
    texts = docs.select(document_id(), text_or_empty().cast("binary").alias("text"))
    texts = texts.withColumn("identity", F.xxhash64("doc_id", "text"))
    row_size = F.octet_length("text").cast("bigint") + 16
    key_sizes = texts.groupBy("identity").agg(
        F.sum(row_size).alias("bytes"),
        (F.sum(row_size) - F.max(row_size) > block_bytes).alias("overfills"),
    )
    total_bytes, n_skewed_keys = key_sizes.agg(
        F.sum("bytes"), F.count_if("overfills")
    ).first()
    job = _DedupJob(
        ParsingParams(min_bytes), math.ceil((total_bytes or 1) / block_bytes), crowd
    )
    if not n_skewed_keys:
        return _deduplicate_in_blocks(texts, job)

    skewed_keys = materialize(key_sizes.filter("overfills").select("identity"))
    duplicates = texts.join(skewed_keys, "identity", "left_semi")
    duplicates = materialize(duplicates.groupBy(*texts.columns).count())
    texts = texts.join(skewed_keys, "identity", "left_anti").unionByName(
        duplicates.drop("count")
    )
    return _deduplicate_in_blocks(texts, job).unionByName(
        _deduplicate_identical_rows(duplicates, min_bytes)
    )


def _deduplicate_identical_rows(duplicates: DataFrame, min_bytes: int) -> DataFrame:
    """Return results for the `count` - 1 extra copies, emptying texts of at least `min_bytes`."""
    n_bytes = F.octet_length("text").cast("bigint")
    has_window = n_bytes >= min_bytes
    full_span = F.struct(F.lit(0).cast("bigint").alias("start"), n_bytes.alias("end"))
    extra_copies = duplicates.filter(F.col("count") > 1).select(
        "doc_id",
        "count",
        n_bytes.alias("n_bytes"),
        F.when(has_window, F.array(full_span)).otherwise(F.array()).alias("removed"),
        F.when(has_window, F.lit(b"")).otherwise(F.col("text")).alias("kept"),
    )
    return repeat_rows(extra_copies, F.col("count") - 1).drop("count", "copy")


def _deduplicate_in_blocks(texts: DataFrame, job: _DedupJob) -> DataFrame:
    row_hash = F.shiftrightunsigned("identity", 32)
    blocks = texts.withColumns(
        {"draw": row_hash, "block": F.shiftright(row_hash * job.shards, 32)}
    )
    blocks = blocks.drop("identity").groupBy("block")

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return job.sort_shard(batches)

    def apply_to_blocks(messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(messages.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda block, block_messages: func(block, block_messages), schema
        )

    trigger_counts = blocks.applyInArrow(
        lambda block: job.count_triggers(block), MESSAGE_SCHEMA
    )
    repeated_triggers = trigger_counts.groupBy("address").applyInArrow(
        lambda counts: job.tell_repeated(counts), MESSAGE_SCHEMA
    )
    messages = apply_to_blocks(repeated_triggers, job.send_contexts, MESSAGE_SCHEMA)
    for _ in ("by trigger", "by stride"):
        messages = messages.groupBy("address").applyInArrow(sort_shard, MESSAGE_SCHEMA)
    return apply_to_blocks(messages, job.cut, _RESULT_SCHEMA)


class _TextBlock:
    """A block's texts, concatenated in document order so that every step sees the same offsets."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by(
            [(name, "ascending") for name in ("doc_id", "draw", "text")]
        )
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = flatten_bytes(docs["text"].combine_chunks())

    def contexts(self, parsing: ParsingParams) -> Iterator[np.ndarray]:
        """Yield the context of each trigger that has windows, one chunk of the block at a time."""
        padding = np.zeros(parsing.width, np.uint8)
        padded = np.concatenate([padding[: parsing.anchor], self.data, padding])
        context_view = sliding_window_view(padded, parsing.width)
        sort_ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        prev_pos = -1
        for start in range(0, len(self.data), _BYTES_PER_BATCH):
            chunk = self.data[start : start + _BYTES_PER_BATCH + parsing.trigger - 1]
            pos = start + parsing.find_triggers(chunk)
            doc_idx = np.searchsorted(self.offsets, pos, "right") - 1
            max_lead = np.minimum(
                np.diff(pos, prepend=prev_pos) - 1, pos - self.offsets[doc_idx]
            )
            min_lead = np.maximum(pos + parsing.window - self.offsets[doc_idx + 1], 0)
            prev_pos = pos.max(initial=prev_pos)
            pos, doc_idx, min_lead, max_lead = (
                values[min_lead <= max_lead]
                for values in (pos, doc_idx, min_lead, max_lead)
            )
            contexts = np.zeros(len(pos), parsing.context)
            contexts["doc_id"], contexts["block"], contexts["at"] = (
                sort_ids[doc_idx],
                self.number,
                pos,
            )
            contexts["near"], contexts["far"], contexts["text"] = (
                min_lead,
                max_lead,
                context_view[pos],
            )
            yield contexts


@dataclass(frozen=True)
class _DedupJob:
    """Executor-side deduplication steps, each operating on a single block or shard."""

    parsing: ParsingParams
    shards: int
    crowd: int

    def count_triggers(self, docs: pa.Table) -> pa.Table:
        block = _TextBlock(docs)
        keys = [
            np.zeros(0, np.int64),
            *map(self._trigger_keys, block.contexts(self.parsing)),
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        records = np.empty(len(keys), _TRIGGER_COUNT_DTYPE)
        records["key"], records["block"], records["count"] = keys, block.number, counts
        return as_table([pack_messages(records, keys >> 32)])

    def tell_repeated(self, trigger_counts: pa.Table) -> pa.Table:
        records = unpack_records(trigger_counts, _TRIGGER_COUNT_DTYPE).copy()
        trigger_idx = np.unique(records["key"], return_inverse=True)[1]
        totals = np.bincount(trigger_idx, records["count"])
        records["count"] = np.minimum(totals, self.crowd + 2)[trigger_idx]
        repeated_triggers = records[records["count"] > 1]
        return as_table([pack_messages(repeated_triggers, repeated_triggers["block"])])

    def send_contexts(self, docs: pa.Table, repeated_triggers: pa.Table) -> pa.Table:
        candidates = self._repeated_contexts(
            _TextBlock(docs), unpack_records(repeated_triggers, _TRIGGER_COUNT_DTYPE)
        )
        messages = []
        for contexts in iter_record_chunks(
            candidates, self.parsing.context, 2 * _CONTEXTS_PER_BATCH
        ):
            # Among identical contexts in a block, only the first can contain a first occurrence.
            is_first = _is_first_occurrence(contexts)
            messages.append(_pack_duplicate_runs(contexts[~is_first]))
            contexts = contexts[is_first]
            shard_ids = self._trigger_keys(contexts) >> 32
            is_hot = contexts["is_crowded"]
            shard_ids[is_hot] = self._keys(contexts["text"][is_hot]) >> 32
            messages.append(pack_messages(contexts, shard_ids))
        return as_table(messages)

    def sort_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort contexts in batches, carrying over those with a window's first occurrence."""
        responses = []

        def iter_context_payloads() -> Iterator[bytes]:
            for batch in batches:
                responses.append(batch.filter(batch["is_answer"]))
                yield from iter_payloads(batch.filter(pc.invert(batch["is_answer"])))

        retained = np.zeros(0, self.parsing.context)
        for incoming in iter_record_chunks(
            iter_context_payloads(), self.parsing.context, _CONTEXTS_PER_BATCH
        ):
            contexts = np.concatenate([retained, incoming])
            start = contexts["at"] - contexts["far"]
            contexts = contexts.take(
                np.lexsort([start, contexts["block"], contexts["doc_id"]])
            )
            windows, is_group_start = sort_suffixes(self.parsing, contexts)
            is_duplicate = np.ones(len(windows), bool)
            is_duplicate[
                np.minimum.reduceat(windows, np.flatnonzero(is_group_start))
            ] = False
            yield _pack_duplicate_runs(contexts, is_duplicate)
            retained = contexts.take(
                distinct(enumerate_windows(contexts)[0][~is_duplicate])
            )
        yield from responses
        yield self._send_strides(retained[retained["is_crowded"]])

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TextBlock(docs)
        runs = unpack_records(responses, _WINDOW_RUN_DTYPE)
        runs = runs[np.argsort(runs["first"])]
        starts = runs["first"].astype(np.int64)
        ends = np.maximum.accumulate(starts + runs["count"] - 1 + self.parsing.window)
        doc_idx = np.searchsorted(block.offsets, starts, "right") - 1
        is_span_start = is_run_start(doc_idx) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_idx = doc_idx[is_span_start]

        boundaries = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(block.data))
        kept_bytes = block.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
        doc_starts = block.offsets[doc_idx]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "removed": list_array(spans, span_offsets),
                "kept": binary_array(
                    kept_bytes,
                    block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _repeated_contexts(
        self, block: _TextBlock, repeated_triggers: np.ndarray
    ) -> Iterator[bytes]:
        repeated_keys = np.append(
            np.sort(repeated_triggers["key"]), np.iinfo(np.int64).max
        )
        hot_keys = repeated_triggers["key"][repeated_triggers["count"] > self.crowd]
        for contexts in block.contexts(self.parsing):
            keys = self._trigger_keys(contexts)
            contexts["is_crowded"] = np.isin(keys, hot_keys)
            yield self._blanked(
                contexts[repeated_keys[np.searchsorted(repeated_keys, keys)] == keys]
            ).tobytes()

    def _send_strides(self, contexts: np.ndarray) -> pa.RecordBatch:
        first, last = (
            contexts[field].astype(np.int64) // _STRIDE for field in ("near", "far")
        )
        strides = contexts.take(parent_indices(last - first + 1))
        lead = concat_ranges(first, last - first + 1) * _STRIDE
        strides["is_crowded"] = False
        strides["near"] = np.maximum(strides["near"], lead)
        strides["far"] = np.minimum(strides["far"], lead + _STRIDE - 1)
        shared_bytes = sliding_window_view(
            strides["text"], self.parsing.window - _STRIDE + 1, axis=1
        )
        keys = self._keys(
            shared_bytes[np.arange(len(strides)), self.parsing.anchor - lead]
        )
        return pack_messages(self._blanked(strides), keys >> 32)

    def _blanked(self, contexts: np.ndarray) -> np.ndarray:
        """Zero bytes outside all windows to reduce shuffle size and make duplicates match."""
        relative_offsets = np.arange(self.parsing.width) - self.parsing.anchor
        leads = np.arange(self.parsing.gap)[:, None]
        in_window = (relative_offsets >= -leads)[contexts["far"]]
        in_window &= (relative_offsets < self.parsing.window - leads)[contexts["near"]]
        contexts["text"] *= in_window
        return contexts

    def _trigger_keys(self, contexts: np.ndarray) -> np.ndarray:
        return self._keys(
            contexts["text"][:, self.parsing.anchor :][:, : self.parsing.trigger]
        )

    def _keys(self, byte_rows: np.ndarray) -> np.ndarray:
        """Hash each row of bytes to a key whose upper 32 bits are the shard id."""
        padded = np.zeros((len(byte_rows), -(-byte_rows.shape[1] // 8) * 8), np.uint8)
        padded[:, : byte_rows.shape[1]] = byte_rows
        hashes = np.zeros(len(byte_rows), np.uint64)
        for words in padded.view(np.uint64).T:
            hashes = (hashes ^ words) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return (hashes % np.uint64(self.shards << 32)).astype(np.int64)


def _is_first_occurrence(contexts: np.ndarray) -> np.ndarray:
    offset = contexts.dtype.fields["near"][1]
    content = contexts.getfield(f"V{contexts.itemsize - offset}", offset)
    is_first = np.zeros(len(contexts), bool)
    is_first[np.unique(content, return_index=True)[1]] = True
    return is_first


def _pack_duplicate_runs(
    contexts: np.ndarray, selection: np.ndarray | slice = slice(None)
) -> pa.RecordBatch:
    """Run-length encode the duplicate windows in `selection` as responses to their blocks."""
    context_idx, lead = enumerate_windows(contexts)
    trigger_positions = contexts["block"].astype(np.int64) << 32 | contexts["at"]
    positions = trigger_positions[context_idx[selection]] - lead[selection]
    run_starts = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
    runs = np.empty(len(run_starts), _WINDOW_RUN_DTYPE)
    runs["first"], runs["count"] = positions[run_starts] & 0xFFFFFFFF, np.diff(
        run_starts, append=len(positions)
    )
    return pack_messages(runs, positions[run_starts] >> 32, is_answer=True)
