"""Batch NumPy records into compressed payloads, far cheaper to shuffle than one row per record."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.arrays import is_run_start

MESSAGE_SCHEMA = "address bigint, is_answer boolean, parcel binary"
_ARROW_SCHEMA = pa.schema(
    {"address": pa.int64(), "is_answer": pa.bool_(), "parcel": pa.binary()}
)


def pack_messages(
    records: np.ndarray, addresses: np.ndarray, is_answer: bool = False
) -> pa.RecordBatch:
    """Pack records into one compressed message per destination address, preserving their order."""
    order = np.argsort(addresses, kind="stable")
    group_starts = np.flatnonzero(is_run_start(addresses[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(group.tobytes())
        for group in np.split(records.take(order), group_starts)[1:]
    ]
    columns = [
        addresses[order[group_starts]].astype(np.int64),
        [is_answer] * len(payloads),
        payloads,
    ]
    return pa.record_batch(columns, _ARROW_SCHEMA)


def as_table(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(batches, _ARROW_SCHEMA)


def iter_payloads(messages: pa.RecordBatch | pa.Table) -> Iterator[bytes]:
    """Yield the decompressed payload of each message."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(payload.as_buffer()) for payload in messages["parcel"])


def unpack_records(messages: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(iter_payloads(messages)), dtype)


def iter_record_chunks(
    payloads: Iterable[bytes], dtype: np.dtype, min_records: int
) -> Iterator[np.ndarray]:
    """Buffer payloads into non-empty chunks of at least `min_records`. The last may be smaller."""
    buffer = bytearray()
    for payload in payloads:
        buffer += payload
        if len(buffer) >= min_records * dtype.itemsize:
            yield np.frombuffer(buffer, dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, dtype)
