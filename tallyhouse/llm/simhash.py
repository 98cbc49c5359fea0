"""SimHash near-duplicate detection (Charikar, 2002): similar texts get similar fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import list_array, parent_indices, split_words, text_slices
from tallyhouse.llm.corpus import (
    NUM_SALT_BUCKETS,
    document_id,
    text_hash,
    text_or_empty,
)
from tallyhouse.llm.gray_index import PAGE_SIZE, find_spanning_edges
from tallyhouse.operators.graphs import connected_components
from tallyhouse.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 17


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    page_size: int = PAGE_SIZE,
    num_salt_buckets: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest `doc_id` in the row's connected component. `is_first` flags the row with that id in
    each component; if several rows share the id, exactly one of them is flagged.

    Texts with no words, including nulls, have fingerprint 0 and are matched like any other. Long
    texts are not truncated. Null ids sort last, so `component_id` is null only if all ids in the
    component are. Identical rows are duplicates of each other. Empty input produces empty output.
    """
    fingerprinted = docs.select(
        document_id(), text_hash(), fingerprint(text_or_empty(), shingle_words)
    )
    # Materialize so that the generated row ids are stable across task retries.
    fingerprinted = materialize(
        fingerprinted.withColumn("row", F.monotonically_increasing_id())
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "row"
    )
    # Salt both joins to avoid skew: duplicates share a fingerprint and near duplicates a component.
    fingerprinted = fingerprinted.withColumn(
        "lane", F.pmod(F.xxhash64("row"), F.lit(num_salt_buckets))
    )
    bucket_minimums = fingerprinted.groupBy("fingerprint", "lane").agg(
        F.min(sort_key).alias("first")
    )

    edges = find_spanning_edges(
        fingerprinted.select("fingerprint").distinct(), max_distance, page_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = materialize(
        bucket_minimums.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = (
        clustered.groupBy("component")
        .agg(F.min("first").alias("first"), F.collect_set("lane").alias("lanes"))
        .select("component", "first", F.explode("lanes").alias("lane"))
    )
    assignments = clustered.drop("first").join(representatives, ["component", "lane"])
    return fingerprinted.join(assignments, ["fingerprint", "lane"]).select(
        *("doc_id", "text_hash", "fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: each bit is a strict majority vote of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is `shingle_words`
    words joined by spaces, and counts once per occurrence. Shorter texts form a single shingle.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for rows in text_slices(texts, 512 << 10):
            fingerprints[rows] = _majority_bits(
                *_shingle_hashes(texts[rows], shingle_words)
            )
        return pa.array(fingerprints)

    return F.arrow_udf(compute_simhash, "bigint")(text).alias("fingerprint")


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the shingle hashes, each shingle's text index, and the number of texts."""
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    short_rows = np.flatnonzero((n_words > 0) & (n_words < size))
    hashes = [
        _hash_all(pc.binary_join(list_array(words, offsets).take(short_rows), " "))
    ]
    text_indices = [short_rows]
    word_to_text = parent_indices(n_words)
    for start in range(0, len(words) - size + 1, _SHINGLES_PER_BATCH):
        stop = min(start + _SHINGLES_PER_BATCH, len(words) - size + 1)
        columns = (words[start + shift : stop + shift] for shift in range(size))
        in_same_text = (
            word_to_text[start:stop] == word_to_text[start + size - 1 : stop + size - 1]
        )
        hashes.append(
            _hash_all(pc.binary_join_element_wise(*columns, " "))[in_same_text]
        )
        text_indices.append(word_to_text[start:stop][in_same_text])
    return np.concatenate(hashes), np.concatenate(text_indices), len(texts)


def _hash_all(shingles: pa.Array) -> np.ndarray:
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), "<u8", len(encoded)
    )


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = text_indices * 256
    votes = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * n_texts).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    is_set = 2 * votes > np.bincount(text_indices, minlength=n_texts)[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
