"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes.

Each feature is a hashed n-gram indicator times its log-count ratio, which measures how much more
often it occurs in toxic than in clean texts (Wang and Manning, "Baselines and Bigrams", 2012). With
regularization, this scaling favours discriminative n-grams. Character n-grams need no vocabulary,
and generalize to inflections and spelling variants.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    Batches,
    distinct,
    flatten_bytes,
    list_array,
    parent_indices,
    split_batches,
    text_slices,
)
from tallyhouse.llm.corpus import bounded_sample, document_id, text_or_empty
from tallyhouse.scratch import materialize

_HASH_BITS = 22
_BYTES_PER_BATCH = 128 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashed `features`, their log-count `ratios` and `coefficients`."""

    ngram_sizes: tuple[int, ...]
    features: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text, independent of other rows.

        A null or empty text has no features, so its score depends only on the intercept.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.intercept)
            weights = self.ratios * self.coefficients
            for rows, columns in _find_features(texts, self.ngram_sizes, self.features):
                np.add.at(logits, rows, weights[columns])
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return F.arrow_udf(predict_proba, "double")(F.coalesce(text, F.lit("")))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 1024,
    ngram_sizes: Sequence[int] = (4, 5, 6),
    l2_penalty: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the texts in `docs` that have a (`doc_id`, `toxic`) row in `labels`.

    Training uses a seeded sample of at most `max_examples` labelled ids and the `max_features`
    n-grams most strongly associated with the label. Texts are deduplicated so that a heavily
    duplicated document does not make its ordinary words look predictive.

    Null ids and null labels are ignored. An id or text with multiple labels is toxic if any of
    them is. If either class is missing, every text gets the smoothed prior of the toxic class,
    which is below 0.5 when there are no examples at all.
    """
    doc_labels = (
        labels.select(document_id(), (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        bounded_sample(doc_labels, "doc_id", max_examples, seed)
    )
    labelled = docs.select(document_id(), text_or_empty()).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()

    sizes = tuple(ngram_sizes)
    features = np.zeros(0, np.int64)
    ratios = np.zeros(0)
    if n_toxic and n_clean:
        counts = _count_ngrams(examples, sizes)
        features, ratios = _select_top_features(counts, n_toxic, n_clean, max_features)
    if not len(features):
        prior_log_odds = math.log((n_toxic + 0.5) / (n_clean + 1))
        return ToxicityModel(sizes, features, ratios, np.zeros(0), prior_log_odds)
    # Standardization would undo the naive Bayes feature scaling.
    lr_model = LogisticRegression(
        regParam=l2_penalty / (n_toxic + n_clean),
        standardization=False,
        weightCol="count",
        maxIter=40,
    ).fit(_build_scaled_vectors(examples, sizes, features, ratios))
    return ToxicityModel(
        sizes, features, ratios, lr_model.coefficients.toArray(), lr_model.intercept
    )


def _hash_ngrams(
    texts: pa.Array, sizes: Sequence[int], feature_mask: np.ndarray | None = None
) -> np.ndarray:
    """Return distinct (row, n-gram hash) pairs as packed ints, filtered by any `feature_mask`."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    joined = flatten_bytes(padded)[0].tobytes().decode()
    # Treat newlines and other control characters as spaces.
    codepoints = np.maximum(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), ord(" ")
    )
    char_to_row = parent_indices(pc.utf8_length(padded).to_numpy())
    pairs = []
    # Hash long texts in chunks that overlap by the largest n-gram size.
    for start in range(0, len(codepoints), 2 * _BYTES_PER_BATCH):
        chunk = slice(start, start + 2 * _BYTES_PER_BATCH + max(sizes))
        chars = codepoints[chunk].astype(np.uint64)
        rows = char_to_row[chunk]
        rolling_hash = np.zeros(len(chars) + 1, np.uint64)
        for size in range(1, max(sizes) + 1):
            rolling_hash = (rolling_hash[:-1] + chars[size - 1 :]) * HASH_MULTIPLIER
            if size in sizes:
                hashes = (rolling_hash >> np.uint64(64 - _HASH_BITS)).view(np.int64)
                keep = rows[: len(hashes)] == rows[size - 1 :]
                keep = np.flatnonzero(
                    keep if feature_mask is None else keep & feature_mask[hashes]
                )
                pairs.append(rows[keep] << _HASH_BITS | hashes[keep])
        pairs = [distinct(np.concatenate(pairs))]
    return pairs[0]


def _find_features(
    texts: pa.Array, sizes: Sequence[int], features: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row (text) and column (feature) index arrays for the `features` in each text."""
    feature_mask = np.zeros(1 << _HASH_BITS, bool)
    feature_mask[features] = True
    for batch_slice in text_slices(texts, _BYTES_PER_BATCH):
        rows, hashes = np.divmod(
            _hash_ngrams(texts[batch_slice], sizes, feature_mask), 1 << _HASH_BITS
        )
        yield rows + batch_slice.start, np.searchsorted(features, hashes)


def _count_ngrams(examples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the document frequency of each hashed n-gram in `clean` and `toxic` texts."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(2 << _HASH_BITS, np.int32)
        for batch in split_batches(batches, _BYTES_PER_BATCH):
            pairs = _hash_ngrams(batch["text"], sizes)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
                pairs >> _HASH_BITS
            ]
            np.add.at(
                counts, 2 * (pairs & (1 << _HASH_BITS) - 1) + is_toxic, np.int32(1)
            )
        clean, toxic = counts[::2], counts[1::2]
        seen = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"feature": seen, "clean": clean[seen], "toxic": toxic[seen]}
        )

    return (
        examples.mapInArrow(count_partition, "feature bigint, clean int, toxic int")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _select_top_features(
    counts: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-squared score against the label, and their log-count ratios."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = n_toxic + n_clean
    doc_freq = (toxic + clean) / (total + 1)
    chi_squared = (toxic / n_toxic - clean / n_clean) ** 2 / (doc_freq * (1 - doc_freq))
    # Smooth both rates equally, or every rare n-gram would be biased toward the minority class.
    log_ratio = F.log((toxic / n_toxic + 2 / total) / (clean / n_clean + 2 / total))
    ranked = counts.orderBy(chi_squared.desc(), "feature").select("feature", log_ratio)
    rows = sorted(ranked.take(max_features))
    return np.array([row[0] for row in rows], np.int64), np.array(
        [row[1] for row in rows]
    )


def _build_scaled_vectors(
    examples: DataFrame, sizes: Sequence[int], features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each distinct pair of `label` and `features` vector in the sample, with its `count`.

    Most clean texts share the same few features, so there are far fewer pairs than examples. A
    single sorted partition fixes the summation order, which makes training deterministic.
    """

    def to_bitset(texts: pa.Array) -> pa.Array:
        has_feature = np.zeros((len(texts), len(features)), bool)
        for rows, columns in _find_features(texts, sizes, features):
            has_feature[rows, columns] = True
        return pa.array(map(bytes, np.packbits(has_feature, axis=1)), pa.binary())

    def scale_features(bitsets: pa.Array) -> pa.Array:
        has_feature = np.unpackbits(
            flatten_bytes(bitsets)[0].reshape(len(bitsets), -1), 1, len(features)
        )
        values = has_feature * ratios.astype(np.float32)
        return list_array(values.ravel(), np.arange(len(bitsets) + 1) * len(features))

    label = F.col("toxic").cast("double").alias("label")
    patterns = examples.select(
        label, F.arrow_udf(to_bitset, "binary")("text").alias("bits")
    )
    pattern_counts = patterns.groupBy("label", "bits").count().repartition(1)
    vectors = array_to_vector(F.arrow_udf(scale_features, "array<float>")("bits"))
    return pattern_counts.sortWithinPartitions("label", "bits").withColumn(
        "features", vectors
    )
