"""Tests for the toxicity classifier on held-out documents. Synthetic texts use made-up insults."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.toxicity import _hash_ngrams, train_toxicity
from tests.llm.support import documents, make_edge_case_documents, generate_text, table

INSULTS = ("blorfhead", "zumpwit", "quaxface")


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", toxic="int32")


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_ngrams_are_character_level_and_respect_document_boundaries():
    texts = ["ŻÓŁĆ 🙂 żółć", "", "ab\nab", "x" * 600_000 + "yz"]
    row_indices = _hash_ngrams(pa.array(texts), (2, 3)) >> 22
    padded = [f" {' '.join(text.lower().splitlines())} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    assert np.bincount(row_indices).tolist() == list(map(len, ngrams))


def test_held_out_accuracy_on_generated_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder)
    labeled = scored_df.join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert labeled.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in labeled.doc_id
    ]
    held_out = labeled[labeled.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_scoring_uses_full_text_and_training_handles_edge_cases(spark):
    rows = [
        (n, f"{generate_text(30, n)} {INSULTS[n % 3] * (n % 4 == 0)}")
        for n in range(240)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)]
    label_rows += [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 0),
        (9004, 0),
        (9004, 0),
        (777, 1),
    ]
    rows += make_edge_case_documents()
    model = train_toxicity(documents(spark, rows), labels(spark, label_rows))
    reversed_input_model = train_toxicity(
        documents(spark, rows[::-1]), labels(spark, label_rows[::-1])
    )
    assert model.coefficients.tolist() == reversed_input_model.coefficients.tolist()

    clean = [None, "", generate_text(30, 999), "and " * 200_000]
    toxic = [
        "BLORFHEADS!",
        f"{generate_text(30, 999)} zumpwit",
        "and " * 200_000 + "quaxface",
    ]
    actual = scores(spark, model, clean + toxic)
    assert [score >= 0.5 for score in actual] == [False] * len(clean) + [True] * len(
        toxic
    )
    assert actual[0] == actual[1] > 0


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1 / 3), ([(1, 0)], 0.2), ([(1, 1)], 0.6)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, score):
    model = train_toxicity(documents(spark, [(1, "text")]), labels(spark, marks))
    assert scores(spark, model, ["text", None]) == pytest.approx([score, score])
    assert scores(spark, model, []) == []
