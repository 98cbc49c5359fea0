"""End-to-end pipeline tests on a corpus seeded with known cases. The toxic terms are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import stages
from tallyhouse.llm.corpus import repeat_rows, replicate_documents, text_hash
from tallyhouse.scratch import materialize
from tests.llm.support import (
    collect_multiset,
    make_edge_case_documents,
    generate_text,
    table,
    split_words,
)
from tests.support import get_final_plan, settings


def write_labels(folder, toxic, clean):
    ids = pa.array([*toxic, *clean], pa.int64())
    labels = pa.array([1] * len(toxic) + [0] * len(clean), pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": labels}), folder / "labels.parquet"
    )


def test_every_stage_takes_effect(spark, tmp_path):
    original = generate_text(4000, 1)
    rows = [
        (n, generate_text(40, n) + " blorfhead" * (n >= 100), "ab"[n % 2])
        for n in range(140)
    ]
    rows += [(200, original, "a"), (201, original.replace("a", "A"), "b")]
    rows += [(202, f"{original} more", "a")] + [
        (*row, None) for row in make_edge_case_documents()[:-1]
    ]
    write_labels(tmp_path, toxic=range(100, 130), clean=range(90))
    docs_df = table(spark, rows, doc_id="int64", text="string", source="string")
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    input_ids, clean_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        collect_multiset(result, "doc_id") for result in results[:-1]
    )
    assert input_ids - clean_ids == Counter(zip(range(100, 140), strict=True))
    assert clean_ids - exact_dedup_ids == Counter([(200,), (-5,), (None,), (9004,)])
    assert exact_dedup_ids - near_dedup_ids == Counter([(202,), (9002,)])
    assert not mixed_ids - near_dedup_ids - near_dedup_ids
    word_counts = [
        sum(len(split_words(row.text)) for row in result.collect())
        for result in results[3:5]
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 60
    assert collect_multiset(results[-1].filter("start = 0"), "doc_id") == mixed_ids


def test_copies_are_split_among_rows_with_same_join_key(spark):
    rows = [
        (1, "a", "first"),
        (1, "a", "second"),
        (1, "b", "other"),
        (None, None, "unnamed"),
    ]
    docs_df = table(spark, rows, doc_id="int64", text="string", note="string")
    docs_df = docs_df.withColumn("with.dot", F.create_map("note", "note"))
    decisions_df = docs_df.select("doc_id", text_hash(), "note")
    copies = F.expr("CASE note WHEN 'second' THEN 2 WHEN 'other' THEN 0 ELSE 1 END")
    replicated_df = replicate_documents(docs_df, decisions_df, copies)
    assert replicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(replicated_df, "note") == {
        ("first",): 2,
        ("second",): 1,
        ("unnamed",): 1,
    }


def test_near_dedup_keeps_one_of_many_identical_rows(spark):
    rows = (
        [(None, generate_text(30, 1))] * 50
        + [(4, generate_text(30, 2))] * 7
        + [(5, generate_text(30, 3))]
    )
    docs_df = table(spark, rows, doc_id="int64", text="string")
    assert collect_multiset(
        stages.drop_near_copies(spark, docs_df, ""), "doc_id", "text"
    ) == Counter(set(rows))


def test_large_repeat_count_is_distributed_across_partitions(spark):
    repeated_df = repeat_rows(spark.range(1, 1001, 999), F.col("id"), run=30)
    assert collect_multiset(repeated_df, "id", "copy") == Counter(
        [(1, 1), *((1000, n) for n in range(1, 1001))]
    )
    assert (
        max(
            collect_multiset(
                repeated_df.select(F.spark_partition_id().alias("task"))
            ).values()
        )
        < 200
    )


def test_replicate_documents_shuffles_text_once(spark):
    docs_df = materialize(
        table(spark, [(1, "a"), (2, "b")], doc_id="int64", text="string")
    )
    decisions_df = materialize(docs_df.select("doc_id", text_hash()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_final_plan(replicate_documents(docs_df, decisions_df, F.lit(1))).count(
                "Exchange"
            )
            == 2
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_labels(tmp_path, [], [])
    schema = pa.schema({"doc_id": "int64", "text": "string", "source": "string"})
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
