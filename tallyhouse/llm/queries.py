"""Queries that run the corpus operators with production settings on a directory of tables.

Each query takes a Spark session and the data directory, and reports on all rows. Texts, token ids
and spans are reported as digests; the underlying operators return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import stages
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.credentials import STRONG_RULES, WEAK_RULES, find_secrets
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.license_texts import CORE_PHRASES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.neighbours import build_index
from tallyhouse.llm.repeats import remove_duplicate_spans
from tallyhouse.llm.simhash import find_near_duplicates


def repeated_text(spark: SparkSession, data_path: str) -> DataFrame:
    """Return per-document stats on duplicate spans (100+ bytes) and a digest of the kept text."""
    zero = F.lit(0).cast("bigint")
    return remove_duplicate_spans(
        read_table(spark, data_path, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "removed", zero, lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, data_path, "documents")
    model = stages.fit_toxicity(spark, docs, data_path)
    scored = docs.select(
        "doc_id",
        stages.is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= stages.TOXICITY_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return stages.pack(spark, read_table(spark, data_path, "documents"), data_path)


def source_mix(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each document's word count in the weighted mix, along with its source's target."""
    mix = stages.plan_mix(read_table(spark, data_path, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_labels(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of core phrases."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    core_matches = F.filter("licenses", lambda span: span.template.isin(*CORE_PHRASES))
    scanned = scan_licenses(read_table(spark, data_path, "documents")).withColumn(
        "core", core_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("core").cast("bigint").alias("n_base"),
        F.array_min("core.start").alias("first_word"),
        F.array_max("core.start").alias("last_word"),
        format_labels("core").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score"),
    )


def near_copies(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate cluster's smallest id."""
    clusters = find_near_duplicates(read_table(spark, data_path, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def nearest_neighbours(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    # Read with the stored schema, since single-precision vectors halve the index size.
    vectors = spark.read.parquet(f"{data_path}/embeddings.parquet")
    return build_index(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def exact_copies(spark: SparkSession, data_path: str) -> DataFrame:
    """For each document, report which member of its exact-duplicate group is retained."""
    return find_exact_duplicates(read_table(spark, data_path, "documents")).drop(
        "text_hash"
    )


def secret_spans(spark: SparkSession, data_path: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the strong-rule matches.

    A strong-rule span covers the full match, so an assignment starts at the variable name.
    """
    kinds = F.lit([rule.kind for rule in (*STRONG_RULES, *WEAK_RULES)])

    def to_sort_key(span: Column) -> Column:
        start = (
            F.when(span.is_linked, span.start)
            .otherwise(span.match_start)
            .alias("start")
        )
        rank = F.array_position(kinds, span.kind).alias("rank")
        return F.struct(start, rank, span.kind.alias("kind"), span.end.alias("end"))

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_sort_key))
        formatted = F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return find_secrets(read_table(spark, data_path, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in STRONG_RULES),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: ~span.is_linked)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
