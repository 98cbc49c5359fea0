"""Helpers for reading a corpus and applying operator decisions to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import assign_surrogate_keys
from tallyhouse.scratch import materialize, materialize_counting

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Potentially skewed groups are salted across this many buckets, each with its own key.
NUM_SALT_BUCKETS = 256


def read_table(spark: SparkSession, data_path: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_path` using its schema in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_path}/{name}.parquet")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text, so decisions join back to the right row when a `doc_id` is not unique."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    # `lower` is much faster and gives the same result for ASCII-only text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return up to `size` rows, choosing those with the smallest seeded hash of `key`."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(
        1 << 53
    )
    # Prefilter on the hash; otherwise every partition would send its own top `size` rows.
    is_candidate = uniform_hash <= (2 * size + 100) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(uniform_hash, *df.columns).limit(size)


def repeat_rows(df: DataFrame, n_copies: Column, run: int = 1 << 14) -> DataFrame:
    """Expand each row into `n_copies` rows (at least one), numbered in the `copy` column.

    Large counts are first split into chunks of `run` rows, so no single task writes all of them.
    """
    chunks_df = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), n_copies, F.lit(run)))
    )
    # Chunks are tiny until exploded, so set the partition count to stop AQE from coalescing them.
    chunks_df = chunks_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunk_end = F.least(F.col("copy") + (run - 1), n_copies)
    return chunks_df.withColumn("copy", F.explode(F.sequence("copy", chunk_end)))


def replicate_documents(
    docs_df: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Return each row of `docs_df` `copies` times (0, 1 or more), preserving all columns.

    `decisions_df` is an operator's output, with one row per row of `docs_df`. The join key is
    `doc_id` and `text_hash`, plus `source` if present. Rows with the same key (counted in `twins`)
    split their total copies evenly. AQE handles join skew from heavily duplicated keys.
    """
    key_cols = ["doc_id", "source"] if "source" in decisions_df.columns else ["doc_id"]
    key_type = decisions_df.select(*key_cols, "text_hash").schema.simpleString()
    is_uneven = F.col("copies") % F.col("twins") > 0
    counts_df, n_uneven = materialize_counting(
        decisions_df.groupBy(F.struct(*key_cols, "text_hash").alias("key"))
        .agg(F.sum(copies.cast("int")).alias("copies"), F.count("*").alias("twins"))
        .filter(F.col("copies") > 0),
        F.count_if(is_uneven),
    )
    join_key = F.struct(*key_cols, text_hash()).cast(key_type)
    keyed_df = docs_df.select(join_key.alias("key"), F.struct("*").alias("row"))
    # Decisions grow with the corpus, so they are not broadcast. A hash join avoids sorting texts.
    even_df = keyed_df.join(counts_df.filter(~is_uneven).hint("shuffle_hash"), "key")
    allocated_df = even_df.selectExpr("row", "copies DIV twins AS share")
    if n_uneven:
        uneven_df = keyed_df.join(materialize(counts_df.filter(is_uneven)), "key")
        sort_cols = ["key", F.to_json(F.col("row").dropFields("text"))]
        # Rows with the same key are numbered consecutively, so each remainder occurs once per key.
        numbered_df = assign_surrogate_keys(uneven_df, "place", -1, sort_cols)
        allocated_df = allocated_df.unionByName(
            numbered_df.selectExpr(
                "row", "(copies + twins - 1 - place % twins) DIV twins AS share"
            )
        )
    return allocated_df.select(
        F.inline(F.array_repeat("row", F.col("share").cast("int")))
    )
