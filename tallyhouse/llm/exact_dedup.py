"""Exact deduplication with an extendible hash index, using only built-in Spark functions.

A text's key is a hash of its bytes. The *directory* maps the leading bits of a key, its *slot*, to
a *bucket*, and doubles while any bucket is over capacity (Fagin et al., "Extendible Hashing",
1979). Each bucket is a key range processed by one task, which chains the texts that share a key and
compares their bytes, so hash collisions never produce false duplicates.

Splitting a bucket cannot separate duplicates of one text. A bucket skewed by duplicates gets
overflow *pages* instead, which are processed by different tasks. Only one representative of each
text per page (the `witness` column) is then compared across pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import document_id, lower_ascii, text_hash, text_or_empty
from tallyhouse.scratch import materialize, materialize_counting

# The directory is broadcast, so it is capped at 2**20 slots. Beyond that, buckets grow instead.
MAX_DEPTH = 20
# One task compares a text's representatives, one per page. Beyond this cap, pages grow instead.
MAX_PAGES = 1 << 16


@dataclass(frozen=True)
class HashIndex:
    """Extendible hash index, materialized as two tables in shared storage.

    `directory` has a row for each of its `2 ** depth` slots: `slot`, `bucket`, the bucket's
    `local_depth` and its number of `pages`. `entries` has a row for each document, stored by bucket
    and page, where `link` is the position of its text in the collision chain of its `key`.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame


def find_exact_duplicates(
    docs_df: DataFrame,
    ignore_case: bool = True,
    bucket_bytes: int = 2 << 20,
    key_bits: int = 62,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Texts of any length are compared byte for byte, after lowercasing ASCII letters if `ignore_case`
    is set. Null and empty texts are equal. Exactly one row per duplicate group is `kept`: one with
    the largest `doc_id`, which is the group's `keep_id`. A null id ranks below any other. Identical
    rows count as duplicates of each other. Empty input produces empty output.
    """
    entries_df = build_index(docs_df, ignore_case, bucket_bytes, key_bits).entries
    text_window = Window.partitionBy("key", "witness")
    rank_window = text_window.orderBy(F.desc("doc_id"), "text_hash", "page")
    cross_page_df = entries_df.filter(F.isnotnull("witness")).select(
        "key",
        "page",
        "link",
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("page_wins"),
    )
    overflow_df = entries_df.filter("overflows").drop("keep_id", "group_size")
    resolved_df = (
        entries_df.filter(~F.col("overflows"))
        .withColumn("page_wins", F.lit(True))
        .unionByName(overflow_df.join(cross_page_df, ["key", "page", "link"]))
    )
    is_kept = F.col("leads_page") & F.col("page_wins")
    return resolved_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "text_hash",
    )


def build_index(
    docs_df: DataFrame, ignore_case: bool, bucket_bytes: int, key_bits: int
) -> HashIndex:
    """Index `docs_df` in buckets of up to `bucket_bytes` of distinct text, shuffling text once."""
    text = lower_ascii(text_or_empty()) if ignore_case else text_or_empty()
    texts_df = docs_df.select(
        document_id(), text_hash(), text.cast("binary").alias("text")
    )
    texts_df = texts_df.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits)
    )
    depth, directory_df = _grow_directory(texts_df, bucket_bytes, key_bits)
    # Salting with the input partition id spreads even identical rows and is stable across retries.
    salt = F.xxhash64("doc_id", F.spark_partition_id())
    partitioned_df = (
        texts_df.withColumn("slot", _slot(depth, key_bits))
        .join(F.broadcast(directory_df), "slot")
        .withColumn("page", F.pmod(salt, F.col("pages")))
        .repartition("bucket", "page")
    )
    return HashIndex(depth, directory_df, materialize(_chain(partitioned_df)))


def _slot(depth: int, key_bits: int) -> Column:
    return F.shiftright("key", key_bits - depth).alias("slot")


def _grow_directory(
    texts_df: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[int, DataFrame]:
    # Add a fixed overhead, since an entry takes space even if its text is empty.
    size = F.octet_length("text").cast("bigint") + 64
    key_sizes_df, total_bytes = materialize_counting(
        texts_df.groupBy("key").agg(
            F.max(size).alias("once"), F.sum(size).alias("in_all")
        ),
        F.sum("once"),
    )
    max_depth = min(MAX_DEPTH, key_bits)
    # Any smaller directory is guaranteed to be over capacity, so skip those doublings.
    depth = min(max(total_bytes // bucket_bytes, 1).bit_length() - 1, max_depth)
    unassigned = F.lit(None).cast(
        "struct<bucket: bigint, local_depth: int, pages: bigint>"
    )
    slots_df = (
        texts_df.sparkSession.range(1 << depth)
        .toDF("slot")
        .withColumn("home", unassigned)
    )
    while True:
        loads_df = key_sizes_df.groupBy(_slot(depth, key_bits)).agg(
            (F.count("*") > 1).alias("can_split"),
            F.sum("once").alias("distinct_bytes"),
            F.sum(F.col("in_all") - F.col("once")).alias("copy_bytes"),
        )
        needs_split = (
            F.col("can_split")
            & (F.col("distinct_bytes") > bucket_bytes)
            & (depth < max_depth)
        )
        n_pages = F.ceil(
            F.col("copy_bytes") / F.greatest("distinct_bytes", F.lit(bucket_bytes))
        )
        bucket = F.struct(
            (F.col("slot") + (1 << depth)).alias("bucket"),
            F.lit(depth).alias("local_depth"),
            F.least(F.greatest(n_pages, F.lit(1)), F.lit(MAX_PAGES)).alias("pages"),
        )
        assignment = F.coalesce(
            "home", F.when(needs_split, unassigned).otherwise(bucket)
        )
        slots_df, n_to_split = materialize_counting(
            slots_df.join(loads_df, "slot", "left")
            .select("slot", assignment.alias("home"))
            .repartition(1),
            F.count_if(F.isnull("home")),
        )
        if not n_to_split:
            return depth, slots_df.select("slot", "home.*")
        # Both child slots inherit the parent's bucket, unless that bucket has to be split.
        child_slots = F.array(2 * F.col("slot"), 2 * F.col("slot") + 1)
        slots_df = slots_df.withColumn("slot", F.explode(child_slots))
        depth = depth + 1


def _chain(partitioned_df: DataFrame) -> DataFrame:
    """Rank the distinct texts of each key and aggregate each duplicate group within its page."""
    chain_window = Window.partitionBy("key", "bucket", "page").orderBy("text")
    has_overflow = F.col("pages") > 1
    ranked_df = partitioned_df.withColumn(
        "link", F.dense_rank().over(chain_window)
    ).withColumns(
        {
            "text_sha256": F.sha2("text", 256),
            "text": F.when(has_overflow, F.col("text")),
        }
    )
    rank_window = Window.partitionBy("key", "bucket", "page", "link")
    rank_window = rank_window.orderBy(F.desc("doc_id"), "text_hash")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ranked_df.withColumn(
        "leads_page", F.row_number().over(rank_window) == 1
    ).select(
        *(
            "bucket",
            "page",
            "key",
            "link",
            "doc_id",
            "text_hash",
            "text_sha256",
            "leads_page",
        ),
        F.max("doc_id").over(group_window).alias("keep_id"),
        F.count("*").over(group_window).alias("group_size"),
        has_overflow.alias("overflows"),
        F.when(F.col("leads_page"), F.col("text")).alias("witness"),
    )
