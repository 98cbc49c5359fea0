"""Pipeline stages from raw documents to a packing plan, with their production settings.

Each stage takes a Spark session, the remaining documents and the data directory. All but the last
preserve the input schema. Nulls, empty and long texts, duplicate rows and empty tables are handled
as documented by the underlying operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_words
from tallyhouse.llm.corpus import read_table, replicate_documents
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.mixing import cyclic_weights, mix_sources
from tallyhouse.llm.packing import tokenize_and_chunk, pack_chunks
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.tokens import read_vocabulary
from tallyhouse.llm.toxicity import ToxicityModel, train_toxicity

TOXICITY_THRESHOLD = 0.5
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_path: str) -> ToxicityModel:
    """Train a toxicity classifier on the `labels` table, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(spark, data_path, "labels").filter(~is_held_out())
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus, with cyclic source weights 5, 2, 1 and at most two passes."""
    return mix_sources(docs, cyclic_weights((5, 2, 1)), budget_share=1.5, max_passes=2)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_path: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    return docs.filter(
        fit_toxicity(spark, docs, data_path).score(F.col("text")) < TOXICITY_THRESHOLD
    )


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, data_path: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return replicate_documents(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_path: str) -> DataFrame:
    """Keep exactly one document per near-duplicate cluster, choosing the smallest id."""
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return replicate_documents(docs, clusters, F.col("is_first"))


def mix(spark: SparkSession, docs: DataFrame, data_path: str) -> DataFrame:
    """Replicate each document according to the mix plan. Copies keep the original id."""
    return replicate_documents(docs, plan_mix(docs), F.col("copies"))


def pack(spark: SparkSession, docs: DataFrame, data_path: str) -> DataFrame:
    """Return each chunk's position in the 4096-token sequences and a checksum of its token ids."""
    vocabulary = read_vocabulary(PACKING_VOCABULARY)
    chunks = tokenize_and_chunk(docs, vocabulary, END_OF_DOCUMENT_ID, split=split_words)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "group")
    )
