"""Build a packing plan from raw documents: filter, deduplicate, mix and pack.

spark-submit corpus_pipeline.py tables/ plan/
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages
from tallyhouse.llm.corpus import read_table
from tallyhouse.scratch import materialize
from tallyhouse.session import build_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `data_dir` and return the final output.

    Each stage's output is materialized as Parquet in the shared directory and read by the next
    stage, so losing an executor requires recomputing at most one stage.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("plan", help="the new folder for the packing plan")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.plan)
