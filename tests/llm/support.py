"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "copies",
        "size",
        "lane",
        "block",
        "group",
        "start",
        "part",
        "slot",
        "page",
    ),
    *(
        "score",
        "toxic",
        "label",
        "features",
        "fingerprint",
        "text_hash",
        "vector",
        "stretch",
    ),
)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType | str
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with operator columns."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_types
        }
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = (
        "an",
        "er",
        "th",
        "ou",
        "ing",
        "ón",
        "ü",
        "ly",
        "st",
        "ra",
        "mi",
        "ko",
        "de",
        "vi",
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return null and duplicate ids, duplicate rows, and null, empty, blank, non-BMP and long texts."""
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, "🙂 Żółć\x00 ΣΑΣ İ"),
        (9004, generate_text(60, 9004)),
        (9004, generate_text(60, 9004)),
        (9005, generate_text(50, 9005)),
        (9005, generate_text(50, 9006)),
        (None, generate_text(40, 9007)),
        (None, None),
        (9008, generate_text(60_000, 9008)),
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
