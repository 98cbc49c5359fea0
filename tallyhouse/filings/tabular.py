"""Writes header and detail reports, one file per filing, and reads them back.

Reports are written as JSON Lines in filing order, so strings round-trip unchanged and large files
are splittable. A filing with no rows produces an empty file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filings import layout
from tallyhouse.filings.figures import control_count
from tallyhouse.filings.reader import uri_to_path
from tallyhouse.operators.skew import RangeSlicer
from tallyhouse.operators.views import FILING_ORDER
from tallyhouse.schemas import FILED_MONEY, MONTH_KEY
from tallyhouse.scratch import materialize
from tallyhouse.sources import paths
from tallyhouse.sources.documents import write_documents

_FILE_EXTENSION = ".jsonl"
_SUMMARY_COLUMNS = (
    "period",
    "src",
    "entity_id",
    "bank_no",
    "wb_no",
    "iban_no",
    "klient_iban",
    "value",
)


def write_reports(targets: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Write each target's `report` rows to a file under `folder`, overwriting any existing file.

    `rows` comes from `views.header_rows` or `views.detail_rows`. Returns one row per file with its
    month key, `row_count` and `file_path`.
    """
    rows = materialize(rows)
    reports = materialize(control_count(targets.select(*MONTH_KEY), rows))
    fragments = RangeSlicer(rows, MONTH_KEY, FILING_ORDER).add_slice(rows, "part")
    fragments = fragments.unionByName(
        reports.filter("row_count = 0"), allowMissingColumns=True
    )
    file_name = layout.file_name(F.lit(0), _FILE_EXTENSION)
    write_documents(
        fragments.withColumn("name", file_name),
        folder,
        FILING_ORDER,
        F.to_json("report"),
    )
    base_path = paths.qualify_path(targets.sparkSession, folder).removeprefix("file:")
    return reports.withColumn("file_path", F.concat(F.lit(f"{base_path}/"), file_name))


def summarize_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each non-empty report under `folder`.

    Returns its `row_count`, the distinct counts of filings, statement numbers and accounts, and the
    sum of its values, which is null for a header report.
    """
    schema = ", ".join(f"{name} string" for name in _SUMMARY_COLUMNS)
    rows = spark.read.json(
        folder,
        schema,
        mode="FAILFAST",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{_FILE_EXTENSION}",
    )
    subtotals = rows.groupBy(
        uri_to_path("_metadata.file_path").alias("file_path"),
        F.struct(F.coalesce("src", "entity_id"), "period").alias("filing"),
        F.coalesce("bank_no", "wb_no").alias("number"),
        F.coalesce("iban_no", "klient_iban").alias("account"),
    ).agg(
        F.count("*").alias("rows"),
        F.sum(F.col("value").cast(FILED_MONEY)).alias("value"),
    )
    return subtotals.groupBy("file_path").agg(
        F.sum("rows").alias("row_count"),
        *(
            F.count_distinct(name).alias(f"{name}_count")
            for name in ("filing", "number", "account")
        ),
        F.sum("value").cast(FILED_MONEY).alias("value_total"),
    )
