"""Filing jobs: write XML for selected months, a month-end import or corrected months.

`file_months` only writes documents. The other jobs also record each document's source delivery in
the warehouse. As a result, a filed month that is reloaded gets a numbered correction, and the
previously submitted document is never overwritten with different lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filings.figures import Scope
from tallyhouse.filings.writer import write_filings
from tallyhouse.operators.requests import get_requested_filings
from tallyhouse.plans.importing import import_inbox
from tallyhouse.schemas import MONTH_KEY
from tallyhouse.sources.warehouse import Warehouse, open_tables


def file_months(
    spark: SparkSession,
    warehouse_path: str,
    months: DataFrame,
    created_at: datetime,
    output_path: str,
    scope: Scope = Scope.CUMULATIVE,
) -> DataFrame:
    """Write a filing for each (`entity_id`, `period`) in `months`. Returns a row per file.

    Unknown entities and periods that are not calendar months are skipped. A rerun overwrites the
    files. Tables are only read, so `warehouse_path` may also be a directory of exported tables.
    """
    tables = open_tables(spark, warehouse_path)
    targets = get_requested_filings(months, tables["entities"])
    return write_filings(targets, tables, created_at, output_path, scope)


def file_on_record(
    spark: SparkSession,
    warehouse_path: str,
    months: DataFrame,
    created_at: datetime,
    output_path: str,
    scope: Scope = Scope.CUMULATIVE,
) -> DataFrame:
    """File the pending `months` and record them in `filed_months`. Returns a row per new file.

    A month that was never filed gets its first filing, and one that has been reloaded since it was
    last filed gets its next correction. The job is idempotent: a second run writes nothing.
    """
    warehouse = Warehouse(spark, warehouse_path)
    source_deliveries = warehouse.month_totals().select(*MONTH_KEY, "batch_id", "drop")
    delivery = F.struct("batch_id", "drop")
    latest_filings = (
        warehouse["filed_months"]
        .groupBy(*MONTH_KEY)
        .agg(
            F.max("correction_no").alias("last_no"),
            F.max_by(delivery, "correction_no").alias("filed_delivery"),
        )
    )
    pending = (
        get_requested_filings(months, warehouse["entities"])
        .join(source_deliveries, MONTH_KEY, "left")
        .join(latest_filings, MONTH_KEY, "left")
        .filter(F.isnull("last_no") | (delivery != F.col("filed_delivery")))
        .withColumn("correction_no", F.zeroifnull(F.col("last_no") + 1))
    )
    files = write_filings(pending, warehouse, created_at, output_path, scope)
    filed = files.join(source_deliveries, MONTH_KEY, "left")
    timestamp = F.lit(created_at.isoformat()).cast("timestamp_ntz")
    warehouse.append("filed_months", filed.withColumn("created_at", timestamp))
    return filed


def run_month_end(
    spark: SparkSession,
    inbox_path: str,
    warehouse_path: str,
    output_path: str,
    created_at: datetime,
    scope: Scope = Scope.CUMULATIVE,
) -> DataFrame:
    """Import the inbox, then file every month that it loaded. Returns a row per new file."""
    loaded = import_inbox(spark, inbox_path, warehouse_path).filter(
        F.col("status") == "loaded"
    )
    return file_on_record(spark, warehouse_path, loaded, created_at, output_path, scope)


def file_corrections(
    spark: SparkSession,
    warehouse_path: str,
    created_at: datetime,
    output_path: str,
    scope: Scope = Scope.CUMULATIVE,
) -> DataFrame:
    """Write the next numbered correction for each month reloaded since it was last filed."""
    filed = Warehouse(spark, warehouse_path)["filed_months"]
    return file_on_record(spark, warehouse_path, filed, created_at, output_path, scope)
