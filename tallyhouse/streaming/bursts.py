"""Sessionize each filing's requests into bursts, so that the report runs once per burst.

Spark's session windows do not support update mode, and with a watermark they would drop late
requests. The stream instead aggregates requests into tumbling windows (slots) as long as the
session gap. All requests in a slot belong to the same burst, and bursts are rebuilt from the slots
of the filings affected by each micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.text import normalize_columns
from tallyhouse.schemas import MONTH_KEY, Field, Table
from tallyhouse.scratch import materialize, temporary_steps
from tallyhouse.streaming.live_table import LiveTable

# All bursts of a filing are rewritten together, since a late request can merge two of them.
REQUEST_BURSTS = Table(
    "request_bursts",
    (
        Field("entity_id"),
        Field("period"),
        Field("first_requested_at", "timestamp_ntz"),
        Field("last_requested_at", "timestamp_ntz"),
        Field("request_count", "bigint"),
        Field("last_request_id", "bigint"),
    ),
    key=tuple(MONTH_KEY),
)

_REQUEST_SLOTS = Table(
    "request_slots",
    (*REQUEST_BURSTS.fields, Field("slot_start", "timestamp_ntz")),
    key=(*MONTH_KEY, "slot_start"),
)


def keep_request_bursts(
    requests: DataFrame,
    table_path: str,
    checkpoint_path: str,
    gap: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Maintain a `REQUEST_BURSTS` table. Duplicate requests are counted once."""
    spark = requests.sparkSession
    bursts_table = LiveTable(spark, table_path, REQUEST_BURSTS)
    slots_table = LiveTable(spark, f"{checkpoint_path}/slots", _REQUEST_SLOTS)
    slot_window = F.window(
        "requested_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )

    @temporary_steps(spark)
    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        per_slot = (
            micro_batch.filter("is_new")
            .groupBy(*MONTH_KEY, slot_window)
            .agg(*_burst_aggregations())
        )
        increments = materialize(
            per_slot.withColumn("slot_start", F.col("window.start")), spark
        )
        slots_table.update(
            slots_table.accumulated(increments, _burst_aggregations(), epoch_id),
            epoch_id,
        )
        bursts_table.update(
            _sessionize_slots(
                slots_table.read(only=increments.select(*MONTH_KEY)), gap
            ),
            epoch_id,
        )

    writer = (
        _deduplicate_requests(requests)
        .writeStream.outputMode("update")
        .foreachBatch(process_micro_batch)
    )
    return writer.option("checkpointLocation", f"{checkpoint_path}/progress")


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return each distinct request in a micro-batch as its own burst, with an `is_new` flag.

    This is the only stateful operator, with one state row per request. It uses an aggregation
    because, unlike `dropDuplicates`, that combines duplicates before the shuffle. In a stream,
    `current_timestamp` is the micro-batch timestamp and stays the same on replay.
    """
    return (
        requests.filter(F.isnotnull("entity_id"))
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(
            "request_id", *normalize_columns("entity_id"), "period", "requested_at"
        )
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .selectExpr(
            *MONTH_KEY,
            "requested_at",
            "requested_at AS first_requested_at",
            "requested_at AS last_requested_at",
            "1 AS request_count",
            "request_id AS last_request_id",
            "is_new",
        )
    )


def _burst_aggregations() -> list[Column]:
    return [
        F.min("first_requested_at").alias("first_requested_at"),
        F.max("last_requested_at").alias("last_requested_at"),
        F.sum("request_count").alias("request_count"),
        F.max("last_request_id").alias("last_request_id"),
    ]


def _sessionize_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    filing_window = Window.partitionBy(*MONTH_KEY).orderBy("slot_start")
    previous_end = F.lag("last_requested_at").over(filing_window)
    return (
        slots.withColumn(
            "follows_gap", F.col("first_requested_at") > previous_end + F.lit(gap)
        )
        .withColumn("burst", F.count_if("follows_gap").over(filing_window))
        .groupBy(*MONTH_KEY, "burst")
        .agg(*_burst_aggregations())
    )
