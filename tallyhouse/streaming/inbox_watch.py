"""Import batches as they land in the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.importing import import_deliveries
from tallyhouse.scratch import materialize, temporary_steps
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse


def watch_inbox(
    spark: SparkSession,
    inbox_path: str,
    warehouse_path: str,
    checkpoint_path: str,
    drops_per_trigger: int = 1_000,
    archive_loaded: bool = False,
) -> DataStreamWriter:
    """Return a stream writer that imports each drop of batches once its manifest arrives.

    The checkpoint tracks which manifests have been processed. An interrupted micro-batch is
    replayed, and imports are idempotent, so no batch is lost or logged twice. Each month ends up
    with the valid batch that has the highest id, regardless of arrival order, and a redelivered
    batch replaces the data from its earlier drop.

    If `archive_loaded` is set, the files of loaded batches are moved from their drops to the
    inbox's archive.
    """
    inbox = Inbox(spark, inbox_path)
    inbox.create_folders()

    @temporary_steps(spark)
    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        warehouse = Warehouse(spark, warehouse_path)
        deliveries = materialize(inbox.deliveries(micro_batch), spark)
        import_deliveries(warehouse, inbox, deliveries)
        if archive_loaded:
            inbox.archive(
                deliveries.join(
                    warehouse.month_totals(), ["batch_id", "drop"], "left_semi"
                )
            )

    writer = inbox.delivery_stream(drops_per_trigger).writeStream.foreachBatch(
        process_micro_batch
    )
    return writer.option("checkpointLocation", checkpoint_path)
