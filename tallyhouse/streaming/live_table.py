"""A merge-on-read Parquet table for streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.schemas import Field, Table
from tallyhouse.scratch import materialize, temporary_steps
from tallyhouse.sources import paths
from tallyhouse.sources.tables import conform_to_schema, empty_table


class LiveTable:
    """A Parquet table in which each micro-batch appends new versions of the keys it changed.

    An update writes only the changed rows and never modifies existing files. A micro-batch
    replayed after a failure appends the same rows again, and they are deduplicated on read.

    Every `epochs_per_folder` micro-batches, a new numbered directory starts with a full snapshot.
    Only the last two are read, so read cost does not grow with the age of the stream.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, epochs_per_folder: int = 50
    ) -> None:
        self.spark = spark
        self.path = path
        self.table = table
        self.epochs_per_folder = epochs_per_folder
        paths.make_folder(spark, path)

    def update(self, df: DataFrame, epoch_id: int) -> None:
        """Upsert `df`, replacing all earlier rows that have the same keys."""
        changes = conform_to_schema(df, self.table)
        is_snapshot_epoch = epoch_id > 0 and epoch_id % self.epochs_per_folder == 0
        if not is_snapshot_epoch:
            self._append(changes, epoch_id)
            return
        with temporary_steps(self.spark):
            changes = materialize(changes, self.spark)
            unchanged = self.read(before=epoch_id).join(
                changes, list(self.table.key), "left_anti"
            )
            self._append(changes.unionByName(unchanged), epoch_id)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows that were current before epoch `before`.

        `only` filters by some or all of the key columns, so other keys are not shuffled or ranked.
        """
        changes = self._changes()
        if before is not None:
            changes = changes.filter(F.col("epoch") < before)
        if only is not None:
            join_keys = [name for name in self.table.key if name in only.columns]
            changes = changes.join(only, join_keys, "left_semi")
        newest_first = Window.partitionBy(*self.table.key).orderBy(F.desc("epoch"))
        ranked = changes.withColumn("age", F.rank().over(newest_first))
        return ranked.filter(F.col("age") == 1).select(*self.table.columns).distinct()

    def accumulated(
        self, increments: DataFrame, agg_exprs: Sequence[Column], epoch_id: int
    ) -> DataFrame:
        """Aggregate `increments` by key, together with those keys' rows from before `epoch_id`.

        The table acts as its own state store, so a replayed micro-batch gives the same result.
        """
        previous_state = self.read(before=epoch_id, only=increments)
        combined = previous_state.unionByName(increments, allowMissingColumns=True)
        return combined.groupBy(*self.table.key).agg(*agg_exprs)

    def fed_by(
        self, aggregated_stream: DataFrame, checkpoint_path: str
    ) -> DataStreamWriter:
        """Return a stream writer that upserts a streaming aggregation grouped by the table key."""
        writer = aggregated_stream.writeStream.outputMode("update").foreachBatch(
            self.update
        )
        return writer.option("checkpointLocation", checkpoint_path)

    def _append(self, df: DataFrame, epoch_id: int) -> None:
        with_epoch = df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        with_epoch.write.mode("append").parquet(
            f"{self.path}/{epoch_id // self.epochs_per_folder}"
        )

    def _changes(self) -> DataFrame:
        storage_schema = self.table.plus(Field("epoch", "bigint"))
        dir_numbers = sorted(
            filter(str.isdigit, paths.list_children(self.spark, self.path)), key=int
        )
        if not dir_numbers:
            return empty_table(self.spark, storage_schema)
        latest_dirs = [f"{self.path}/{number}" for number in dir_numbers[-2:]]
        return self.spark.read.schema(storage_schema.ddl).parquet(*latest_dirs)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
