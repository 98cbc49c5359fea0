"""The warehouse: a directory of append-only Parquet tables.

Parquet has no transactions, so changes are grouped into loads. A load writes to its own partitions
and commits by adding its record to `loads`. The commit is atomic for readers: statements, lines,
month totals, balances and staging change together. A month is replaced by writing a tombstone for
its earlier load to `replaced_months`, and a staged file likewise, so a correction writes only its
own rows. Small loads are compacted periodically, which limits every read to a few directories.

Only one writer may run at a time. Readers may run at any time.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_period
from tallyhouse.operators.ledger import join_statements
from tallyhouse.operators.skew import fits_broadcast, split_by_bloom_filter
from tallyhouse.schemas import MONTH_KEY, POSTED_LINES
from tallyhouse.session import run_concurrently
from tallyhouse.sources import loads, paths
from tallyhouse.sources.loads import ActiveLoad, Load
from tallyhouse.sources.statement_files import ALL_FILE_KINDS
from tallyhouse.sources.tables import (
    TableFolder,
    Tables,
    conform_to_schema,
    empty_table,
)
from tallyhouse.sources.warehouse_tables import (
    APPEND_PARTITION,
    MONTH_PARTITION,
    PARTITIONS,
    PLAIN_TABLES,
    WAREHOUSE_TABLES,
)

MAX_LIVE_LOADS = 12

_FILE_KIND_OF_TABLE = {kind.table.name: kind.name for kind in ALL_FILE_KINDS}
_STAGING_TABLES = ("staged_files", *_FILE_KIND_OF_TABLE)
_POSTED_TABLES = ("posted_statements", "posted_lines", "posted_months", "month_senders")
_REPLACEMENTS = {
    "replaced_months": MONTH_KEY,
    "replaced_files": ["batch_id", "file_kind"],
}
_MAX_REPLACED_TO_BROADCAST = 200_000
_MAX_ENTITIES_IN_FILTER = 1_000


class ConcurrentLoadError(RuntimeError):
    """Another job committed a load first, so this job's ids and balances are stale."""


class Warehouse(Tables):
    """A warehouse directory, read with snapshot isolation.

    An instance sees the loads that were committed at its first access, plus those it commits
    itself, so its reads are consistent. Open a new instance to see newer loads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> Warehouse:
        """Return a new warehouse, which exists only once its first load is committed."""
        warehouse = cls(spark, path)
        if warehouse.exists():
            raise FileExistsError(f"There is a warehouse at {path} already")
        warehouse.last_load = Load()
        return warehouse

    def exists(self) -> bool:
        return loads.is_committed(self.spark, self.path, 1)

    def has_table(self, name: str) -> bool:
        return paths.exists(self.spark, f"{self.path}/{name}")

    @cached_property
    def last_load(self) -> Load:
        latest_load = loads.read_latest_load(self.spark, self.path)
        if latest_load is None:
            raise FileNotFoundError(f"There is no warehouse at {self.path}")
        return latest_load

    # Reading

    def __getitem__(self, name: str) -> DataFrame:
        if name == "batches":
            return self._batches()
        return self.in_force(name).select(*_public_columns(name))

    def ledger(self) -> DataFrame:
        """Return the same result as `Tables.ledger`, without a join."""
        lines = self.in_force("posted_lines").filter(F.isnotnull("entity_id"))
        return lines.select(*POSTED_LINES.columns, *MONTH_KEY)

    def labelled_ledger(self) -> DataFrame:
        """Return the `ledger` with the `statement_no` and `batch_id` of each line's statement.

        Only lines stored without these denormalized columns are joined to their statements.
        """
        label_cols = [*MONTH_KEY, "statement_no", "batch_id"]
        lines = self.in_force("posted_lines").select(*POSTED_LINES.columns, *label_cols)
        is_labelled = F.isnotnull("statement_no")
        statements = self["posted_statements"].select("statement_id", *label_cols)
        joined = join_statements(
            lines.filter(~is_labelled).drop(*label_cols), statements
        )
        return lines.filter(is_labelled).unionByName(joined)

    def month_totals(self) -> DataFrame:
        """Return each month's precomputed totals and its delivery, without scanning lines."""
        return self["posted_months"]

    def sender_codes(self) -> DataFrame:
        """Return the distinct sender codes recorded by loads, without scanning lines."""
        return self["month_senders"].select("sender_code").distinct()

    def of_months(self, months: DataFrame) -> Tables:
        """Filter like `Tables.of_months`, but list and read only the partitions for `months`.

        If the months cover few entities, an entity filter is also pushed down to the scans.
        Otherwise a Bloom filter discards rows of other months before the shuffle.
        """
        stored_months = self.in_force("posted_months").join(
            months, MONTH_KEY, "left_semi"
        )
        partition_dir = F.format_string(
            "load_id=%d/month=%d", "load_id", _month_partition_value()
        )
        # Collects one directory per active load and period, regardless of entity and line counts.
        partition_dirs, entities = run_concurrently(
            self.spark,
            stored_months.select(partition_dir).distinct().collect,
            months.select("entity_id")
            .distinct()
            .limit(_MAX_ENTITIES_IN_FILTER + 1)
            .collect,
        )
        pruned_tables = {}
        for name in ("posted_statements", "posted_lines"):
            df = self.in_force(name, [row[0] for row in partition_dirs])
            if len(entities) <= _MAX_ENTITIES_IN_FILTER:
                df = df.filter(F.col("entity_id").isin([row[0] for row in entities]))
            else:
                df, _ = split_by_bloom_filter(df, stored_months, MONTH_KEY)
            pruned_tables[name] = df.select(*_public_columns(name))
        return self.replacing(**pruned_tables).of_months(months)

    def in_force(
        self, name: str, partition_dirs: Sequence[str] | None = None
    ) -> DataFrame:
        """Return current rows with partition columns, optionally only from `partition_dirs`."""
        last_load = self.last_load
        if name == "balances":
            return self._read(
                name, _load_partition_dirs([last_load.balances_written_by])
            )
        df = self._read(name, partition_dirs)
        if name in _FILE_KIND_OF_TABLE:
            df = df.withColumn("file_kind", F.lit(_FILE_KIND_OF_TABLE[name]))
        if name in _STAGING_TABLES:
            staged = df.filter(F.col("load_id") >= last_load.staging_emptied_by)
            affected_loads = [load for load in last_load.live if load.touched_staging]
            return self._without_replaced(staged, "replaced_files", affected_loads)
        if name in _POSTED_TABLES:
            affected_loads = [load for load in last_load.live if load.touched_months]
            return self._without_replaced(df, "replaced_months", affected_loads)
        if name == "verdicts":
            latest = F.max_by(F.struct(*df.columns), "judged_by").alias("latest")
            return df.groupBy("batch_id").agg(latest).select("latest.*")
        return df

    def written_by(self, load: Load, name: str) -> DataFrame:
        """Return the rows that `load` wrote to a table."""
        return self._read(name, _load_partition_dirs([load.load_id])).select(
            *WAREHOUSE_TABLES[name].columns
        )

    # Writing reference and log tables

    def create_tables(self) -> None:
        """Create any missing tables, each as an empty file with its declared schema."""

        def create_table(name: str) -> None:
            partition_dir = "/".join(f"{field.name}=0" for field in PARTITIONS[name])
            empty_table(self.spark, WAREHOUSE_TABLES[name]).write.parquet(
                f"{self.path}/{name}/{partition_dir}"
            )

        missing_tables = [name for name in WAREHOUSE_TABLES if not self.has_table(name)]
        run_concurrently(
            self.spark, *(partial(create_table, name) for name in missing_tables)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to one of `PLAIN_TABLES` under the last load, so they are visible at once.

        Each append gets its own directory. In a shared one, Spark would also commit any files
        left behind by a killed job.
        """
        self._refuse_if_overtaken()
        partition_dir = f"load_id={self.last_load.load_id}/added_at={time.time_ns()}"
        conform_to_schema(df, WAREHOUSE_TABLES[name]).write.parquet(
            f"{self.path}/{name}/{partition_dir}"
        )

    def append_once(self, name: str, df: DataFrame) -> None:
        """Append only rows whose key is not yet in the table, so reruns are idempotent."""
        self.append(
            name, df.join(self[name], list(WAREHOUSE_TABLES[name].key), "left_anti")
        )

    # Writing loads

    def begin(self) -> Load:
        """Start the next load. Its id is a timestamp, so a failed attempt's id is not reused."""
        last_load = self.last_load
        load_id = max(last_load.load_id + 1, time.time_ns() // 1000)
        return replace(last_load, number=last_load.number + 1, load_id=load_id)

    def write(self, load: Load, **tables: DataFrame) -> None:
        """Write a load's tables concurrently. The rows are not visible until it is committed."""
        writes = (
            partial(self._write_table, load, name, df) for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def finish(self, load: Load) -> None:
        """Commit the load, making all of its writes visible atomically."""
        load = replace(
            load, live=(*self._after_replacements(load), ActiveLoad(load.load_id))
        )
        self._refuse_if_overtaken()
        loads.commit_load(self.spark, self.path, load)
        self.last_load = load

    def merge_small_loads(self) -> None:
        """Compact the current rows of small loads into one load if too many loads are active.

        Table contents do not change. The old directories are retained for in-flight readers. Call
        this only when the job has no other writes in progress.
        """
        if len(self.last_load.live) <= MAX_LIVE_LOADS:
            return
        ids_to_compact = loads.worth_merging(self._load_sizes())
        load = self.begin()
        partition_dirs = _load_partition_dirs(sorted(ids_to_compact))
        compacted_tables = {}
        for name in WAREHOUSE_TABLES:
            if name != "balances" and self._present(name, partition_dirs):
                df = self.in_force(name, partition_dirs)
                if name in _REPLACEMENTS:
                    retained_ids = [
                        active.load_id
                        for active in load.live
                        if active.load_id not in ids_to_compact
                    ]
                    df = df.filter(F.col("replaced_load_id").isin(retained_ids))
                rebalance_cols = (
                    ["period"] if MONTH_PARTITION in PARTITIONS[name] else []
                )
                compacted_tables[name] = df.hint("rebalance", *rebalance_cols)
        self.write(load, **compacted_tables)
        self.finish(
            replace(
                load,
                live=tuple(
                    active
                    for active in load.live
                    if active.load_id not in ids_to_compact
                ),
            )
        )

    def _read(
        self, name: str, partition_dirs: Sequence[str] | None = None
    ) -> DataFrame:
        if partition_dirs is None:
            partition_dirs = _load_partition_dirs(
                [load.load_id for load in self.last_load.live]
            )
        storage_schema = WAREHOUSE_TABLES[name].plus(*PARTITIONS[name])
        existing_paths = self._present(name, partition_dirs)
        if not existing_paths:
            return empty_table(self.spark, storage_schema)
        reader = self.spark.read.schema(storage_schema.ddl).option(
            "basePath", f"{self.path}/{name}"
        )
        return reader.parquet(*existing_paths)

    def _present(self, name: str, partition_dirs: Sequence[str]) -> list[str]:
        candidate_paths = (
            f"{self.path}/{name}/{partition_dir}" for partition_dir in partition_dirs
        )
        return [path for path in candidate_paths if paths.exists(self.spark, path)]

    def _without_replaced(
        self, df: DataFrame, tombstone_table: str, affected_loads: Sequence[ActiveLoad]
    ) -> DataFrame:
        """Filter out replaced rows, anti-joining only the partitions that contain any."""
        if not affected_loads:
            return df

        def build_partition_filter(load: ActiveLoad) -> str:
            month_filter = f" AND month IN ({', '.join(map(str, load.touched_months))})"
            return f"load_id = {load.load_id}{month_filter if 'month' in df.columns else ''}"

        is_affected = F.expr(" OR ".join(map(build_partition_filter, affected_loads)))
        key_cols = _REPLACEMENTS[tombstone_table]
        tombstones = self._read(tombstone_table).select(
            *key_cols, F.col("replaced_load_id").alias("load_id")
        )
        tombstones = tombstones.filter(
            F.col("load_id").isin([load.load_id for load in affected_loads])
        )
        candidates = df.filter(is_affected)
        unaffected = df.filter(~is_affected)
        if sum(load.replaced for load in affected_loads) <= _MAX_REPLACED_TO_BROADCAST:
            tombstones = F.broadcast(tombstones)
        elif not fits_broadcast(tombstones):
            candidates, unmatched = split_by_bloom_filter(
                candidates, tombstones, [*key_cols, "load_id"]
            )
            unaffected = unaffected.unionByName(unmatched)
        return unaffected.unionByName(
            candidates.join(tombstones, [*key_cols, "load_id"], "left_anti")
        )

    def _after_replacements(self, load: Load) -> list[ActiveLoad]:
        """Return the earlier active loads, updated to record what `load` replaced in each."""
        active_loads = {active.load_id: active for active in load.live}
        if any(
            self._present(name, _load_partition_dirs([load.load_id]))
            for name in _REPLACEMENTS
        ):
            replaced_months, replaced_files = (
                self.written_by(load, name) for name in _REPLACEMENTS
            )
            tombstones = replaced_months.withColumn(
                "month", _month_partition_value()
            ).unionByName(replaced_files, True)
            counts = tombstones.groupBy("replaced_load_id", "month").count()
            for load_id, month, count in counts.collect():
                active = active_loads[load_id]
                touched_months = tuple(sorted({*active.touched_months, month} - {None}))
                touched_staging = active.touched_staging or month is None
                active_loads[load_id] = ActiveLoad(
                    load_id, active.replaced + count, touched_months, touched_staging
                )
        return list(active_loads.values())

    def _load_sizes(self) -> dict[int, int]:
        """Estimate the current row count of each active load without scanning lines."""
        counted_tables = (
            "staged_files",
            "verdicts",
            *(table.name for table in PLAIN_TABLES),
        )
        size_dfs = [
            self.in_force(name).selectExpr("load_id", "1L AS size")
            for name in counted_tables
        ]
        size_dfs += [
            self.in_force("posted_months").selectExpr("load_id", "1 + line_count")
        ]
        sizes = dict(
            reduce(DataFrame.union, size_dfs).groupBy("load_id").sum("size").collect()
        )
        return {
            load.load_id: sizes.get(load.load_id, 0) for load in self.last_load.live
        }

    def _refuse_if_overtaken(self) -> None:
        if loads.is_committed(self.spark, self.path, self.last_load.number + 1):
            raise ConcurrentLoadError(
                f"Another job has written to {self.path}; run this one again"
            )

    def _write_table(self, load: Load, name: str, df: DataFrame) -> None:
        df = conform_to_schema(df, WAREHOUSE_TABLES[name])
        load_dir = f"{self.path}/{name}/load_id={load.load_id}"
        writer = df.write
        if MONTH_PARTITION in PARTITIONS[name]:
            with_month = df.withColumn("month", _month_partition_value())
            # Sort files by entity so that an entity filter can skip most of a month partition.
            writer = with_month.sortWithinPartitions(
                "month", "entity_id"
            ).write.partitionBy("month")
        writer.parquet(
            f"{load_dir}/added_at=0"
            if APPEND_PARTITION in PARTITIONS[name]
            else load_dir
        )

    def _batches(self) -> DataFrame:
        """Return one row per batch, `staged` if both files are readable and from the same drop."""
        delivery = F.struct("noted_at", "drop", "received_at", "user_name", "host_name")
        is_complete = F.count_if("is_readable") == len(ALL_FILE_KINDS)
        is_same_drop = F.min(F.struct("drop")) == F.max(F.struct("drop"))
        return (
            self.in_force("staged_files")
            .groupBy("batch_id")
            .agg(
                F.max(delivery).alias("delivery"),
                (is_complete & is_same_drop).alias("staged"),
            )
            .select("batch_id", "delivery.*", "staged")
        )


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables at `path`, which is a warehouse or a directory of exported tables."""
    warehouse = Warehouse(spark, path)
    return warehouse if warehouse.exists() else TableFolder(spark, path)


def to_replacement_entries(current_rows: DataFrame) -> DataFrame:
    """Convert `Warehouse.in_force` rows to tombstones for `replaced_months` or `replaced_files`."""
    return current_rows.withColumnRenamed("load_id", "replaced_load_id")


def _load_partition_dirs(load_ids: Sequence[int]) -> list[str]:
    return [f"load_id={load_id}" for load_id in load_ids]


def _month_partition_value() -> Column:
    return F.when(is_period("period"), F.col("period").try_cast("int")).otherwise(0)


def _public_columns(name: str) -> list[str]:
    return (
        POSTED_LINES.columns
        if name == "posted_lines"
        else WAREHOUSE_TABLES[name].columns
    )
