"""Import jobs: ingest inbox files into staging, then post them to the warehouse tables.

A delivery is a batch within one file drop. Imports are incremental: once a posting run has
validated a delivery, its files are not listed or opened again, so the cost of an import depends on
the new data rather than the total size of the inbox.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.error_log import log_errors
from tallyhouse.operators.skew import join_summary
from tallyhouse.operators.validation import Fault, StagedBatches, validate_batches
from tallyhouse.plans.posting import PostingAttempt, get_batch_statuses
from tallyhouse.schemas import MONTH_KEY, Field, Table
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.statement_files import (
    ALL_FILE_KINDS,
    HEADER_FILE,
    FileKind,
    select_valid_rows,
)
from tallyhouse.sources.tables import conform_to_schema, empty_table
from tallyhouse.sources.warehouse import Warehouse, to_replacement_entries

DROPS_PER_LOAD = 10_000

_HEADER_VERDICTS = Table(
    "header_verdicts",
    (
        Field("batch_id", "bigint"),
        Field("fault", "int"),
        Field("staged_rows", "bigint"),
        *map(Field, MONTH_KEY),
    ),
)


def stage_batches(
    warehouse: Warehouse,
    inbox: Inbox,
    deliveries: DataFrame,
    kinds: Sequence[FileKind] = ALL_FILE_KINDS,
    drops: Sequence[str] | None = None,
) -> StagedBatches:
    """Replace the staged rows of `deliveries` with their file contents, keeping other batches.

    Every file is opened and decoded once. Bad records are quarantined, and a batch that has any
    stages no rows. `deliveries` is read several times, so pass a materialized table. Returns the
    staged batches.
    """
    load = warehouse.begin()

    def read_and_materialize(kind: FileKind) -> tuple[FileKind, DataFrame]:
        return kind, materialize(inbox.read(deliveries, kind, drops))

    records = dict(
        run_concurrently(
            warehouse.spark, *(partial(read_and_materialize, kind) for kind in kinds)
        )
    )
    rejects = materialize(inbox.rejects(deliveries, records))
    unreadable_batches = rejects.select(
        "batch_id", F.lit(False).alias("is_readable")
    ).distinct()
    files = (
        deliveries.join(unreadable_batches, "batch_id", "left")
        .fillna(True, "is_readable")
        .withColumn("file_kind", F.explode(F.lit([kind.name for kind in kinds])))
    )
    replaced_files = warehouse.in_force("staged_files").join(
        files, ["batch_id", "file_kind"], "left_semi"
    )
    staged = {
        "staged_files": files,
        "replaced_files": to_replacement_entries(replaced_files),
    }
    for kind in kinds:
        valid_rows = select_valid_rows(records[kind], kind)
        staged[kind.table.name] = join_summary(
            valid_rows, unreadable_batches, "batch_id", "left_anti"
        )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.append_once, "quarantine", rejects),
        partial(warehouse.write, load, **staged),
    )
    warehouse.finish(load)
    headers, lines = (
        warehouse.written_by(load, kind.table.name) for kind in ALL_FILE_KINDS
    )
    return StagedBatches(deliveries, headers, lines, rejects)


def load_headers(
    spark: SparkSession, inbox_path: str, warehouse_path: str
) -> DataFrame:
    """Stage and validate only the new header files, to give senders early feedback on errors.

    Returns each batch's `fault`, its `staged_rows` and, if it has no fault, its month.
    """
    warehouse = Warehouse(spark, warehouse_path)
    inbox = Inbox(spark, inbox_path)
    results = [empty_table(spark, _HEADER_VERDICTS)]
    for deliveries, drops in _iter_pending_deliveries(warehouse, inbox.deliveries()):
        staging = stage_batches(warehouse, inbox, deliveries, [HEADER_FILE], drops)
        validation = validate_batches(
            staging, warehouse, last_fault=Fault.REPEATED_NUMBER
        )
        log_errors(warehouse, validation)
        warehouse.merge_small_loads()
        row_counts = staging.headers.groupBy("batch_id").agg(
            F.count("*").alias("staged_rows")
        )
        verdicts = validation.verdicts.join(row_counts, "batch_id", "left").fillna(
            0, "staged_rows"
        )
        results.append(conform_to_schema(verdicts, _HEADER_VERDICTS))
    return reduce(DataFrame.union, results)


def import_deliveries(
    warehouse: Warehouse, inbox: Inbox, deliveries: DataFrame
) -> None:
    """Stage and post the `deliveries` that no posting run has validated yet."""
    for pending, drops in _iter_pending_deliveries(warehouse, deliveries):
        PostingAttempt(
            warehouse, stage_batches(warehouse, inbox, pending, drops=drops)
        ).run()


def import_inbox(
    spark: SparkSession, inbox_path: str, warehouse_path: str
) -> DataFrame:
    """Import new deliveries and return `get_batch_statuses` for every batch in the inbox.

    The import is idempotent: a second run writes nothing.
    """
    warehouse = Warehouse(spark, warehouse_path)
    inbox = Inbox(spark, inbox_path)
    deliveries = inbox.deliveries()
    import_deliveries(warehouse, inbox, deliveries)
    verdicts = warehouse["verdicts"].join(deliveries, "batch_id", "left_semi")
    return get_batch_statuses(verdicts, warehouse)


def _iter_pending_deliveries(
    warehouse: Warehouse, deliveries: DataFrame
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield unvalidated deliveries with their drop names, up to `DROPS_PER_LOAD` drops at a time.

    A delivery is also skipped if its batch was validated from a later drop. A rejected delivery is
    read again if staging has been cleared since, because it could not be retried otherwise.
    """
    is_still_staged = F.col("judged_by") > warehouse.last_load.staging_emptied_by
    validated = warehouse["verdicts"].filter(F.isnull("fault") | is_still_staged)
    validated = validated.select(
        "batch_id", F.struct("drop", "noted_at").alias("judged")
    )
    is_processed = F.expr(
        "judged.drop = drop OR judged.noted_at > noted_at"
    ).eqNullSafe(True)
    pending = materialize(
        deliveries.join(validated, "batch_id", "left")
        .filter(~is_processed)
        .drop("judged")
    )
    while drops := [row[0] for row in _get_earliest_drops(pending).collect()]:
        yield pending.filter(F.col("drop") <= drops[-1]), drops
        if len(drops) < DROPS_PER_LOAD:
            break
        pending = pending.filter(F.col("drop") > drops[-1])


def _get_earliest_drops(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("drop").distinct().orderBy("drop").limit(DROPS_PER_LOAD)
