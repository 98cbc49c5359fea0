"""Create a warehouse, either with reference data only or from existing tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dictionaries import insert_missing_keys, seed_if_empty
from tallyhouse.operators.skew import fits_broadcast, hint_hash_join
from tallyhouse.schemas import ENTITY_DEFAULTS, MONTH_KEY
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources.loads import Load
from tallyhouse.sources.statement_files import ALL_FILE_KINDS
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.warehouse_tables import PLAIN_TABLES


def set_up(spark: SparkSession, warehouse_path: str, seeds: Tables) -> Warehouse:
    """Create missing tables, load reference data from `seeds` and clear staging.

    Entities and report versions are seeded only if empty. For accounts, addresses and balances,
    only missing keys are inserted. No stored row is updated, so this is safe to run at any time.
    """
    warehouse = Warehouse(spark, warehouse_path)
    if not warehouse.exists():
        warehouse = Warehouse.new(spark, warehouse_path)
    warehouse.create_tables()
    load = warehouse.begin()
    inserts = {
        "entities": seed_if_empty(
            warehouse["entities"], seeds["entities"], ENTITY_DEFAULTS
        ),
        "report_versions": seed_if_empty(
            warehouse["report_versions"], seeds["report_versions"]
        ),
        "accounts": insert_missing_keys(
            warehouse["accounts"], seeds["accounts"], "code"
        ),
        "addresses": insert_missing_keys(
            warehouse["addresses"], seeds["addresses"], "tax_id"
        ),
    }
    stored = warehouse["balances"]
    balances = stored.unionByName(
        insert_missing_keys(stored, seeds["balances"], "entity_id")
    )
    run_concurrently(
        spark,
        partial(warehouse.write, load, balances=balances),
        *(partial(warehouse.append, name, df) for name, df in inserts.items()),
    )
    warehouse.finish(
        replace(load, balances_written_by=load.load_id, staging_emptied_by=load.load_id)
    )
    warehouse.merge_small_loads()
    return warehouse


def add_accounts(spark: SparkSession, warehouse_path: str, accounts: DataFrame) -> None:
    """Insert accounts with new codes. Staging is preserved, so blocked batches can be posted."""
    warehouse = Warehouse(spark, warehouse_path)
    warehouse.append(
        "accounts", insert_missing_keys(warehouse["accounts"], accounts, "code")
    )


def copy_tables(
    spark: SparkSession, source: Tables, warehouse_path: str, with_staging: bool = False
) -> Warehouse:
    """Create a warehouse from existing reference tables, balances, statements and lines.

    Rows are copied as is, including invalid ones. Copying a warehouse also compacts it: the error
    log, validation results and filing records are retained, while obsolete data is not copied.
    """
    warehouse = Warehouse.new(spark, warehouse_path)
    load = warehouse.begin()
    statements = _with_delivery_columns(source["posted_statements"])
    # Rebalancing produces a few evenly sized files and splits a large period across tasks.
    load_tables = {
        "posted_statements": statements.hint("rebalance", "period"),
        "posted_months": _with_delivery_columns(source.month_totals()),
        "balances": source["balances"],
    }
    if source.has_table("verdicts"):
        # A rejected batch whose staged rows are not copied must be reread from the inbox.
        load_tables["verdicts"] = source["verdicts"].filter(
            F.isnull("fault") | F.lit(with_staging)
        )
    if with_staging:
        load_tables |= {
            kind.table.name: source[kind.table.name] for kind in ALL_FILE_KINDS
        }
        load_tables["staged_files"] = _build_staged_files(
            _with_delivery_columns(source["batches"])
        )
    plain_tables = [
        table.name for table in PLAIN_TABLES if source.has_table(table.name)
    ]
    max_ids, *_ = run_concurrently(
        spark,
        partial(_get_max_ids, source),
        partial(_copy_lines, source["posted_lines"], statements, warehouse, load),
        partial(warehouse.write, load, **load_tables),
        *(partial(_copy_plain_table, source, warehouse, name) for name in plain_tables),
    )
    warehouse.finish(replace(load, balances_written_by=load.load_id, **max_ids))
    return warehouse


def scratch_copy(
    spark: SparkSession, source: Tables, with_staging: bool = False
) -> Warehouse:
    """Copy the tables to the shared scratch folder, so a job can run without modifying `source`."""
    return copy_tables(
        spark, source, new_scratch_path(spark, "warehouse"), with_staging
    )


def _copy_lines(
    lines: DataFrame, statements: DataFrame, warehouse: Warehouse, load: Load
) -> None:
    """Copy lines with one shuffle: for the statement join, or by period after a broadcast join."""
    statement_keys = statements.select(
        "statement_id", *MONTH_KEY, "statement_no", "batch_id"
    )
    enriched_lines = lines.join(hint_hash_join(statement_keys), "statement_id", "left")
    if fits_broadcast(statement_keys):
        enriched_lines = enriched_lines.hint("rebalance", "period")
    warehouse.write(load, posted_lines=enriched_lines)
    senders = warehouse.written_by(load, "posted_lines").select(
        *MONTH_KEY, "sender_code"
    )
    warehouse.write(load, month_senders=senders.distinct())


def _copy_plain_table(source: Tables, warehouse: Warehouse, name: str) -> None:
    """Copy a table, skipping any rows already written by an earlier attempt."""
    df = source[name]
    warehouse.append(
        name, df.exceptAll(warehouse[name]) if warehouse.has_table(name) else df
    )


def _with_delivery_columns(df: DataFrame) -> DataFrame:
    """Add missing delivery columns as nulls, since exports do not include delivery metadata."""
    missing_columns = [
        name for name in ("batch_id", "drop", "noted_at") if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))


def _build_staged_files(batches: DataFrame) -> DataFrame:
    kinds = F.explode(F.lit([kind.name for kind in ALL_FILE_KINDS])).alias("file_kind")
    return batches.filter("staged").select("*", kinds, F.lit(True).alias("is_readable"))


def _get_max_ids(source: Tables) -> dict[str, int]:
    """Return the highest client, statement and line ids in use.

    Dangling foreign keys are included so that a new statement cannot match orphaned lines.
    """
    id_columns = ("client_id", "statement_id", "line_id")
    posted = source["posted_statements"].unionByName(
        source["posted_lines"], allowMissingColumns=True
    )
    max_ids = (
        F.greatest(F.max(name), F.lit(0)).alias(f"last_{name}") for name in id_columns
    )
    return posted.agg(*max_ids).first().asDict()
