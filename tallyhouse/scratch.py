"""Working space in the folder that the cluster shares through `spark.checkpoint.dir`.

A result that several steps read is written there as a table. Unlike a cache, a table survives
lost executors, has no lineage behind it and tells the planner its true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import paths

_steps_dir: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    The table is deleted when the application or the enclosing `temporary_steps` block exits. Pass
    `spark` to move a micro-batch out of its stream's private session.
    """
    spark = spark or rows.sparkSession
    steps_dir = _steps_dir.get()
    folder = (
        f"{steps_dir}/{uuid.uuid4().hex}"
        if steps_dir
        else new_scratch_path(spark, "step")
    )
    rows.write.parquet(folder)
    if not steps_dir:
        paths.filesystem(spark, folder).deleteOnExit(paths.hadoop_path(spark, folder))
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_counting(
    rows: DataFrame, count_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute `count_expr` (the row count by default) in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if count_expr is None else count_expr
    materialized = materialize(rows.observe(observation, count_expr.alias("count")))
    return materialized, observation.get["count"] or 0


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden folder under `parent` and delete it when the block exits."""
    folder = f"{parent.rstrip('/')}/_temporary-{uuid.uuid4().hex}"
    paths.make_folder(spark, folder)
    try:
        yield folder
    finally:
        paths.filesystem(spark, folder).delete(paths.hadoop_path(spark, folder), True)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit, so long-running jobs don't accumulate them."""
    with temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        token = _steps_dir.set(folder)
        try:
            yield
        finally:
            _steps_dir.reset(token)
