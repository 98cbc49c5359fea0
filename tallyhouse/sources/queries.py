"""Predefined queries over pending deliveries. `data_path` is a folder of exported tables.

The uploads in its `batches` table are unpacked into a scratch inbox and read from there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import scratch_inbox
from tallyhouse.sources.statement_files import (
    ALL_FILE_KINDS,
    HEADER_FILE,
    LINE_FILE,
    FileKind,
    select_valid_rows,
)
from tallyhouse.sources.tables import TableFolder, write_table


def read_header_files(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the valid records of the pending header files, decoded into string columns."""
    return _read_valid_rows(spark, data_path, HEADER_FILE)


def read_line_files(spark: SparkSession, data_path: str) -> DataFrame:
    """Return the valid records of the pending line files, decoded into string columns."""
    return _read_valid_rows(spark, data_path, LINE_FILE)


def quarantine_file_records(spark: SparkSession, data_path: str) -> DataFrame:
    """Quarantine malformed records with their raw bytes and return their locations and reasons."""
    inbox = scratch_inbox(TableFolder(spark, data_path)["batches"])
    deliveries = inbox.deliveries()

    def read_bad_and_first_records(kind: FileKind) -> tuple[FileKind, DataFrame]:
        records = inbox.read(deliveries, kind).filter(
            "reason IS NOT NULL OR record_no = 1"
        )
        return kind, materialize(records.hint("rebalance"))

    records = run_concurrently(
        spark, *(partial(read_bad_and_first_records, kind) for kind in ALL_FILE_KINDS)
    )
    rejects = inbox.rejects(deliveries, dict(records))
    return write_table(
        rejects.hint("rebalance"), new_scratch_path(spark, "quarantine")
    ).drop("content")


def _read_valid_rows(spark: SparkSession, data_path: str, kind: FileKind) -> DataFrame:
    inbox = scratch_inbox(TableFolder(spark, data_path)["batches"], [kind])
    return select_valid_rows(inbox.read(inbox.deliveries(), kind), kind)
