"""The inbox: a landing folder where senders deliver drops of one or more batches.

    files/<drop>/<batch_id>.header.txt    a batch's statement headers
    files/<drop>/<batch_id>.line.txt      a batch's statement lines
    ready/<drop>.json                     the drop's manifest, written last
    archive/                              archived files of loaded batches, and their index

A drop name starts with a letter or digit and may also contain dots and hyphens. Batches count as
delivered only once the manifest exists, so partially copied files are never read. The manifest
itself should be written with a different extension and then renamed. It holds one JSON line per
batch, with `batch_id`, `received_at`, `user_name` and `host_name`. `received_at` defaults to the
manifest's modification time. A redelivered batch is read from its latest drop.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import run_per_partition
from tallyhouse.sources import paths, task_files
from tallyhouse.sources.statement_files import (
    ALL_FILE_KINDS,
    RECORD_DELIMITER,
    FileKind,
    bad_records,
    parse_records,
)
from tallyhouse.sources.text_files import read_named_records

_MANIFEST_SCHEMA = (
    "batch_id bigint, received_at string, user_name string, host_name string"
)
# Fail the import on a malformed manifest; otherwise its batches would be silently lost.
_MANIFEST_READ_OPTIONS = {"pathGlobFilter": "*.json", "mode": "FAILFAST"}


class Inbox:
    """A landing folder for delivered batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = paths.qualify_path(spark, path)
        self._files = f"{self.path}/files"
        self._notes = f"{self.path}/ready"
        self._archived_files = f"{self.path}/archive/files"
        self._archived_batches = f"{self.path}/archive/batches"

    def create_folders(self) -> None:
        for folder in (self._files, self._notes):
            paths.make_folder(self.spark, folder)

    def deliver(
        self, batches: DataFrame, kinds: Sequence[FileKind] = ALL_FILE_KINDS
    ) -> None:
        """Unpack the uploads stored in `batches` rows into new drops."""
        self.create_folders()
        received_at = F.col("received_at").cast("string").alias("received_at")
        manifest_entry = F.to_json(
            F.struct("batch_id", received_at, "user_name", "host_name")
        )
        files = [
            F.struct(
                _file_name(kind).alias("name"),
                F.col(f"{kind.name}_file").alias("content"),
            )
            for kind in kinds
        ]
        uploads = batches.select(
            manifest_entry.alias("note"), F.array(*files).alias("files")
        )
        run_per_partition(uploads, task_files.write_drops, self._files, self._notes)

    def deliveries(self, manifests: DataFrame | None = None) -> DataFrame:
        """Return the latest manifest entry and `drop` for each delivered, unarchived batch.

        Pass a `delivery_stream` micro-batch as `manifests` to consider only its entries.
        """
        if manifests is None:
            manifests = _parse_manifests(
                self.spark.read.json(
                    self._notes, _MANIFEST_SCHEMA, **_MANIFEST_READ_OPTIONS
                )
            )
        manifest_entry = F.struct(
            "noted_at", "drop", "received_at", "user_name", "host_name"
        )
        latest = manifests.groupBy("batch_id").agg(F.max(manifest_entry).alias("note"))
        delivered = latest.select("batch_id", "note.*")
        if not paths.exists(self.spark, self._archived_batches):
            return delivered
        reader = self.spark.read.schema("batch_id bigint, drop string")
        archived = reader.parquet(self._archived_batches, recursiveFileLookup=True)
        return delivered.join(archived, archived.columns, "left_anti")

    def delivery_stream(self, drops_per_trigger: int) -> DataFrame:
        """Stream manifest entries as they arrive."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", drops_per_trigger)
        # Do not skip manifests that were copied in with an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        return _parse_manifests(
            reader.json(self._notes, _MANIFEST_SCHEMA, **_MANIFEST_READ_OPTIONS)
        )

    def read(
        self, deliveries: DataFrame, kind: FileKind, drops: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the files of one kind for `deliveries` and parse them with `parse_records`.

        Files are opened by name, avoiding a directory listing. Pass `drops` to read only those.
        """
        if drops is not None:
            drops_df = self.spark.createDataFrame(
                pa.table({"drop": pa.array(drops, pa.string())})
            )
            deliveries = deliveries.join(drops_df, "drop", "left_semi")
        records = read_named_records(
            _expected_files(deliveries, [kind]), self._files, RECORD_DELIMITER
        )
        return parse_records(records.filter(F.col("record_no") > 0), kind)

    def rejects(
        self, deliveries: DataFrame, records: dict[FileKind, DataFrame]
    ) -> DataFrame:
        """Return quarantine rows for the bad records found by `read` and for missing files.

        Of the valid `records`, only the first in each file is used.
        """
        file_key = ["batch_id", "file_kind"]
        seen_files = (
            df.filter(F.col("record_no") == 1).select(*file_key)
            for df in records.values()
        )
        expected = _expected_files(deliveries, list(records))
        unseen = expected.join(
            reduce(DataFrame.union, seen_files), file_key, "left_anti"
        )
        # Spark scans skip empty files, so check the file system to tell empty from missing.
        absent = unseen.mapInArrow(
            partial(task_files.keep_missing, self._files), unseen.schema
        )
        missing_file_rejects = absent.drop("name").withColumns(
            {
                "record_no": F.lit(0),
                "byte_count": F.lit(0),
                "reason": F.lit("missing_file"),
            }
        )
        record_rejects = reduce(
            DataFrame.unionByName, map(bad_records, records.values())
        )
        return record_rejects.unionByName(
            missing_file_rejects, allowMissingColumns=True
        )

    def archive(self, deliveries: DataFrame) -> None:
        """Move the files of `deliveries` to the archive. Files are never deleted.

        Manifests stay in place because a restarted stream may need to reread them. Batches are
        recorded as archived last, so an interrupted move is resumed on the next run.
        """
        files = _expected_files(deliveries, ALL_FILE_KINDS).select("name")
        run_per_partition(
            files, task_files.move_files, self._files, self._archived_files
        )
        archived = deliveries.select("batch_id", "drop")
        archived.write.parquet(f"{self._archived_batches}/{uuid.uuid4().hex}")


def scratch_inbox(
    batches: DataFrame, kinds: Sequence[FileKind] = ALL_FILE_KINDS
) -> Inbox:
    """Create an inbox in the shared scratch folder and deliver the unstaged `batches` to it."""
    inbox = Inbox(batches.sparkSession, new_scratch_path(batches.sparkSession, "inbox"))
    inbox.deliver(batches.filter(~F.col("staged")), kinds)
    return inbox


def _parse_manifests(manifests: DataFrame) -> DataFrame:
    file_name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")
    missing_id_error = F.raise_error(
        F.concat(F.lit("A batch has no batch_id in the note "), file_name)
    )
    received_at = F.col("received_at").try_cast("timestamp_ntz")
    return manifests.select(
        F.coalesce("batch_id", missing_id_error).alias("batch_id"),
        F.regexp_replace(file_name, r"\.json\z", "").alias("drop"),
        modified_at.alias("noted_at"),
        F.coalesce(received_at, modified_at.cast("timestamp_ntz")).alias("received_at"),
        F.coalesce("user_name", F.lit("")).alias("user_name"),
        "host_name",
    )


def _file_name(kind: FileKind) -> Column:
    return F.concat(F.col("batch_id").cast("string"), F.lit(f".{kind.name}.txt"))


def _expected_files(deliveries: DataFrame, kinds: Sequence[FileKind]) -> DataFrame:
    files = [
        F.struct(
            F.lit(kind.name).alias("file_kind"),
            F.concat_ws("/", "drop", _file_name(kind)).alias("name"),
        )
        for kind in kinds
    ]
    return deliveries.select("batch_id", F.inline(F.array(*files)))
