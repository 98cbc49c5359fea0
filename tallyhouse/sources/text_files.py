"""Read text files as numbered records, scaling to both many small files and very large ones.

Spark's file sources hold the full file listing on the driver and launch a task for every few
files. Here the listing is a DataFrame, and small files are spread across tasks based on size.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallyhouse.scratch import materialize
from tallyhouse.sources import paths, task_files

# Opening a file as splittable text costs several times as much as reading a small file in full.
MAX_WHOLE_FILE_BYTES = 4 << 20
# Estimated cost of opening a small file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 4 << 10
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 64 << 20
# Maps each byte to a distinct character, so bytes can be split as text and round-trip losslessly.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_BLOCK_KEY = ["file_path", "file_block_start"]
_GLOB_TO_REGEX = str.maketrans(
    {".": r"\.", "*": ".*", "?": ".", "{": "(?:", ",": "|", "}": ")"}
)


def read_records(
    spark: SparkSession,
    folders: Sequence[str],
    name_pattern: str,
    delimiter: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    numbered: bool = True,
) -> DataFrame:
    """Read records from the files under `folders` whose names match a glob pattern.

    Returns `file_path`, `record_no` (zero-based within each file) and `content` (the record's bytes
    without the delimiter). The final delimiter is optional. Files larger than `whole_file_bytes`
    are read in blocks by multiple tasks. Numbering their records is expensive, so `record_no` is
    included only if `numbered` is true.
    """

    def read_folder(folder: str) -> DataFrame:
        if not (paths.exists(spark, folder) and task_files.is_reachable(folder)):
            options = {"pathGlobFilter": name_pattern, "recursiveFileLookup": True}
            return _extract_block_records(
                spark.read.text(folder, lineSep=delimiter, **options), numbered
            )
        uri = paths.hadoop_path(spark, folder).toUri().toString()
        file_path = F.concat(
            F.lit(f"{uri}/"), F.replace("name", F.lit("%"), F.lit("%25"))
        )
        files = _list_files(spark, folder, name_pattern).withColumn(
            "file_path", file_path
        )
        return _read_files(files, folder, delimiter, whole_file_bytes, numbered)

    return reduce(
        DataFrame.union,
        (read_folder(paths.qualify_path(spark, folder)) for folder in folders),
    )


def read_named_records(
    files: DataFrame,
    folder: str,
    delimiter: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Like `read_records`, but for distinct files identified by `name` relative to `folder`.

    No directory listing is performed, and missing files yield no records. The other columns of
    `files` replace `file_path` in the output.
    """
    spark = files.sparkSession
    folder = paths.qualify_path(spark, folder)
    files_with_sizes = files.repartition(
        spark.sparkContext.defaultParallelism, "name"
    ).mapInArrow(
        partial(task_files.add_sizes, folder),
        StructType([*files.schema, StructField("size", LongType())]),
    )
    return _read_files(
        files_with_sizes, folder, delimiter, whole_file_bytes, numbered=True
    )


def decode_path(uri_column: str) -> Column:
    """Percent-decode a column of file URIs reported by a scan."""
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def _list_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Return the `name` and `size` of matching files, listing subfolders in parallel."""

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        list_entries = partial(task_files.open_folders, folder, recursive)
        is_hidden = F.col("name").rlike("(^|/)([.]|_[^/=]*(/|$))")
        return entries.mapInArrow(list_entries, "name string, size bigint").filter(
            ~is_hidden
        )

    root = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "bigint(NULL) AS size"
    )
    children = expand_folders(root, False).repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    pattern = rf"(?s)^{name_pattern.translate(_GLOB_TO_REGEX)}\z"
    return expand_folders(children, True).filter(
        F.substring_index("name", "/", -1).rlike(pattern)
    )


def _read_files(
    files: DataFrame, folder: str, delimiter: str, whole_file_bytes: int, numbered: bool
) -> DataFrame:
    """Read the records of `files`, carrying over each file's columns except `name` and `size`."""
    spark = files.sparkSession
    files = materialize(files.filter(F.col("size") > 0))
    is_small = F.col("size") <= whole_file_bytes
    # Only large files' names are collected, so the driver gets at most one per `whole_file_bytes`.
    cost_bytes, large_names = files.agg(
        F.zeroifnull(F.sum(F.when(is_small, F.col("size") + _FILE_OPEN_COST_BYTES))),
        F.collect_list(F.when(~is_small, F.col("name"))),
    ).first()
    min_partitions = min(
        spark.sparkContext.defaultParallelism, cost_bytes // _MIN_TASK_BYTES
    )
    small_files = files.filter(is_small).repartition(
        max(min_partitions, cost_bytes // _MAX_TASK_BYTES + 1), "name"
    )
    file_contents = small_files.mapInArrow(
        partial(task_files.add_contents, folder),
        StructType([*files.schema, StructField("content", BinaryType())]),
    )
    records = _split_whole_files(file_contents.drop("name", "size"), delimiter)
    records = records if numbered else records.drop("record_no")
    if not large_names:
        return records
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{name}") for name in large_names
    ]
    block_records = _extract_block_records(
        spark.read.text(escaped_paths, lineSep=delimiter), numbered
    )
    block_records = block_records.withColumn(
        "_path", _strip_scheme_and_authority(decode_path("file_path"))
    ).drop("file_path")
    path = _strip_scheme_and_authority(F.concat(F.lit(f"{folder}/"), "name"))
    large_files = F.broadcast(files.filter(~is_small).withColumn("_path", path))
    return records.union(
        block_records.join(large_files, "_path").select(*records.columns)
    )


def _strip_scheme_and_authority(path: Column) -> Column:
    return F.regexp_replace(path, r"^\w+:(//[^/]*)?", "")


def _split_whole_files(files: DataFrame, delimiter: str) -> DataFrame:
    file_columns = files.drop("content").columns
    raw_records = F.split(
        F.decode("content", _BYTE_PRESERVING_CHARSET), rf"\Q{delimiter}\E"
    )
    is_trailing_empty = (F.col("record_no") == F.col("last_no")) & (
        F.col("piece") == ""
    )
    return (
        files.select(*file_columns, raw_records.alias("pieces"))
        .select("*", (F.size("pieces") - 1).alias("last_no"))
        .select(
            *file_columns,
            "last_no",
            F.posexplode_outer("pieces").alias("record_no", "piece"),
        )
        .filter(~is_trailing_empty)
        .select(
            *file_columns,
            F.col("record_no").cast("bigint"),
            F.encode("piece", _BYTE_PRESERVING_CHARSET).alias("content"),
        )
    )


def _extract_block_records(text_df: DataFrame, numbered: bool) -> DataFrame:
    content = F.col("value").cast("binary").alias("content")
    records = text_df.select(*(f"_metadata.{name}" for name in _BLOCK_KEY), content)
    if numbered:
        return _number_across_blocks(records).select(
            "file_path", "record_no", "content"
        )
    return records.select("file_path", "content")


def _number_across_blocks(records: DataFrame) -> DataFrame:
    """Add a per-file `record_no` by applying a per-block offset to generated row ids.

    This relies on the ids being consecutive within a block. Files are scanned once, and their
    content is not sorted. Spark broadcasts the offsets unless there are too many.
    """
    records_with_ids = materialize(
        records.withColumn("id", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offset = F.sum("count").over(cumulative_window) - 1 - F.col("last_id")
    offsets = materialize(
        records_with_ids.groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("count"), F.max("id").alias("last_id"))
        .select(*_BLOCK_KEY, offset.alias("offset"))
    )
    return records_with_ids.join(offsets, _BLOCK_KEY).withColumn(
        "record_no", F.col("id") + F.col("offset")
    )
