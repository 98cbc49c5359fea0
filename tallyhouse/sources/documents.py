"""A sink that writes one named text file per document, regardless of document size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize_counting, temporary_folder
from tallyhouse.session import run_per_partition
from tallyhouse.sources import paths, task_files


def write_documents(
    fragments: DataFrame, folder: str, order_by: Sequence[str], text: Column
) -> None:
    """Write each fragment's `text` as a UTF-8 line in `folder/name`, sorted by `order_by`.

    `text` is evaluated last, so only its input columns are shuffled and sorted. An existing file
    with the same name is replaced atomically; other files in the folder are left untouched. A null
    text writes no line, which can be used to create an empty file.

    `part` is null for all rows of a document small enough for one task. For larger documents it is
    a zero-based number, non-decreasing in sort order. Parts are sorted and encoded in parallel,
    then concatenated by the storage layer where supported (HDFS, or the kernel on a mounted file
    system). Otherwise a single task streams them into the output file.
    """
    spark = fragments.sparkSession
    folder = paths.qualify_path(spark, folder)
    line = F.coalesce(F.concat(text, F.lit("\n")), F.lit(""))
    partitioned_lines = (
        fragments.fillna(task_files.WHOLE_FILE_PART, "part")
        .repartition("name", "part")
        .sortWithinPartitions("name", "part", *order_by)
        .select("name", "part", line.cast("binary").alias("content"))
    )
    with temporary_folder(spark, folder) as temp_dir:
        write_parts = partial(task_files.write_parts, folder, temp_dir)
        parts, part_count = materialize_counting(
            partitioned_lines.mapInArrow(
                write_parts, "name string, part bigint, draft string"
            )
        )
        if part_count and paths.can_concat(spark, folder):
            part_rows = parts.orderBy("name", "part").toLocalIterator()
            for name, group in groupby(part_rows, itemgetter("name")):
                paths.concat(
                    spark,
                    [f"{temp_dir}/{part.draft}" for part in group],
                    f"{folder}/{name}",
                )
        elif part_count:
            # Use a fixed partition count: rows are tiny, so their size does not reflect the work.
            parts_by_name = parts.repartition(
                spark.sparkContext.defaultParallelism, "name"
            )
            sorted_parts = parts_by_name.sortWithinPartitions("name", "part")
            run_per_partition(sorted_parts, task_files.join_parts, folder, temp_dir)
