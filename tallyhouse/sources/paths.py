"""Path and small-file utilities backed by the Spark session's Hadoop file systems."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    # Looking up the fully qualified name takes one JVM call instead of one per package.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def filesystem(spark: SparkSession, path: str) -> JavaObject:
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return filesystem(spark, path).exists(hadoop_path(spark, path))


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).mkdirs(hadoop_path(spark, path))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the files and folders directly inside `folder`."""
    statuses = filesystem(spark, folder).listStatus(hadoop_path(spark, folder))
    return [status.getPath().getName() for status in statuses]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with a scheme, so it resolves identically in every task."""
    return filesystem(spark, path).makeQualified(hadoop_path(spark, path)).toString()


def read_text(spark: SparkSession, path: str) -> str:
    with closing(filesystem(spark, path).open(hadoop_path(spark, path))) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    fs = filesystem(spark, path)
    temp_path = _temp_sibling_path(spark, path)
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path(spark, path)):
        raise FileExistsError(f"Could not create {path}")


def can_concat(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system can concatenate files without reading them, as HDFS can."""
    capability = "fs.capability.paths.concat"
    return filesystem(spark, folder).hasPathCapability(
        hadoop_path(spark, folder), capability
    )


def concat(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Natively concatenate `parts`, which must share a folder, into `path`, overwriting it."""
    fs = filesystem(spark, path)
    temp_path = _temp_sibling_path(spark, parts[0])
    fs.create(temp_path).close()
    fs.concat(
        temp_path,
        _to_java_array(spark, "Path", [hadoop_path(spark, part) for part in parts]),
    )
    make_folder(spark, posixpath.dirname(path))
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = _to_java_array(
        spark, "Options$Rename", [hadoop.Options.Rename.OVERWRITE]
    )
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(temp_path, hadoop_path(spark, path), overwrite)


def _temp_sibling_path(spark: SparkSession, path: str) -> JavaObject:
    return hadoop_path(spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}")


def _to_java_array(
    spark: SparkSession, hadoop_class: str, items: Sequence[JavaObject]
) -> JavaObject:
    item_class = getattr(spark._jvm, f"org.apache.hadoop.fs.{hadoop_class}")
    array = spark.sparkContext._gateway.new_array(item_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array
