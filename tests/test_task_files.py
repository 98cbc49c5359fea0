"""Tests that file-writing tasks publish each file atomically and are idempotent on retry."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import paths, task_files
from tallyhouse.sources.documents import write_documents
from tallyhouse.sources.task_files import WHOLE_FILE_PART


def make_fragment_batch(*rows):
    schema = pa.schema(
        {"name": pa.string(), "part": pa.int32(), "content": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def read_visible_files(folder):
    return {file.name: file.read_bytes() for file in folder.iterdir() if file.is_file()}


@pytest.fixture
def folders(tmp_path):
    return f"file:{tmp_path}", f"file:{tmp_path}/_drafts"


def test_failed_task_leaves_no_partial_document(tmp_path, folders):
    first_batch = make_fragment_batch(
        ("a", WHOLE_FILE_PART, b"1"),
        ("a", WHOLE_FILE_PART, b"2"),
        ("b", WHOLE_FILE_PART, b"3"),
    )
    remaining_batches = [
        make_fragment_batch(),
        make_fragment_batch(("b", WHOLE_FILE_PART, b"4")),
    ]

    def yield_then_raise():
        yield first_batch
        raise ConnectionError("made up for the test")

    (tmp_path / "b").write_bytes(b"earlier")
    with pytest.raises(ConnectionError):
        list(task_files.write_parts(*folders, yield_then_raise()))
    assert read_visible_files(tmp_path) == {"a": b"12", "b": b"earlier"}
    list(task_files.write_parts(*folders, [first_batch, *remaining_batches]))
    assert read_visible_files(tmp_path) == {"a": b"12", "b": b"34"}


def test_retried_part_writes_do_not_duplicate_content(tmp_path, folders):
    batches = [make_fragment_batch(("a", 0, b"1"), ("a", 0, b"2"), ("a", 5, b"3"))]
    attempts = [list(task_files.write_parts(*folders, batches)) for _ in range(2)]
    assert read_visible_files(tmp_path) == {}
    for written_parts in attempts:
        list(task_files.join_parts(*folders, written_parts))
        assert read_visible_files(tmp_path) == {"a": b"123"}


@pytest.mark.parametrize("way", ["kernel", "stream"])
def test_kernel_and_stream_concat_produce_same_bytes(
    tmp_path, folders, monkeypatch, way
):
    if way == "stream":
        monkeypatch.delattr(os, "copy_file_range", raising=False)
    elif hasattr(os, "copy_file_range"):
        monkeypatch.delattr(task_files.Folder, "read")
    contents = [bytes([part]) * 1_500_000 for part in range(3)]
    batch = make_fragment_batch(
        *(("a", part, content) for part, content in enumerate(contents))
    )
    list(task_files.join_parts(*folders, task_files.write_parts(*folders, [batch])))
    assert read_visible_files(tmp_path) == {"a": b"".join(contents)}


def test_uses_native_filesystem_concat_when_supported(spark, tmp_path, monkeypatch):
    # Without its checksum layer, Hadoop's local file system supports concat, as HDFS does.
    raw_fs = paths.filesystem(spark, str(tmp_path)).getRawFileSystem()
    monkeypatch.setattr(paths, "filesystem", lambda *_: raw_fs)
    monkeypatch.delattr(task_files, "join_parts")
    (tmp_path / "a").write_text("earlier")
    df = spark.range(9).selectExpr("'a' AS name", "id", "int(id DIV 4) AS part")
    write_documents(df, str(tmp_path), ["id"], F.col("id").cast("string"))
    assert read_visible_files(tmp_path) == {"a": b"0\n1\n2\n3\n4\n5\n6\n7\n8\n"}


def test_move_files_does_not_overwrite_existing_files(tmp_path):
    for folder, names in (("from", "ab"), ("to", "b")):
        (tmp_path / folder).mkdir()
        for name in names:
            (tmp_path / folder / name).write_text(folder)
    names = [pa.record_batch({"name": ["a", "b", "gone"]})]
    list(
        task_files.move_files(
            f"file:{tmp_path}/from", f"file://{tmp_path}/to", names * 2
        )
    )
    assert read_visible_files(tmp_path / "from") == {"b": b"from"}
    assert read_visible_files(tmp_path / "to") == {"a": b"from", "b": b"to"}
