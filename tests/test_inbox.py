"""Tests for reading inbox files. All files are synthetic, including the corrupt ones."""

from __future__ import annotations

import json
import os
from datetime import datetime
from random import Random

import pytest

from tallyhouse.sources import task_files
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.statement_files import (
    ALL_FILE_KINDS,
    HEADER_FILE,
    LINE_FILE,
    select_valid_rows,
)
from tallyhouse.sources.text_files import read_named_records, read_records
from tests.support import (
    make_file_bytes,
    make_dataframe,
    rows_of,
    settings,
    make_pending_batch,
)


@pytest.fixture
def inbox(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path))
    inbox.create_folders()
    return inbox


def drop(folder, name, files, manifest=None):
    (folder / "files" / name).mkdir()
    for file_name, content in files.items():
        (folder / "files" / name / file_name).write_bytes(content)
    if manifest is not None:
        (folder / "ready" / f"{name}.json").write_text(
            "\n".join(map(json.dumps, manifest))
        )


@pytest.mark.parametrize("whole_file_bytes", [0, 300, 1 << 20])
def test_whole_file_and_split_reads_return_same_records(
    spark, tmp_path, whole_file_bytes
):
    rng = Random(5)
    alphabet = [
        b"a",
        b"bcd",
        b"\xb3\xff",
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n",
        b"\t",
        b"\x00",
    ]
    files = {f"{n}.txt": b"".join(rng.choices(alphabet, k=40 * n)) for n in range(12)}
    files |= {"blank.txt": b"\r\n", "unended.txt": b"a\r\nb\r"}
    for name, content in {**files, "other.csv": b"x"}.items():
        (tmp_path / name).write_bytes(content)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "61"}):
        records = read_records(
            spark, [str(tmp_path)], "*.txt", "\r\n", whole_file_bytes
        ).collect()
    assert sorted((os.path.basename(path), *rest) for path, *rest in records) == sorted(
        (name, record_no, record)
        for name, content in files.items()
        if content
        for record_no, record in enumerate(content.removesuffix(b"\r\n").split(b"\r\n"))
    )


def test_small_files_are_packed_into_one_partition(spark, tmp_path):
    names = [f"{n % 3}/deep/{n}.txt" for n in range(200)]
    for name in (*names, "_drafts/a.txt", "0/.b.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    records = read_records(spark, [str(tmp_path)], "*.txt", "\r\n")
    assert rows_of(records, "content") == sorted((name.encode(),) for name in names)
    assert records.rdd.getNumPartitions() == 1
    assert not [file for file in records.inputFiles() if file.endswith(".txt")]


def test_falls_back_to_spark_reader_without_direct_storage_access(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "is_reachable", lambda path: False)
    (tmp_path / "a.txt").write_text("x;y")
    records = read_records(spark, [str(tmp_path)], "*.txt", ";")
    assert rows_of(records, "record_no", "content") == [(0, b"x"), (1, b"y")]


def test_read_named_records_preserves_columns_for_any_file_size(spark, tmp_path):
    folder = tmp_path / "ż 100% [a+b]"
    folder.mkdir()
    for name, text in {
        "small": "a;b",
        "large": "cc;dd;",
        "empty": "",
        "unasked": "e",
    }.items():
        (folder / name).write_text(text)
    files = spark.createDataFrame(
        enumerate(["small", "large", "empty", "gone"]), ["id", "name"]
    )
    records = read_named_records(files, str(folder), ";", whole_file_bytes=3)
    assert rows_of(records) == [
        (0, 0, b"a"),
        (0, 1, b"b"),
        (1, 0, b"cc"),
        (1, 1, b"dd"),
    ]


def test_cp1250_characters_round_trip(spark, inbox):
    chars = bytes(range(32, 256)).decode("cp1250", "ignore")
    texts = [chars[:100], chars[100:200], chars[200:], ' "a"\r \n\\ ', ""]
    line_file = make_file_bytes(LINE_FILE, [{"description": text} for text in texts])
    inbox.deliver(
        make_dataframe(
            spark, "batches", [{**make_pending_batch(1), "line_file": line_file}]
        )
    )
    lines = select_valid_rows(inbox.read(inbox.deliveries(), LINE_FILE), LINE_FILE)
    assert rows_of(lines, "description") == sorted((text,) for text in texts)
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_rejected_records_keep_raw_bytes_and_first_error(tmp_path, inbox):
    valid_file = make_file_bytes(HEADER_FILE, [{"schema_version": "1.0\t\t"}])
    oversized_fields = {"statement_no": "123456", "tax_id": "9" * 21}
    oversized_record = make_file_bytes(HEADER_FILE, [oversized_fields]).split(b"\r\n")[
        1
    ]
    malformed_records = b"\r\n".join([b"\x01\x81", b"\x01", b"", oversized_record])
    files = {
        "1.header.txt": valid_file + malformed_records,
        "1.line.txt": b"",
        "2.header.txt": valid_file,
    }
    drop(tmp_path, "a", files, [{"batch_id": 1}, {"batch_id": 2}])

    deliveries = inbox.deliveries()
    records = {kind: inbox.read(deliveries, kind) for kind in ALL_FILE_KINDS}
    assert rows_of(inbox.rejects(deliveries, records)) == [
        (1, "header", 2, 2, "bad_byte", None, b"\x01\x81"),
        (1, "header", 3, 1, "control_character", None, b"\x01"),
        (1, "header", 4, 0, "too_few_fields", None, b""),
        (
            1,
            "header",
            5,
            len(oversized_record),
            "too_wide",
            "statement_no",
            oversized_record,
        ),
        (2, "line", 0, 0, "missing_file", None, None),
    ]
    headers = select_valid_rows(records[HEADER_FILE], HEADER_FILE)
    assert rows_of(headers, "batch_id", "schema_version") == [
        (1, "1.0\t\t"),
        (2, "1.0\t\t"),
    ]


def test_batch_is_deduplicated_to_latest_complete_drop(tmp_path, inbox):
    (tmp_path / "ready" / "open.json.partial").write_text('{"batch_')
    for name, manifest in {
        "z": [{"batch_id": 1}],
        "a.1": [{"batch_id": 1}] * 2,
        "open": None,
    }.items():
        drop(
            tmp_path,
            name,
            {"1.line.txt": make_file_bytes(LINE_FILE, [{"description": name}])},
            manifest,
        )
    os.utime(tmp_path / "ready" / "z.json", (1000, 1000))
    assert rows_of(inbox.read(inbox.deliveries(), LINE_FILE), "description") == [
        ("a.1",)
    ]


def test_manifest_preserves_local_timestamp(spark, inbox):
    dst_gap_timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    batch = {
        **make_pending_batch(-4),
        "received_at": dst_gap_timestamp,
        "user_name": 'ż "x"\n',
    }
    inbox.deliver(make_dataframe(spark, "batches", [batch]))
    assert rows_of(inbox.deliveries().drop("drop", "noted_at")) == [
        (-4, dst_gap_timestamp, 'ż "x"\n', None)
    ]


def test_drop_without_files_returns_no_records(tmp_path, inbox):
    (tmp_path / "ready" / "a.json").write_text('{"batch_id": 1}')
    assert inbox.read(inbox.deliveries(), LINE_FILE, drops=["a"]).collect() == []


@pytest.mark.parametrize("note", ['{"batch_id": 1', '{"user_name": "clerk"}'])
def test_malformed_manifest_raises(tmp_path, inbox, note):
    (tmp_path / "ready" / "broken.json").write_text(note)
    with pytest.raises(Exception, match="broken.json"):
        inbox.deliveries().collect()
