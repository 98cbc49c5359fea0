"""Executor-side I/O for large numbers of files, or files that Spark's writers cannot name.

Files that consumers wait for are published atomically, so tasks are safe to retry or run
speculatively. Paths must be qualified with `paths.qualify_path`.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RecordBatches = Iterable[pa.RecordBatch]

# Sentinel part number for a document written as a single part.
WHOLE_FILE_PART = -1
_BUFFER_BYTES = 1 << 20
_CONTENT_BYTES_PER_BATCH = 4 << 20
_LISTING_SCHEMA = pa.schema({"name": pa.string(), "size": pa.int64()})
_ABSOLUTE_PATH = re.compile(r"(\w+):(?://([^/]*))?(/.*)")
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """Access to the files under a root folder by relative path."""

    def __init__(self, path: str) -> None:
        scheme, host, root = _ABSOLUTE_PATH.fullmatch(path).groups("")
        if scheme == "file":
            self._fs, self._root = fs.LocalFileSystem(), root
        else:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(root)}"
            self._fs, self._root = fs.FileSystem.from_uri(uri)
        self._made: set[str] = set()

    def exists(self, name: str) -> bool:
        return self._fs.get_file_info(f"{self._root}/{name}").is_file

    def sizes(self, names: Sequence[str]) -> list[int | None]:
        """Return each file's size in bytes, or None if it does not exist."""
        return [
            info.size
            for info in self._fs.get_file_info([f"{self._root}/{n}" for n in names])
        ]

    def entries(self, name: str, recursive: bool) -> pa.Table:
        """List the `name` and `size` of each entry in a subfolder. Folders have a null size."""
        selector = fs.FileSelector(
            posixpath.join(self._root, name), recursive=recursive
        )
        file_infos = self._fs.get_file_info(selector)
        names = [info.path.removeprefix(self._root).lstrip("/") for info in file_infos]
        return pa.table(
            [names, [info.size for info in file_infos]], schema=_LISTING_SCHEMA
        )

    def read_whole(self, name: str) -> bytes:
        with self._fs.open_input_file(f"{self._root}/{name}") as file:
            return file.read()

    def read(self, name: str) -> Iterator[bytes]:
        with self._fs.open_input_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            while chunk := stream.read(_BUFFER_BYTES):
                yield chunk

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        with self._fs.open_output_stream(
            self._prepared(name), compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def draft(self, chunks: Iterable[bytes]) -> str:
        """Write a hidden, uniquely named temporary file and return its name."""
        name = f".{uuid.uuid4().hex}"
        self.write(name, chunks)
        return name

    def draft_joined(self, names: Sequence[str]) -> str:
        """Concatenate the named files into a temporary file and return its name."""
        if isinstance(self._fs, fs.LocalFileSystem):
            # Not every platform or mount supports `copy_file_range`.
            with suppress(AttributeError, OSError):
                return self._joined_by_kernel(names)
        return self.draft(chunk for name in names for chunk in self.read(name))

    def move(self, name: str, destination: Folder, new_name: str) -> None:
        self._fs.move(f"{self._root}/{name}", destination._prepared(new_name))

    def _joined_by_kernel(self, names: Sequence[str]) -> str:
        """Concatenate files without a user-space copy, allowing server-side copies or reflinks."""
        temp_name = f".{uuid.uuid4().hex}"
        with open(self._prepared(temp_name), "wb") as output:
            for name in names:
                with open(f"{self._root}/{name}", "rb") as part:
                    remaining = os.fstat(part.fileno()).st_size
                    while remaining:
                        copied = os.copy_file_range(
                            part.fileno(), output.fileno(), remaining
                        )
                        if not copied:
                            raise OSError(f"The copy of {name} stopped short")
                        remaining -= copied
        return temp_name

    def _prepared(self, name: str) -> str:
        path = f"{self._root}/{name}"
        parent = posixpath.dirname(path)
        if parent not in self._made:
            self._fs.create_dir(parent)
            self._made.add(parent)
        return path


def is_reachable(path: str) -> bool:
    """Return whether Arrow supports the file system of `path`."""
    with suppress(pa.ArrowException, OSError):
        Folder(path)
        return True
    return False


def open_folders(path: str, recursive: bool, batches: RecordBatches) -> RecordBatches:
    """Expand each folder in the (name, size) rows into its entries, passing files through."""
    folder = Folder(path)
    for batch in batches:
        is_file = batch["size"].is_valid()
        yield batch.filter(is_file).cast(_LISTING_SCHEMA)
        for name in batch["name"].filter(pc.invert(is_file)).to_pylist():
            yield from folder.entries(name, recursive).to_batches()


def add_sizes(path: str, batches: RecordBatches) -> RecordBatches:
    """Add a `size` column with each named file's size, or null if the file is missing."""
    folder = Folder(path)
    for batch in batches:
        sizes = folder.sizes(batch["name"].to_pylist())
        yield batch.append_column("size", pa.array(sizes, pa.int64()))


def add_contents(path: str, batches: RecordBatches) -> RecordBatches:
    """Add a `content` column with each named file's bytes, buffering a few megabytes at a time."""
    folder = Folder(path)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["name"].to_pylist(), 1):
            contents.append(folder.read_whole(name))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or end == len(batch):
                rows = batch[end - len(contents) : end]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def write_drops(
    files_path: str, notes_path: str, batches: RecordBatches
) -> RecordBatches:
    """Write one drop per Arrow batch of (note, files) rows: data files first, then the manifest."""
    data_dir = Folder(files_path)
    manifest_dir = Folder(notes_path)
    for batch in filter(len, batches):
        drop = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        for file in batch["files"].flatten().to_pylist():
            if file["content"] is not None:
                data_dir.write(f"{drop}/{file['name']}", [file["content"]])
        manifest = "\n".join(batch["note"].to_pylist()).encode()
        manifest_dir.move(manifest_dir.draft([manifest]), manifest_dir, f"{drop}.json")
        yield pa.record_batch({"name": [drop]})


def move_files(
    source_path: str, destination_path: str, batches: RecordBatches
) -> RecordBatches:
    """Move each named file, skipping those that are missing or already exist at the destination."""
    source = Folder(source_path)
    destination = Folder(destination_path)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if source.exists(name) and not destination.exists(name):
                source.move(name, destination, name)
        yield batch


def keep_missing(path: str, batches: RecordBatches) -> RecordBatches:
    """Keep only the rows whose `name` is not an existing file."""
    folder = Folder(path)
    for batch in batches:
        is_missing = [not folder.exists(name) for name in batch["name"].to_pylist()]
        yield batch.filter(pa.array(is_missing, pa.bool_()))


def write_parts(path: str, drafts_path: str, batches: RecordBatches) -> RecordBatches:
    """Write sorted (name, part, content) rows to one file per name and part.

    Single-part documents are published directly. Other parts are returned for `join_parts`.
    """
    folder = Folder(path)
    temp_dir = Folder(drafts_path)
    for (name, part), runs in groupby(_concat_adjacent_rows(batches), itemgetter(0, 1)):
        temp_name = temp_dir.draft(map(itemgetter(2), runs))
        if part == WHOLE_FILE_PART:
            temp_dir.move(temp_name, folder, name)
        else:
            yield pa.record_batch(
                {"name": [name], "part": [part], "draft": [temp_name]}
            )


def join_parts(path: str, drafts_path: str, batches: RecordBatches) -> RecordBatches:
    """Concatenate the part files in sorted (name, draft) rows and publish one file per name."""
    folder = Folder(path)
    temp_dir = Folder(drafts_path)
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, parts in groupby(rows, itemgetter("name")):
        temp_dir.move(
            temp_dir.draft_joined([part["draft"] for part in parts]), folder, name
        )
        yield pa.record_batch({"name": [name]})


def _concat_adjacent_rows(batches: RecordBatches) -> Iterator[tuple[str, int, bytes]]:
    """Concatenate adjacent rows sharing a name and part in Arrow, avoiding per-line Python work."""
    for batch in filter(len, batches):
        names, parts, contents = batch.columns
        key_changed = pc.or_(
            pc.not_equal(names[1:], names[:-1]), pc.not_equal(parts[1:], parts[:-1])
        )
        run_starts = [0, *pc.add(pc.indices_nonzero(key_changed), 1).to_pylist()]
        runs = pa.ListArray.from_arrays([*run_starts, len(batch)], contents)
        concatenated = pc.binary_join(runs, pa.scalar(b"", contents.type))
        columns = (names.take(run_starts), parts.take(run_starts), concatenated)
        yield from zip(*(column.to_pylist() for column in columns), strict=True)
