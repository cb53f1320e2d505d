"""Executor-side functions that list directories and read files or file splits.

This module imports nothing from its package, so that it can be pickled by value and sent to
executors. Names are literal, never glob patterns, and may contain or start with any character.
"""

from __future__ import annotations

import io
import os
import posixpath
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType

ENTRY = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)
CONTENT = pa.schema(
    {
        "file_path": pa.string(),
        "modified": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
        "problem": pa.string(),
    }
)
LINE = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "problem": pa.string(),
        "line": pa.binary(),
    }
)

MEASURED_WHILE_LISTING = 10_000
UNOPENED = "could not be opened"
STILL_CHANGING = "changed while it was read"

_BATCH_ROWS, _BATCH_BYTES = 10_000, 2**23
# Per-file errors. Anything else is a storage failure, so it fails the task, which is retried.
_FILE_FAULTS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# (name, is folder, file size in bytes, file modification time in microseconds)
FileEntry = tuple[str, bool, int | None, int | None]


@dataclass(frozen=True)
class MountedFolder:
    """A folder mounted at the same path on every node.

    Symlinks to folders are not followed, and Hadoop's ``.crc`` checksum files are skipped.
    """

    root: str

    def entries(self, directory: str) -> Iterator[FileEntry]:
        """List a directory. Each stat is a request, so huge listings defer them to other tasks."""
        with os.scandir(f"{self.root}/{directory}") as dir_entries:
            for index, entry in enumerate(dir_entries):
                name = os.fsencode(entry.name).decode(errors="backslashreplace")
                if entry.is_dir(follow_symlinks=False):
                    yield name, True, None, None
                elif not entry.is_file() or fnmatchcase(name, ".*.crc"):
                    continue
                elif index >= MEASURED_WHILE_LISTING and name == entry.name:
                    yield name, False, None, None
                else:
                    with suppress(FileNotFoundError):
                        yield name, False, *self.measure(
                            posixpath.join(directory, entry.name)
                        )

    def measure(self, path: str) -> tuple[int, int]:
        file_stat = os.stat(f"{self.root}/{path}")
        return file_stat.st_size, file_stat.st_mtime_ns // 1000

    def open(self, path: str) -> BinaryIO:
        return open(f"{self.root}/{path}", "rb")


class RemoteFolder:
    """A folder on HDFS or in an object store, accessed through Arrow's file systems."""

    def __init__(self, uri: str):
        self.uri = uri
        self._connection = None

    @property
    def _opened(self) -> tuple[FileSystem, str]:
        self._connection = self._connection or FileSystem.from_uri(self.uri)
        return self._connection

    def entries(self, directory: str) -> Iterator[FileEntry]:
        fs, root = self._opened
        for entry in fs.get_file_info(FileSelector(posixpath.join(root, directory))):
            if entry.type == FileType.Directory:
                yield entry.base_name, True, None, None
            elif entry.is_file:
                yield entry.base_name, False, entry.size, (entry.mtime_ns or 0) // 1000

    def measure(self, path: str) -> tuple[int, int]:
        fs, root = self._opened
        entry = fs.get_file_info(posixpath.join(root, path))
        if not entry.is_file:
            raise FileNotFoundError(path)
        return entry.size, (entry.mtime_ns or 0) // 1000

    def open(self, path: str) -> BinaryIO:
        fs, root = self._opened
        return io.BufferedReader(fs.open_input_file(posixpath.join(root, path)))


Folder = MountedFolder | RemoteFolder


def folder_at(scheme: str, host: str, path: str) -> Folder:
    if scheme == "file":
        return MountedFolder(path)
    return RemoteFolder(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}")


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["file_path"].to_pylist())


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(buffer) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def list_directories(
    folder: Folder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each directory's entries, skipping directories deleted since their parent was listed."""

    def iter_entries() -> Iterator[tuple]:
        for directory in _iter_paths(batches):
            try:
                for name, *metadata in folder.entries(directory):
                    yield posixpath.join(directory, name), *metadata
            except FileNotFoundError:
                if not directory:
                    raise

    return _to_record_batches(iter_entries(), ENTRY)


def measure_files(
    folder: MountedFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the size and mtime of files listed by name only, skipping any deleted since."""

    def iter_entries() -> Iterator[tuple]:
        for path in _iter_paths(batches):
            with suppress(FileNotFoundError):
                yield path, False, *folder.measure(path)

    return _to_record_batches(iter_entries(), ENTRY)


def read_files(
    folder: Folder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each listed file, reporting a problem if it is missing, unreadable or being written."""

    def read_file(entry: dict) -> tuple[bytes | None, str | None]:
        try:
            with folder.open(entry["file_path"]) as stream:
                # Read one extra byte to detect a file that has grown without loading all of it.
                content = stream.read(entry["n_bytes"] + 1)
        except _FILE_FAULTS:
            return None, UNOPENED
        return (
            (content, None)
            if len(content) == entry["n_bytes"]
            else (None, STILL_CHANGING)
        )

    contents = (
        (row["file_path"], row["modified"], *read_file(row)) for row in _rows(batches)
    )
    return _to_record_batches(contents, CONTENT)


def read_lines_in_range(stream: BinaryIO, start: int, stop: int) -> Iterator[pa.Array]:
    """Yield batches of the complete lines starting in byte range ``[start, stop)``, without LF."""
    stream.seek(max(start - 1, 0))
    if start:
        stream.readline(stop - start + 1)
    while (offset := stream.tell()) < stop:
        block = stream.read(min(stop - offset, _BATCH_BYTES))
        if not block:
            return
        if not block.endswith(b"\n"):
            block += stream.readline()
        block = block.removeprefix(b"" if offset else BOM_UTF8).removesuffix(b"\n")
        yield pc.split_pattern(pa.array([block]), b"\n").flatten()


def read_lines(
    folder: Folder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the lines of each file split. Any problem is reported on an extra, final blank line."""

    def read_split(split: dict) -> Iterator[tuple[pa.Array, str | None]]:
        try:
            with folder.open(split["file_path"]) as stream:
                for lines in read_lines_in_range(stream, split["start"], split["stop"]):
                    yield lines, None
            n_bytes, modified = folder.measure(split["file_path"])
        except _FILE_FAULTS:
            yield pa.array([b""]), UNOPENED
            return
        # Compare whole seconds: an object store may report a coarser mtime than in its listings.
        if (n_bytes, modified // 10**6) != (split["n_bytes"], split["second"]):
            yield pa.array([b""]), STILL_CHANGING

    for split in _rows(batches):
        for lines, problem in read_split(split):
            typed_values = zip(
                (split["file_path"], split["start"], problem), LINE.types
            )
            columns = [
                pa.repeat(pa.scalar(*typed_value), len(lines))
                for typed_value in typed_values
            ]
            yield pa.record_batch([*columns, lines], schema=LINE)
