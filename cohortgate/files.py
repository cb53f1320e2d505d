"""Helpers for listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def encode_folder_name(name: str) -> str:
    """Percent-encode a table name as a single path segment that Spark won't treat as hidden."""
    if not name:
        raise ValueError("a table needs a name")
    encoded = quote(name, safe="")
    if encoded[0] in "._":
        return f"%{ord(encoded[0]):02X}{encoded[1:]}"
    return encoded


def make_unique_name(label: str) -> str:
    """Return a folder name with a random suffix to avoid collisions between runs."""
    return f"{encode_folder_name(label)}-{uuid.uuid4().hex[:16]}"


def make_staging_path(path: str) -> str:
    """Return a unique hidden path next to ``path``, to write to and then rename."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_{make_unique_name('draft')}"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{make_unique_name('intermediate')}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths that this run created and named itself."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"could not remove {path}")


def parse_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Split a path into its scheme, authority and absolute path without a trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/")


def list_names(spark: SparkSession, folder: str, hidden: str = "[._]") -> list[str]:
    """Return the sorted names in a folder, or an empty list if it does not exist.

    Names that start with a match for the ``hidden`` regex are excluded.
    """
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not re.match(hidden, name))


def count_numbered_files(spark: SparkSession, folder: str) -> int:
    """Count files named 1, 2, 3 and so on by exponential search, without listing the folder."""
    upper = 1
    while exists(spark, f"{folder}/{upper}"):
        upper *= 2
    return bisect_left(
        range(1, upper),
        True,
        lo=upper // 2,
        key=lambda n: not exists(spark, f"{folder}/{n}"),
    )


def iterate_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a folder's data file paths, for callers that need only the first few."""
    fs, hadoop_path = _resolve(spark, folder)
    listing = fs.listStatusIterator(hadoop_path)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if name[0] not in "._":
            yield f"{folder}/{name}"


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each data file in one write's output folder, sorted by name."""
    fs, hadoop_path = _resolve(spark, folder)
    sizes = (
        (status.getPath().getName(), status.getLen())
        for status in fs.listStatus(hadoop_path)
    )
    return {name: size for name, size in sorted(sizes) if name[0] not in "._"}


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Check whether the file system supports native concat, as HDFS does by relinking blocks."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Merge non-empty files into a new file in the same folder, using native concat."""
    fs, hadoop_path = _resolve(spark, target)
    fs.create(hadoop_path, False).close()
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    paths = spark.sparkContext._gateway.new_array(path_class, len(sources))
    for index, source in enumerate(sources):
        paths[index] = path_class(source)
    if sources:
        fs.concat(hadoop_path, paths)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a query or a list of names."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a UTF-8 file of any size, or ``None`` if the file is empty."""
    fs, hadoop_path = _resolve(spark, path)
    stream_reader = getattr(spark._jvm, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(
        getattr(spark._jvm, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        line = reader.readLine()
    return line and line.removeprefix("\ufeff")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_text(
    spark: SparkSession, path: str, text: str, checksum: bool = True
) -> None:
    """Write a small file atomically. An existing file is never overwritten.

    With ``checksum``, a local file gets a hidden checksum sidecar, so any later edit is reported
    as corruption.
    """
    staging_path = make_staging_path(path)
    fs, hadoop_path = _resolve(spark, staging_path)
    if not checksum and fs.getScheme() == "file":
        fs = fs.getRawFileSystem()
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, staging_path, path)


def fill_empty_files(spark: SparkSession, pattern: str, text: str) -> None:
    """Write ``text`` to every empty file that matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    for status in fs.globStatus(hadoop_path):
        if not status.getLen():
            with closing(fs.create(status.getPath(), True)) as stream:
                stream.write(text.encode())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(spark, path, json.dumps(value, indent=1))
