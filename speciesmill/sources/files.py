"""File system helpers for any Hadoop-compatible path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark reports it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_partition_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the values N of the `label=N` partitions under `folder`, in ascending order."""
    fs, pattern = _resolve(spark, f"{folder}/{label}=[0-9]*")
    statuses = fs.globStatus(pattern) or []
    return sorted(
        int(status.getPath().getName().partition("=")[2]) for status in statuses
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_executor_filesystem(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `qualify_path` result to a PyArrow file system and path for executors, which have no session."""
    if qualified_path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", qualified_path), safe="/:@")
    )


def rename(spark: SparkSession, source: str, destination: str) -> bool:
    """Rename a file or directory. Return False without changing anything if the destination exists."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    return not fs.exists(destination_path) and fs.rename(source_path, destination_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete only that directory on exit."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
