"""Source and sink for directory trees of image files."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import JobError
from speciesmill.session import checkpoint, map_batches
from speciesmill.sources import files
from speciesmill.sources.catalog import create_small_df

ENTRIES_PER_WALK = 20_000
_LISTING_SCHEMA = "path string, size_bytes bigint, modified bigint"
_TASK_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 32 * 1024
_MAX_BUFFER_BYTES = 16 * 1024 * 1024

# File systems limit each path segment to 255 bytes.
_MAX_NAME_LENGTH = 240

# Hadoop treats "*" as a glob wildcard and "._COPYING_" as the suffix of an in-progress copy.
_HADOOP_ESCAPES = {"*": "%2A", "._COPYING_": "._COPYING%5F"}


def escape_path(path: Column) -> Column:
    """Escape an arbitrary object key into a path that any file system can store and Spark can list.

    Segments are URL-encoded, which frees "~" and "!" for use as markers. Empty or hidden names get a "~" prefix.
    Directory names with a dot and file names without one get a "~" suffix, so files and directories never collide.
    Long names are split into nested segments with "!/~". Ordinary paths are unchanged.
    """
    path = F.replace(F.url_encode(path), F.lit("%2F"), F.lit("/"))
    for token, replacement in _HADOOP_ESCAPES.items():
        path = F.replace(path, F.lit(token), F.lit(replacement))
    path = F.regexp_replace(path, r"(?<![^/])(?=[._/]|\z)", "~")
    dotted_dir_pattern = r"[^/.]*\.[^/]*(?=/)"
    undotted_file_pattern = r"[^/.]+\z"
    path = F.regexp_replace(
        path, rf"(?<![^/])(?:{dotted_dir_pattern}|{undotted_file_pattern})", "$0~"
    )
    return F.regexp_replace(path, rf"[^/]{{{_MAX_NAME_LENGTH}}}(?=[^/])", "$0!/~")


def unescape_path(path: Column) -> Column:
    return F.url_decode(F.regexp_replace(path, "!/|~", ""))


def scan_folder(spark: SparkSession, folder: str, escaped: bool = False) -> DataFrame:
    """Recursively read files as rows of `relative_path`, `size_bytes`, `modified_at` and `content`.

    Listing and reading run on the executors, and files are opened only if `content` is used. Empty and hidden files
    are included. Set `escaped` for a tree written by `write_folder` to unescape its paths and skip hidden files,
    which in that case are temporary files left by failed tasks.
    """
    if not files.exists(spark, folder):
        raise JobError(f"There is no folder {folder}.")
    root = files.qualify_path(spark, folder).rstrip("/")
    files_df = _list_files(spark, root)
    if escaped:
        files_df = files_df.filter(~F.col("path").rlike(r"(?<![^/])\."))
    scan_cost_bytes = (
        files_df.agg(F.sum(F.col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(scan_cost_bytes / _TASK_BYTES)
    )

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_contents(batches, *files.get_executor_filesystem(root))

    return files_df.repartition(num_partitions, "path").select(
        (unescape_path(F.col("path")) if escaped else F.col("path")).alias(
            "relative_path"
        ),
        "size_bytes",
        F.timestamp_micros("modified").alias("modified_at"),
        F.arrow_udf(read, "binary")("path").alias("content"),
    )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files in parallel. Each walk stops at an entry limit, and unvisited directories are redistributed."""
    pending_dirs_df = create_small_df(spark, [{"path": ""}], "path string")
    file_dfs = []
    walk = partial(_walk, root=root, most_entries=ENTRIES_PER_WALK)
    while not pending_dirs_df.isEmpty():
        listing_df = checkpoint(
            map_batches(
                pending_dirs_df.repartition(spark.sparkContext.defaultParallelism),
                walk,
                _LISTING_SCHEMA,
            )
        )
        file_dfs.append(listing_df.dropna(subset="size_bytes"))
        pending_dirs_df = listing_df.filter(F.col("size_bytes").isNull()).select("path")
    return reduce(DataFrame.union, file_dfs)


def _walk(
    batches: Iterator[pa.RecordBatch], root: str, most_entries: int
) -> Iterator[pa.RecordBatch]:
    """Yield the discovered files, plus unvisited directories as rows with a null size."""
    fs, base_path = files.get_executor_filesystem(root)
    schema = pa.schema(
        {"path": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
    )
    for start_dir in (path for batch in batches for path in batch["path"].to_pylist()):
        pending_dirs, entry_count = [start_dir], 0
        while pending_dirs and entry_count < most_entries:
            entries = fs.get_file_info(
                pyarrow.fs.FileSelector(f"{base_path}/{pending_dirs.pop()}".rstrip("/"))
            )
            relative_entries = [
                (entry.path[len(base_path) + 1 :], entry) for entry in entries
            ]
            pending_dirs += (
                path
                for path, entry in relative_entries
                if entry.type == pyarrow.fs.FileType.Directory
            )
            entry_count += len(entries)
            rows = [
                {
                    "path": path,
                    "size_bytes": entry.size,
                    "modified": entry.mtime_ns and entry.mtime_ns // 1000,
                }
                for path, entry in relative_entries
                if entry.is_file
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)
        yield pa.RecordBatch.from_pylist(
            [{"path": path} for path in pending_dirs], schema
        )


def _read_contents(
    batches: Iterator[pa.Array], fs: pyarrow.fs.FileSystem, base_path: str
) -> Iterator[pa.Array]:
    for paths in batches:
        buffer, buffered_bytes = [], 0
        for file_count, path in enumerate(paths.to_pylist(), start=1):
            with fs.open_input_file(f"{base_path}/{path}") as stream:
                buffer.append(stream.read())
            buffered_bytes += len(buffer[-1])
            if buffered_bytes >= _MAX_BUFFER_BYTES or file_count == len(paths):
                yield pa.array(buffer, pa.binary())
                buffer, buffered_bytes = [], 0


def write_folder(df: DataFrame, folder: str) -> int:
    """Write each row's `content` to its escaped `relative_path` from the executors and return the file count."""
    root = files.qualify_path(df.sparkSession, folder)
    files.make_folder(df.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = files.get_executor_filesystem(root)
        for batch in batches:
            paths = [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                fs.create_dir(parent)
            for path, content in zip(paths, batch["content"].to_pylist()):
                _write_atomically(fs, path, content)
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = df.select(escape_path(F.col("relative_path")).alias("path"), "content")
    return (
        map_batches(files_df, write, "files bigint").agg(F.sum("files")).first()[0] or 0
    )


def _write_atomically(fs: pyarrow.fs.FileSystem, path: str, content: bytes) -> None:
    """Write atomically so failed or retried tasks leave no partial file. Object store writes are already atomic."""
    is_object_store = fs.type_name in ("s3", "gcs")
    write_path = (
        path if is_object_store else f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    )
    with fs.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if not is_object_store:
        fs.move(write_path, path)
