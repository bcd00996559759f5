"""Spark session setup, shared scratch storage, and helpers for running this package's code on executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from speciesmill.errors import JobError
from speciesmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark tracks only average block sizes above 2,000 partitions and cannot detect key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()


def build_session(
    name: str = "speciesmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Results are the same in any other session, regardless of time zone."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in local_mode_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return config defaults for local mode, where Spark's 200 shuffle partitions are mostly overhead."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return (
        {"spark.sql.shuffle.partitions": parallelism} if _is_local_mode(spark) else {}
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes, defaulting to one under the Spark warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _warehouse_scratch(spark))
    return configured_dir or sc.getCheckpointDir()


def _warehouse_scratch(spark: SparkSession) -> str:
    warehouse_dir = files.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.startswith("file:") and not _is_local_mode(spark):
        raise JobError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"{warehouse_dir}/_scratch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions within the context. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_batches(
    frame: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` after shipping this package to the executors so `function` can import it."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_root = Path(__file__).parent
    sc = spark.sparkContext
    with _setup_lock:
        loaded_from_archive = not package_root.is_dir()
        if loaded_from_archive or sc.applicationId in _applications_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(package_root.rglob("*.py")):
                archive.write(source, source.relative_to(package_root.parent))
        path = f"{new_scratch_path(spark, 'code')}/{package_root.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _applications_with_package.add(sc.applicationId)
