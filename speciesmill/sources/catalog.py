"""Input table readers.

A table called NAME is the Parquet file or directory `NAME.parquet` under a table root. Jobs write their tables
with the same layout, so one job's output directory can serve as the next job's table root.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speciesmill.errors import JobError
from speciesmill.sources import files
from speciesmill.sources.schemas import TABLE_SCHEMAS

Tables = str | Sequence[str]
"""One or more table root directories. A table is read from the first root that contains it."""

SNAPSHOT = "snapshot"
RUN_STARTS = "run_starts"


def table_roots(tables: Tables) -> list[str]:
    return [
        str(root).rstrip("/")
        for root in (tables if isinstance(tables, (list, tuple)) else [tables])
    ]


def table_path(spark: SparkSession, tables: Tables, name: str) -> str:
    """Resolve a table's path, using the latest snapshot if the table has snapshots."""
    for root in table_roots(tables):
        path = f"{root}/{name}.parquet"
        if files.exists(spark, path):
            snapshots = files.list_partition_numbers(spark, path, SNAPSHOT)
            return f"{path}/{SNAPSHOT}={snapshots[-1]}" if snapshots else path
    raise JobError(f"There is no table {name} in {', '.join(table_roots(tables))}.")


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    path = table_path(spark, tables, name)
    df = read_parquet(spark, TABLE_SCHEMAS[name], path)
    return (
        _with_unfinished_runs(df, path.rpartition(f"/{name}.parquet")[0])
        if name == "training_runs"
        else df
    )


def _with_unfinished_runs(runs_df: DataFrame, folder: str) -> DataFrame:
    """Add runs that have started but not ended. They are stored separately because the tables are append-only."""
    spark = runs_df.sparkSession
    path = f"{folder}/{RUN_STARTS}.parquet"
    if not files.exists(spark, path):
        return runs_df
    latest = F.max_by(F.struct(*runs_df.columns), F.struct("start_ms", "end_ms"))
    started_df = (
        read_parquet(spark, runs_df.schema, path)
        .groupBy("run_id")
        .agg(latest.alias("run"))
        .select("run.*")
    )
    return runs_df.union(
        started_df.where(F.col("end_ms").isNull()).join(runs_df, "run_id", "left_anti")
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet with exactly the schema's columns, dropping any extras added by partition discovery."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(spark_schema).parquet(*paths)
    return df if df.columns == spark_schema.names else df.select(*spark_schema.names)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a run record. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def write_small(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any]],
    schema: StructType | str,
    folder: str,
) -> None:
    """Write rows, as accepted by `create_small_df`, to a Parquet table without the overhead of a Spark job."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), sink
    )
    files.write_bytes(
        spark, f"{folder}/part-00000.parquet", sink.getvalue().to_pybytes()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. A scan with more partitions than cores is returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
