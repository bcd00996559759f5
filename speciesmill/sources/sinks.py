"""Atomic sinks that let a job be safely stopped and rerun at any point.

Data is written to a hidden staging directory and then renamed into place, so readers never see a partial write.
Existing data is never overwritten or deleted. The output is standard partitioned Parquet or JSON.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speciesmill.errors import JobError
from speciesmill.session import new_scratch_path
from speciesmill.sources import files
from speciesmill.sources.catalog import (
    SNAPSHOT,
    Tables,
    read_parquet,
    read_table,
    create_small_df,
    table_path,
    write_small,
)
from speciesmill.sources.schemas import TABLE_SCHEMAS


def publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> bool:
    """Call `write` on a staging path and rename it to `folder/name`. Return False if the destination already exists."""
    destination = f"{folder}/{name}"
    if files.exists(spark, destination):
        return False
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    write(staging)
    published = files.rename(spark, staging, destination)
    if not published and not files.exists(spark, destination):
        raise JobError(f"Could not rename {staging} to {destination}.")
    return published


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by `entry`. Appends are idempotent: repeating an entry is a no-op."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def has(self, entry: str | int) -> bool:
        return files.exists(self.spark, f"{self.path}/entry={entry}")

    def append(self, df: DataFrame, entry: str | int) -> bool:
        return publish(self.spark, self.path, f"entry={entry}", df.write.parquet)

    def append_records(self, records: Sequence[Mapping], entry: str | int) -> bool:
        """Append a small number of records created on the driver."""
        return publish(
            self.spark,
            self.path,
            f"entry={entry}",
            partial(write_small, self.spark, records, self.schema),
        )

    def next_entry(self) -> int:
        """Return the next entry number. Only applies to tables with numeric entries."""
        return (
            max(
                files.list_partition_numbers(self.spark, self.path, "entry"), default=-1
            )
            + 1
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not yet in the table as the next numbered entry."""
        entry = self.next_entry()
        new_df = (
            df.join(self.read(), list(keys), "left_anti").select(*df.columns)
            if entry
            else df
        )
        if not self.append(new_df, entry):
            raise JobError(f"Another job appended to {self.path} at the same time.")

    def read(self, entry: str | int | None = None) -> DataFrame:
        """Read the whole table, or a single partition if `entry` is given."""
        path = self.path if entry is None else f"{self.path}/entry={entry}"
        if not files.exists(self.spark, path):
            return create_small_df(self.spark, [], self.schema)
        return read_parquet(self.spark, self.schema, path)


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table that a stream writes and reads. If `keys` is set, reads return the latest row per key.

    Each micro-batch writes only its own rows, except that every 16th also compacts the previous 15, every 256th the
    previous 255, and so on. This tiered compaction keeps read and write amplification low in long-running streams.
    """

    MERGE_EVERY = 16

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()
    deleted: Column | None = None
    """Predicate that identifies tombstones: rows that mark their key as deleted."""

    folders_by: Sequence[str] = ()
    """Partition columns. Filters on these columns benefit from partition pruning."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have at most one row per key. Call for every micro-batch; replays are no-ops."""
        if self._reach(batch_id) > 1:
            previous_df = self._batches(
                after=batch_id - self._reach(batch_id), last=batch_id - 1
            )
            df = self._merged(
                previous_df.unionByName(df.withColumn("batch", F.lit(batch_id)))
            )
        if self.folders_by:
            df = df.hint("rebalance", *self.folders_by)
        publish(
            self.spark,
            self.path,
            f"batch={batch_id}",
            df.write.partitionBy(*self.folders_by).parquet,
        )

    def last_batch(self) -> int:
        return max(
            files.list_partition_numbers(self.spark, self.path, "batch"), default=-1
        )

    def read(self) -> DataFrame:
        return self.as_of(self.last_batch())

    def as_of(self, batch_id: int) -> DataFrame:
        """Return the table as of a committed micro-batch, or an empty DataFrame if `batch_id` is negative."""
        if batch_id < 0:
            return create_small_df(self.spark, [], self.schema)
        df = self._batches(after=-1, last=batch_id)
        is_fully_compacted = self._reach(batch_id) > batch_id
        current_df = df.drop("batch") if is_fully_compacted else self._merged(df)
        return current_df if self.deleted is None else current_df.filter(~self.deleted)

    def _reach(self, batch_id: int) -> int:
        """Return the number of micro-batches, up to and including this one, stored in this batch's partition."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.MERGE_EVERY) == 0:
            num_batches *= self.MERGE_EVERY
        return num_batches

    def _batches(self, after: int, last: int) -> DataFrame:
        paths = []
        while last > after:
            paths.append(f"{self.path}/batch={last}")
            last -= self._reach(last)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df.drop("batch")
        row_struct = F.struct(*df.drop("batch").columns)
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(row_struct, "batch").alias("row"))
            .select("row.*")
        )


class Output:
    """A job's output directory. Defaults to a new directory in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else new_scratch_path(spark, "output")
        )

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new snapshot of a table and return a DataFrame that reads from it."""
        path = self.snapshot(
            f"{name}.parquet", df.write.partitionBy(*partition_by).parquet
        )
        return read_parquet(self.spark, df.schema, path)

    def latest(self, name: str, schema: StructType | str) -> DataFrame | None:
        """Return the table's latest snapshot written by `save`, or None if there is none."""
        if not files.list_partition_numbers(
            self.spark, f"{self.location}/{name}.parquet", SNAPSHOT
        ):
            return None
        return read_parquet(
            self.spark, schema, table_path(self.spark, self.location, name)
        )

    def save_json(self, name: str, documents: DataFrame) -> str:
        """Write a column of JSON strings as a new JSON Lines snapshot and return its path."""
        return self.snapshot(f"{name}.json", documents.write.text)

    def journal(self, name: str, schema: StructType | str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.location}/{name}.parquet", schema)

    def namesake(self, tables: Tables, name: str) -> AppendOnlyTable:
        """Return an append-only table with an input table's name and schema. It cannot be created inside the input."""
        table = self.journal(name, TABLE_SCHEMAS[name])
        for snapshot_id in files.list_partition_numbers(
            self.spark, table.path, SNAPSHOT
        )[-1:]:
            table = replace(table, path=f"{table.path}/{SNAPSHOT}={snapshot_id}")
        source = files.qualify_path(self.spark, table_path(self.spark, tables, name))
        if source.startswith(
            files.qualify_path(self.spark, table.path)
        ) and not table.has(0):
            raise JobError(
                f"{source} cannot be appended to; choose an output folder other than the tables folder."
            )
        return table

    def continued(
        self, tables: Tables, name: str, condition: Column | str = "true"
    ) -> AppendOnlyTable:
        """Return an append-only copy of an input table. On first use, rows matching `condition` seed entry 0."""
        table = self.namesake(tables, name)
        if not table.has(0):
            table.append(read_table(self.spark, tables, name).filter(condition), 0)
        return table

    def restart(self, name: str, df: DataFrame) -> None:
        """Reset a `continued` table to `df` by writing a new snapshot. This is the only way to delete rows."""
        self.snapshot(
            f"{name}.parquet", lambda folder: df.write.parquet(f"{folder}/entry=0")
        )

    def stream_table(
        self, name: str, schema: StructType | str, *args, **kwargs
    ) -> StreamTable:
        return StreamTable(
            self.spark, f"{self.location}/{name}.parquet", schema, *args, **kwargs
        )

    def snapshot(self, name: str, write: Callable[[str], None]) -> str:
        """Publish the next snapshot of a directory using `write` and return the snapshot's path."""
        folder = f"{self.location}/{name}"
        snapshot = f"{SNAPSHOT}={max(files.list_partition_numbers(self.spark, folder, SNAPSHOT), default=0) + 1}"
        if not publish(self.spark, folder, snapshot, write):
            raise JobError(f"Another job wrote {folder} at the same time.")
        return f"{folder}/{snapshot}"
