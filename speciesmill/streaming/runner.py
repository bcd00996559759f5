"""Helpers for reading tables as streams and running micro-batch queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from speciesmill.session import checkpoint, local_mode_settings, ship_package
from speciesmill.sources import files
from speciesmill.sources.catalog import Tables, table_path
from speciesmill.sources.schemas import TABLE_SCHEMAS
from speciesmill.sources.sinks import Output

# State that tracks every ID needs a disk-backed store and changelog checkpointing instead of full snapshots.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()

BatchHandler = Callable[[DataFrame, int], object]
"""Callback that receives a micro-batch and its batch ID. The last batch may be replayed after a restart."""


@dataclass(frozen=True)
class StreamOptions:
    """Rate limit, trigger and watermark settings for a stream."""

    bytes_per_batch: int = 8 * 1024**3
    """Maximum total size of the input files in a micro-batch. A larger file is processed in its own micro-batch."""

    messages_per_batch: int = 100_000
    """Maximum number of Kafka messages per micro-batch."""

    follow: str | None = None
    """Run indefinitely at this trigger interval, such as "30 seconds". By default, process available data and stop."""

    max_delay: str | None = None
    """Event-time watermark delay, such as "7 days". Older IDs are evicted from state and older rows are dropped.

    By default, late rows are never dropped and deduplication state grows with the input.
    """


def read_table_stream(
    spark: SparkSession, tables: Tables, name: str, pace: StreamOptions
) -> DataFrame:
    """Read a table's files as a stream, oldest first."""
    path = table_path(spark, tables, name)
    # With the default maxFileAge, Spark ignores files more than a week older than the newest file.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": pace.bytes_per_batch,
    }
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
    # Spark can stream a single file only through a glob pattern, so wrap the last character in brackets.
    return reader.parquet(f"{files.escape_glob(path[:-1])}[{path[-1]}]")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], event_time_col: str, pace: StreamOptions
) -> DataFrame:
    """Deduplicate a stream by `keys`. If `pace.max_delay` is set, apply a watermark and also match on event time."""
    if pace.max_delay is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(event_time_col, pace.max_delay).dropDuplicates(
        [*keys, event_time_col]
    )


def run_stream(
    stream: DataFrame,
    output: Output,
    name: str,
    pace: StreamOptions,
    on_batch: BatchHandler,
) -> None:
    """Run a stream until all available input is processed, or indefinitely if `pace.follow` is set."""
    run_streams(output, pace, **{name: (stream, on_batch)})


def run_streams(
    output: Output, pace: StreamOptions, **streams: tuple[DataFrame, BatchHandler]
) -> None:
    """Run named streams concurrently. If one fails, all are stopped."""
    trigger = {"processingTime": pace.follow} if pace.follow else {"availableNow": True}
    with ExitStack() as stack:
        active_queries = [
            stack.enter_context(running(stream, output, name, on_batch, **trigger))
            for name, (stream, on_batch) in streams.items()
        ]
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


@contextmanager
def running(
    stream: DataFrame, output: Output, name: str, on_batch: BatchHandler, **trigger
) -> Iterator[StreamingQuery]:
    """Start an update-mode query that passes each micro-batch to `on_batch`, and stop it on exit."""
    spark, checkpoint_path = (
        stream.sparkSession,
        f"{output.location}/checkpoints/{name}",
    )
    may_be_replay = files.exists(spark, checkpoint_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            # Force evaluation: a sink skips a batch it already has, but Spark commits state only for evaluated batches.
            batch, may_be_replay = checkpoint(batch), False
        on_batch(batch, batch_id)

    ship_package(spark)
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(spark):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts and copies the session config."""
    defaults = _STATE_STORE_SETTINGS | local_mode_settings(spark)
    with _start_lock:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, defaults[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
