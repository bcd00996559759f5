"""Streaming jobs over the prediction log: real-time metrics and the prediction cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.functions.clock import MINUTE
from speciesmill.operators import cache, monitoring
from speciesmill.operators.calls import uses_cache
from speciesmill.session import checkpoint
from speciesmill.sources.catalog import Tables
from speciesmill.sources.sinks import Output
from speciesmill.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    run_stream,
    read_table_stream,
)

_CALL_COLUMNS = ["image_hash", "prediction_id", "predicted_at"]
_CACHE_OUTCOME_SCHEMA = "image_hash string, prediction_id bigint, predicted_at timestamp, hit boolean, written_at timestamp"


def _read_call_stream(
    spark: SparkSession, tables: Tables, pace: StreamOptions, *columns: str
) -> DataFrame:
    prediction_log = read_table_stream(spark, tables, "prediction_log", pace).select(
        "prediction_id", "predicted_at", *columns
    )
    return deduplicate_stream(prediction_log, ["prediction_id"], "predicted_at", pace)


def _upsert_aggregates(
    aggregates: DataFrame, out: Output, name: str, key: str, pace: StreamOptions
) -> DataFrame:
    table = out.stream_table(name, aggregates.schema, [key])
    run_stream(aggregates, out, name, pace, table.upsert)
    return table.read()


def predictions_per_minute_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert call, prediction and error counts per minute into `minute_counts`. Late rows are counted by event time."""
    counts = monitoring.minute_counts(
        _read_call_stream(
            spark, tables, pace, "http_status", "species_id", "confidence"
        )
    )
    return _upsert_aggregates(
        counts, Output(spark, output), "minute_counts", "minute_start", pace
    )


def sliding_health_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    span_seconds: int = 5 * MINUTE,
    step_seconds: int = MINUTE,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert request rate, error rate and response time over a sliding window into `service_health`."""
    calls = _read_call_stream(spark, tables, pace, "http_status", "processing_time_ms")
    health = monitoring.sliding_health(calls, span_seconds, step_seconds)
    return _upsert_aggregates(
        health, Output(spark, output), "service_health", "span_start", pace
    )


def cache_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    cache_seconds: int = cache.CACHE_TTL_SECONDS,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Simulate the prediction cache on the call stream and return hits, misses and the last write time per image.

    Each call's outcome is upserted into `cache_outcomes`, where misses represent cache entries. A late-arriving call
    can change the outcome of later calls for the same image, so those are relabelled and their old rows superseded.
    """
    out = Output(spark, output)
    outcomes = out.stream_table("cache_outcomes", _CACHE_OUTCOME_SCHEMA, _CALL_COLUMNS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_calls = checkpoint(batch)
        affected_calls = cache.get_calls_to_relabel(
            outcomes.as_of(batch_id - 1), new_calls, "predicted_at", cache_seconds
        )
        calls = new_calls.union(affected_calls.select(*_CALL_COLUMNS))
        outcomes.upsert(
            cache.label_cache_hits(
                calls, "prediction_id", "predicted_at", cache_seconds
            ),
            batch_id,
        )

    prediction_log = read_table_stream(spark, tables, "prediction_log", pace)
    run_stream(
        prediction_log.filter(uses_cache()).select(*_CALL_COLUMNS),
        out,
        "cache",
        pace,
        process_batch,
    )
    is_hit = F.col("hit")
    by_image = outcomes.read().groupBy("image_hash")
    return by_image.agg(
        F.count_if(is_hit).alias("hits"),
        F.count_if(~is_hit).alias("misses"),
        F.max("written_at").alias("written_at"),
    )
