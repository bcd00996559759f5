"""Streaming jobs that track the status and turnaround time of batch requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.functions.clock import MICROS_PER_SECOND
from speciesmill.operators import requests
from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.requests import MESSAGE_KEYS, STATUS_LIFETIME_SECONDS
from speciesmill.session import checkpoint
from speciesmill.sources.catalog import Tables
from speciesmill.sources.sinks import Output
from speciesmill.streaming.runner import StreamOptions, run_stream, read_table_stream

TURNAROUND_SCHEMA = (
    "msg_partition int, msg_offset bigint, request_id string, estimated_seconds int, completed_at timestamp, "
    "turnaround_seconds double, on_time boolean"
)


def _read_request_and_event_streams(
    spark: SparkSession, tables: Tables, pace: StreamOptions
) -> tuple[DataFrame, DataFrame]:
    messages = read_table_stream(spark, tables, "request_messages", pace)
    return requests.filter_valid(requests.parse_messages(messages)), read_table_stream(
        spark, tables, "status_events", pace
    )


def request_status_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    lifetime_seconds: int = STATUS_LIFETIME_SECONDS,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert each request's latest status into `request_status` and return the current client-facing statuses.

    A late-arriving older event never overwrites a newer one. A status expires after `lifetime_seconds` without updates.
    """
    out = Output(spark, output)
    submissions, events = _read_request_and_event_streams(spark, tables, pace)
    latest_statuses = requests.latest_statuses(events, submissions)
    table = out.stream_table("request_status", latest_statuses.schema, ["request_id"])
    run_stream(latest_statuses, out, "request_status", pace, table.upsert)
    return requests.reported_statuses(table.read(), lifetime_seconds)


def request_turnaround_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    within_seconds: int = STATUS_LIFETIME_SECONDS,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert each request's turnaround time, and whether it met the estimate, into `request_turnaround`.

    Submissions and completions may arrive out of order and arbitrarily late, so both are stored in
    `request_milestones`. Each micro-batch recomputes only the submissions that its rows can affect.
    """
    out = Output(spark, output)
    timeline = requests.build_request_timeline(
        *_read_request_and_event_streams(spark, tables, pace)
    )
    history = out.stream_table("request_milestones", timeline.schema)
    table = out.stream_table("request_turnaround", TURNAROUND_SCHEMA, MESSAGE_KEYS)
    window_micros = within_seconds * MICROS_PER_SECOND

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = checkpoint(batch)
        history.upsert(new_events, batch_id)
        min_ts, max_ts = (
            new_events.agg(F.min(F.unix_micros("at")), F.max(F.unix_micros("at")))
            .fillna(0)
            .first()
        )
        window_start, batch_end, window_end = (
            F.timestamp_micros(F.lit(ts))
            for ts in (min_ts - window_micros, max_ts, max_ts + window_micros)
        )
        window_events = history.as_of(batch_id).filter(
            F.col("at").between(window_start, window_end)
        )
        candidates = window_events.filter(
            requests.is_completion() | (F.col("at") <= batch_end)
        )
        affected_events = skew_aware_join(
            candidates,
            new_events.select("request_id").distinct(),
            ["request_id"],
            "left_semi",
        )
        table.upsert(
            requests.turnaround_times(affected_events, within_seconds), batch_id
        )

    run_stream(timeline, out, "request_turnaround", pace, process_batch)
    return table.read()
