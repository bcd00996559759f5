"""Batch jobs for the request queue. The worker that processes requests is in `speciesmill.streaming.worker`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.operators import requests
from speciesmill.operators.joins import broadcast_if_small
from speciesmill.session import checkpoint, run_concurrently
from speciesmill.sources import queues
from speciesmill.sources.catalog import (
    Tables,
    read_parquet,
    read_table,
    create_small_df,
    repartition_if_small,
    table_path,
)
from speciesmill.sources.schemas import TABLE_SCHEMAS
from speciesmill.sources.sinks import Output


def _read_valid_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    return requests.valid_requests(read_table(spark, tables, "request_messages"))


def batch_submission(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    request_queue: str | None = None,
) -> DataFrame:
    """Validate submitted request payloads, publish the valid ones and acknowledge them with a time estimate.

    Accepted requests are appended to the output's `request_messages` queue, which the worker can consume, and are
    recorded as queued in `request_steps`. Requests that were already published are skipped. If `request_queue` is set
    (another tables folder, or kafka://HOST:PORT/TOPIC with at-least-once delivery), they are also sent there.
    Invalid requests are written to `rejected_requests` with the rejection reason.
    """
    out = Output(spark, output)
    parsed = checkpoint(
        requests.parse_messages(
            read_table(spark, tables, "request_messages").distinct()
        )
    )
    accepted = requests.acknowledgements(requests.filter_valid(parsed))
    message_journal = out.namesake(tables, "request_messages")
    status_journal = out.journal("request_steps", TABLE_SCHEMAS["status_events"])
    messages = accepted.select(
        "msg_offset",
        "msg_partition",
        "appended_at",
        F.col("published").alias("payload"),
    )
    run_concurrently(
        spark,
        lambda: message_journal.append_new(messages, requests.MESSAGE_KEYS),
        lambda: out.save("rejected_requests", requests.filter_rejected(parsed)),
    )
    # Requests are marked as queued only after sending, so this also sends entries left by an interrupted run.
    for entry in (
        entry
        for entry in range(message_journal.next_entry())
        if not status_journal.has(f"queued-{entry}")
    ):
        if request_queue:
            queues.send(message_journal.read(entry), request_queue, "request_messages")
        status_journal.append(
            requests.status_events(
                requests.parse_messages(message_journal.read(entry)), "queued"
            ),
            f"queued-{entry}",
        )
    return accepted.drop("appended_at")


def request_lookup(
    spark: SparkSession, tables: Tables, *, request_ids: list[str]
) -> DataFrame:
    """Return each request's latest result from a worker's `result_messages`, or "processing" if it has none."""
    request_ids_df = create_small_df(
        spark,
        [{"request_id": request_id} for request_id in set(request_ids)],
        "request_id string",
    )
    messages = read_parquet(
        spark,
        TABLE_SCHEMAS["request_messages"],
        table_path(spark, tables, "result_messages"),
    )
    return requests.lookup_statuses(
        request_ids_df,
        requests.parse_results(messages).filter(F.col("request_id").isin(request_ids)),
    )


def fetch_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each requested URL's fetch outcome, including any failure reason. Only requested images are decoded."""
    urls = checkpoint(requests.explode_urls(_read_valid_requests(spark, tables)))
    distinct_urls = broadcast_if_small(urls.select("image_url").distinct())
    web_images = repartition_if_small(read_table(spark, tables, "web_images")).join(
        distinct_urls, "image_url", "left_semi"
    )
    return requests.join_url_outcomes(
        urls, requests.validate_responses(web_images)
    ).select(
        *requests.MESSAGE_KEYS,
        "url_index",
        "request_id",
        "image_url",
        "outcome",
        "http_status",
        "content_bytes",
    )


def request_chunks(
    spark: SparkSession, tables: Tables, *, chunk_size: int = requests.CHUNK_SIZE
) -> DataFrame:
    """Split each request's URLs into chunks and return the cumulative fetch time after each chunk."""
    return requests.chunk_fetch_times(
        _read_valid_requests(spark, tables),
        read_table(spark, tables, "web_images"),
        chunk_size,
    )


def request_backlog(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count open requests per minute, as a signal for scaling out workers."""
    return requests.backlog(read_table(spark, tables, "status_events"))


def worker_throughput(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return started and finished request counts, wait time and processing time per worker and day."""
    return requests.worker_throughput(read_table(spark, tables, "status_events"))
