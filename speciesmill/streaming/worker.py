"""Batch worker that consumes requests from the queue, fetches and scores their images, and publishes the results."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.operators import requests
from speciesmill.operators.joins import map_broadcast_chunks
from speciesmill.operators.requests import MESSAGE_KEYS
from speciesmill.operators.scoring import PREDICTION_COLUMNS
from speciesmill.plans.requests import batch_submission
from speciesmill.session import checkpoint, run_concurrently
from speciesmill.sources import queues
from speciesmill.sources.catalog import Tables, read_table, repartition_if_small
from speciesmill.sources.external import JdbcTable, KafkaTopic, download
from speciesmill.sources.models import CLASSIFIER, load_served_model
from speciesmill.sources.schemas import TABLE_SCHEMAS
from speciesmill.sources.sinks import Output
from speciesmill.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    run_stream,
    read_table_stream,
)

_URL_POSITION_FIELDS = "msg_partition int, msg_offset bigint, url_index int, request_id string, image_url string"
_PREDICTION_FIELDS = (
    "species_id int, species_name string, confidence double, model_version bigint"
)
_TIMING_FIELDS = "fetch_ms int, work_ms double"
PREDICTION_SCHEMA = f"{_URL_POSITION_FIELDS}, {_PREDICTION_FIELDS}, {_TIMING_FIELDS}, processing_time_ms double, created_at timestamp"
FAILED_URL_SCHEMA = (
    f"{_URL_POSITION_FIELDS}, outcome string, http_status int, {_TIMING_FIELDS}"
)
URL_OUTCOME_SCHEMA = f"image_url string, outcome string, http_status int, {_PREDICTION_FIELDS}, {_TIMING_FIELDS}, basis string"
DEAD_LETTER_SCHEMA = "msg_partition int, msg_offset bigint, appended_at timestamp, reason string, payload string"


@dataclass(frozen=True)
class Connections:
    """Connection settings for external systems. By default, the worker uses only tables."""

    request_queue: str | None = None
    """Read requests from kafka://HOST:PORT/TOPIC, or from the `request_messages` table in this directory."""

    result_queue: str | None = None
    """Also publish results to this directory or Kafka topic. Kafka delivery is at-least-once."""

    database_url: str | None = None
    """Also insert predictions into the `batch_predictions` table at this JDBC URL, skipping existing rows."""

    live_fetch: bool = False
    """Download images instead of looking them up in the `web_images` table."""


def _read_message_stream(
    spark: SparkSession, tables: Tables, pace: StreamOptions, queue: str | None
) -> DataFrame:
    if queue and queues.is_kafka_address(queue):
        return KafkaTopic.at(queue).stream(spark, pace.messages_per_batch)
    return read_table_stream(spark, queue or tables, "request_messages", pace)


class Worker:
    """Processes request messages one micro-batch at a time, using the model that was being served at startup."""

    def __init__(
        self, tables: Tables, output: Output, model_name: str, connections: Connections
    ):
        self.tables = tables
        self.output = output
        self.connections = connections
        self.model = load_served_model(output.spark, tables, model_name)
        self.predictions = output.journal("batch_predictions", PREDICTION_SCHEMA)
        self.failed_urls = output.journal("failed_urls", FAILED_URL_SCHEMA)
        self.invalid_messages = output.journal("invalid_messages", DEAD_LETTER_SCHEMA)
        self.result_messages = output.journal(
            "result_messages", TABLE_SCHEMAS["request_messages"]
        )
        self.steps = output.journal("request_steps", TABLE_SCHEMAS["status_events"])
        self.verdicts = output.stream_table("url_verdicts", URL_OUTCOME_SCHEMA)

    def run(self, pace: StreamOptions, inbox: Tables | None = None) -> Worker:
        raw_messages = _read_message_stream(
            self.output.spark,
            inbox or self.tables,
            pace,
            self.connections.request_queue,
        )
        messages = deduplicate_stream(raw_messages, MESSAGE_KEYS, "appended_at", pace)
        run_stream(
            requests.parse_messages(messages), self.output, "worker", pace, self.answer
        )
        return self

    def answer(self, batch: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(batch)
        valid_requests = requests.filter_valid(parsed)

        def log_status(status: str) -> None:
            events = requests.status_events(
                valid_requests, status, batch.sparkSession.sparkContext.applicationId
            )
            self.steps.append(events, f"{status}-{batch_id}")

        run_concurrently(
            batch.sparkSession,
            lambda: log_status("processing"),
            lambda: self.invalid_messages.append(
                requests.filter_rejected(parsed), batch_id
            ),
            lambda: self._score(requests.explode_urls(valid_requests), batch_id),
        )

        # Build results from the persisted rows so the two stay consistent even if remote content changes on a restart.
        predictions = self.predictions.read(batch_id)
        url_outcomes = predictions.unionByName(
            self.failed_urls.read(batch_id), allowMissingColumns=True
        )
        envelope = [
            F.current_timestamp().alias("appended_at"),
            F.to_json(F.struct("*")).alias("payload"),
        ]
        results = requests.aggregate_results(valid_requests, url_outcomes).select(
            "msg_offset", "msg_partition", *envelope
        )
        self.result_messages.append(results, batch_id)

        if self.connections.database_url:
            table = JdbcTable(self.connections.database_url, "batch_predictions")
            table.insert_missing(predictions, [*MESSAGE_KEYS, "url_index"])
        if self.connections.result_queue:
            queues.send(
                self.result_messages.read(batch_id),
                self.connections.result_queue,
                "result_messages",
            )
        log_status("completed")

    def _score(self, urls: DataFrame, batch_id: int) -> None:
        url_outcomes = requests.join_url_outcomes(
            urls, self._verdicts(urls.select("image_url").distinct(), batch_id)
        )
        url_outcomes = checkpoint(url_outcomes.fillna({"work_ms": 0.0}))
        id_cols = [*MESSAGE_KEYS, "url_index", "request_id", "image_url"]
        timing_cols = ["fetch_ms", "work_ms"]
        audit_cols = {
            "processing_time_ms": F.col("fetch_ms") + F.col("work_ms"),
            "created_at": F.current_timestamp(),
        }
        is_success = F.col("outcome") == "ok"
        predictions = (
            url_outcomes.filter(is_success)
            .select(*id_cols, *PREDICTION_COLUMNS, *timing_cols)
            .withColumns(audit_cols)
        )
        failures = url_outcomes.filter(~is_success).select(
            *id_cols, "outcome", "http_status", *timing_cols
        )
        run_concurrently(
            urls.sparkSession,
            lambda: self.predictions.append(predictions, batch_id),
            lambda: self.failed_urls.append(failures, batch_id),
        )

    def _verdicts(self, urls: DataFrame, batch_id: int) -> DataFrame:
        """Return outcomes covering `urls`. Unless fetched live, they are cached until the model or `web_images` changes."""
        if self.connections.live_fetch:
            return requests.validate_responses(
                download(urls, requests.FETCH_TIMEOUT_MS), self.model
            )
        web_images = read_table(urls.sparkSession, self.tables, "web_images")
        fingerprint = hashlib.sha256(
            repr(
                (self.model.version, self.model.digest, sorted(web_images.inputFiles()))
            ).encode()
        )
        is_current = F.col("basis") == fingerprint.hexdigest()

        def validate_chunk(chunk: DataFrame) -> DataFrame:
            return requests.validate_responses(
                repartition_if_small(web_images).join(chunk, "image_url", "left_semi"),
                self.model,
            )

        uncached_urls = urls.join(
            self.verdicts.as_of(batch_id - 1).filter(is_current),
            "image_url",
            "left_anti",
        )
        new_outcomes = map_broadcast_chunks(
            uncached_urls, "image_url", validate_chunk
        ).withColumn("basis", F.lit(fingerprint.hexdigest()))
        self.verdicts.upsert(new_outcomes.drop("content_bytes"), batch_id)
        return (
            self.verdicts.as_of(batch_id - 1)
            .filter(is_current)
            .unionByName(new_outcomes.drop("content_bytes"))
        )


def batch_scoring_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    pace: StreamOptions = StreamOptions(),
    connections: Connections = Connections(),
) -> DataFrame:
    """Run the worker and return one prediction per request message and URL index that yielded a valid image.

    Appends to `batch_predictions`, `failed_urls`, `invalid_messages`, `request_steps` and `result_messages`.
    """
    worker = Worker(tables, Output(spark, output), model_name, connections).run(pace)
    return worker.predictions.read().drop(
        "fetch_ms", "work_ms", "processing_time_ms", "created_at"
    )


def batch_result_messages(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    pace: StreamOptions = StreamOptions(),
    connections: Connections = Connections(),
) -> DataFrame:
    """Run the worker and return the parsed result messages, with each request's totals and ordered predictions."""
    worker = Worker(tables, Output(spark, output), model_name, connections).run(pace)
    results = requests.parse_results(worker.result_messages.read())
    return results.drop("submitted_at", "fetch_ms", "processing_time_seconds")


def batch_request_workflow(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    pace: StreamOptions = StreamOptions(),
    connections: Connections = Connections(),
) -> DataFrame:
    """Submit the requests, run the worker, and return the status lookup result for each request ID.

    Each result reflects the request's latest submission and includes the time spent fetching, decoding and scoring.
    """
    out = Output(spark, output)
    worker = Worker(tables, out, model_name, connections)
    accepted_requests = batch_submission(
        spark, tables, out.location, request_queue=connections.request_queue
    )
    results = requests.parse_results(
        worker.run(pace, inbox=out.location).result_messages.read()
    )
    return requests.lookup_statuses(
        accepted_requests.select("request_id").distinct(), results
    )


def dead_letter_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
    request_queue: str | None = None,
) -> DataFrame:
    """Append invalid queue messages to `dead_letters` with their rejection reason."""
    out = Output(spark, output)
    dead_letters = out.journal("dead_letters", DEAD_LETTER_SCHEMA)
    rejected = requests.filter_rejected(
        requests.parse_messages(
            _read_message_stream(spark, tables, pace, request_queue)
        )
    )
    run_stream(
        deduplicate_stream(rejected, MESSAGE_KEYS, "appended_at", pace),
        out,
        "dead_letters",
        pace,
        dead_letters.append,
    )
    return dead_letters.read()
