"""Batch request processing: message parsing, URL validation, result aggregation and status tracking.

A queue message is keyed by (`msg_partition`, `msg_offset`) and may be delivered more than once. It is valid if its
payload is a JSON object whose `request_id` is a string and whose `image_urls` is an array of strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speciesmill.errors import require_positive
from speciesmill.functions.clock import (
    DAY,
    MINUTE,
    format_iso_timestamp,
    add_seconds,
    seconds_between,
    truncate_timestamp,
    to_utc_date,
)
from speciesmill.functions.documents import (
    variant_to_string,
    variant_to_string_array,
    parse_json_strict,
)
from speciesmill.functions.numbers import floor_div
from speciesmill.imaging.network import Network
from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running,
)
from speciesmill.operators.pictures import with_decode_error
from speciesmill.operators.scoring import with_predictions
from speciesmill.sources.schemas import REQUEST_BODY_SCHEMA, RESULT_MESSAGE_SCHEMA

MESSAGE_KEYS = ["msg_partition", "msg_offset"]
FETCH_TIMEOUT_MS = 10_000
SECONDS_PER_IMAGE = 2
CHUNK_SIZE = 32
STATUSES = ("queued", "processing", "completed")
STATUS_LIFETIME_SECONDS = DAY


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the payload into `request_id` and `image_urls`, and add a rejection `reason` (null if valid)."""
    body = F.col("body")
    request_fields = F.struct(
        variant_to_string(body["request_id"]).alias("request_id"),
        variant_to_string_array(body["image_urls"]).alias("image_urls"),
    )
    reason = (
        F.when(body.isNull(), "not_object")
        .when(F.col("request_id").isNull(), "bad_request_id")
        .when(F.col("image_urls").isNull(), "bad_image_urls")
    )
    return (
        messages.withColumn(
            "body", parse_json_strict(F.col("payload"), REQUEST_BODY_SCHEMA)
        )
        .select("*", F.inline(F.array(request_fields)))
        .withColumn("reason", reason)
        .drop("body")
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        *MESSAGE_KEYS, "appended_at", "request_id", "image_urls"
    )


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_KEYS, "appended_at", "reason", "payload"
    )


def valid_requests(messages: DataFrame) -> DataFrame:
    """Deduplicate and parse the messages, returning only the valid ones."""
    return filter_valid(parse_messages(messages.distinct()))


def estimated_seconds() -> Column:
    return SECONDS_PER_IMAGE * F.size("image_urls")


def acknowledgements(requests: DataFrame) -> DataFrame:
    """Build each request's acknowledgement and its `published` worker message, with a timestamp and image count."""
    num_images = F.size("image_urls").alias("num_images")
    message = F.struct(
        "request_id",
        "image_urls",
        format_iso_timestamp("appended_at").alias("timestamp"),
        num_images,
    )
    return requests.select(
        *MESSAGE_KEYS,
        "request_id",
        F.lit("accepted").alias("status"),
        num_images,
        estimated_seconds().alias("estimated_time_seconds"),
        F.to_json(message).alias("published"),
        "appended_at",
    )


def explode_urls(requests: DataFrame) -> DataFrame:
    """Explode `image_urls` into one row per element, with a zero-based `url_index`."""
    return requests.select(
        *MESSAGE_KEYS,
        "request_id",
        F.posexplode("image_urls").alias("url_index", "image_url"),
    )


def _capped_fetch_ms() -> Column:
    return F.least("elapsed_ms", F.lit(FETCH_TIMEOUT_MS))


def validate_responses(responses: DataFrame, model: Network | None = None) -> DataFrame:
    """Return each HTTP response's `outcome`, its `content_bytes` if "ok", and a prediction if a model is given.

    Failed and timed-out responses are not decoded. `fetch_ms` is the fetch time, capped at the timeout.
    With a model, `work_ms` is the time spent decoding and scoring.
    """
    status = F.col("http_status")
    failure = (
        F.when(status.isNull(), "no_answer")
        .when(F.col("elapsed_ms") > FETCH_TIMEOUT_MS, "timeout")
        .when(status >= 400, "http_error")
    )
    fetched = responses.select(
        "image_url",
        status,
        _capped_fetch_ms().alias("fetch_ms"),
        failure.alias("failure"),
        F.length("content").cast("bigint").alias("content_bytes"),
        F.when(failure.isNull(), F.col("content")).alias("content"),
    )
    decoded = (
        with_predictions(fetched, model, timed=True)
        if model
        else with_decode_error(fetched)
    )
    is_readable = F.col("problem").isNull()
    outcome = F.when(is_readable, "ok").otherwise(
        F.coalesce("failure", F.lit("unreadable"))
    )
    validated = decoded.withColumns(
        {
            "outcome": outcome,
            "content_bytes": F.when(is_readable, F.col("content_bytes")),
        }
    )
    return validated.drop("failure", "problem")


def join_url_outcomes(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each requested URL to its outcome. A URL is validated once, however often it is requested."""
    return skew_aware_join(urls, outcomes, ["image_url"]).fillna(
        {"outcome": "no_answer", "fetch_ms": 0}
    )


def aggregate_results(requests: DataFrame, url_outcomes: DataFrame) -> DataFrame:
    """Aggregate URL outcomes per request into counts, processing time and predictions in URL order.

    The size of the collected array is bounded by the number of URLs in the request.
    """
    entry = F.struct(
        "url_index",
        F.struct("image_url", "species_id", "species_name", "confidence").alias(
            "result"
        ),
    )
    aggregated = url_outcomes.groupBy(*MESSAGE_KEYS).agg(
        F.sort_array(F.collect_list(F.when(F.col("species_id").isNotNull(), entry)))[
            "result"
        ].alias("results"),
        F.sum("fetch_ms").alias("fetch_ms"),
        ((F.sum("fetch_ms") + F.sum("work_ms")) / 1000).alias(
            "processing_time_seconds"
        ),
    )
    submitted_at = F.concat(format_iso_timestamp("appended_at"), F.lit("Z")).alias(
        "submitted_at"
    )
    return (
        requests.select(
            *MESSAGE_KEYS,
            "request_id",
            submitted_at,
            F.size("image_urls").alias("total_images"),
        )
        .join(aggregated, MESSAGE_KEYS, "left")
        .fillna({"fetch_ms": 0, "processing_time_seconds": 0.0})
        .withColumn("results", F.coalesce("results", F.array()))
        .withColumn("successful", F.size("results"))
        .withColumn("failed", F.col("total_images") - F.col("successful"))
    )


def parse_results(messages: DataFrame) -> DataFrame:
    """Parse result queue messages into the client's view of the `aggregate_results` output."""
    return messages.select(
        F.inline(
            F.array(F.from_json("payload", RESULT_MESSAGE_SCHEMA, {"mode": "FAILFAST"}))
        )
    )


def status_events(
    requests: DataFrame, status: str, worker: str | None = None
) -> DataFrame:
    """Build a `status_events` row for each request, with the given status and the current timestamp."""
    return requests.select(
        F.xxhash64(*MESSAGE_KEYS, F.lit(status)).alias("event_id"),
        "request_id",
        F.lit(status).alias("status"),
        F.current_timestamp().alias("event_at"),
        F.lit(worker).cast("string").alias("worker"),
    )


def lookup_statuses(request_ids: DataFrame, stored_results: DataFrame) -> DataFrame:
    """Return the latest submission's result for each `request_id`, or status "processing" if none is stored."""
    result = F.struct(*stored_results.drop(*MESSAGE_KEYS, "request_id").columns)
    latest = stored_results.groupBy("request_id").agg(
        F.count("*").alias("submissions"),
        F.max_by(result, F.struct("submitted_at", *MESSAGE_KEYS)).alias("latest"),
    )
    status = (
        F.when(F.col("latest").isNull(), "processing")
        .otherwise("completed")
        .alias("status")
    )
    return request_ids.join(latest, "request_id", "left").select(
        "request_id", status, "submissions", "latest.*"
    )


def chunk_fetch_times(
    requests: DataFrame, responses: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute the fetch time of each chunk of URLs and the cumulative fetch time within its request."""
    require_positive(chunk_size=chunk_size)
    fetch_times = responses.select("image_url", _capped_fetch_ms().alias("wait_ms"))
    running_window = (
        Window.partitionBy(*MESSAGE_KEYS)
        .orderBy("chunk_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        skew_aware_join(explode_urls(requests), fetch_times, ["image_url"])
        .groupBy(
            *MESSAGE_KEYS,
            floor_div(F.col("url_index"), chunk_size).cast("int").alias("chunk_no"),
        )
        .agg(
            F.count("*").cast("int").alias("urls"),
            F.coalesce(F.sum("wait_ms"), F.lit(0)).alias("fetch_ms"),
        )
        .withColumn("elapsed_ms", F.sum("fetch_ms").over(running_window))
    )


def completions(events: DataFrame) -> DataFrame:
    return events.filter(F.col("status") == "completed").select(
        "request_id", F.col("event_at").alias("completed_at")
    )


def backlog(events: DataFrame) -> DataFrame:
    """Count the requests `opened`, `closed` and still open per minute.

    A request opens when it is first queued and closes at its next completion.
    """
    queued = events.filter(F.col("status") == "queued")
    opened_requests = queued.groupBy("request_id").agg(
        F.min("event_at").alias("opened_at")
    )
    closed_requests = (
        skew_aware_join(completions(events), opened_requests, ["request_id"], "inner")
        .filter(F.col("completed_at") >= F.col("opened_at"))
        .groupBy("request_id")
        .agg(F.min("completed_at").alias("closed_at"))
    )
    is_open_event = F.col("opens")
    counts_per_minute = (
        opened_requests.select(
            F.col("opened_at").alias("at"), F.lit(True).alias("opens")
        )
        .union(closed_requests.select("closed_at", F.lit(False)))
        .groupBy(truncate_timestamp("at", MINUTE).alias("minute_start"))
        .agg(
            F.count_if(is_open_event).alias("opened"),
            F.count_if(~is_open_event).alias("closed"),
        )
    )
    return with_running(
        counts_per_minute,
        [],
        ["minute_start"],
        backlog=running_sum(F.col("opened") - F.col("closed")),
    )


def latest_statuses(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return `last_status` and `updated_at` from the latest event of each request id in either input.

    Also works on streams. The max aggregation is unaffected by duplicate or out-of-order events.
    """
    request_events = events.select(
        "request_id", F.struct("event_at", "event_id", "status").alias("event")
    )
    latest = F.max("event")
    return (
        request_events.unionByName(
            requests.select("request_id"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(
            latest["status"].alias("last_status"),
            latest["event_at"].alias("updated_at"),
        )
    )


def reported_statuses(
    statuses: DataFrame, ttl_seconds: int = STATUS_LIFETIME_SECONDS
) -> DataFrame:
    """Add `expired` and the client-facing `reported_status`, which is "processing" if expired or unknown.

    Expiry is evaluated as of the latest `updated_at` across all rows.
    """
    as_of = statuses.agg(F.max("updated_at")).scalar()
    is_expired = (add_seconds("updated_at", ttl_seconds) <= as_of).eqNullSafe(True)
    reported_status = F.coalesce(
        F.when(~F.col("expired"), F.col("last_status")), F.lit("processing")
    )
    return statuses.withColumn("expired", is_expired).withColumn(
        "reported_status", reported_status
    )


def build_request_timeline(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Union submissions and completions into one timeline per `request_id`. Only submissions have message keys."""
    submissions = requests.select(
        "request_id",
        F.col("appended_at").alias("at"),
        *MESSAGE_KEYS,
        estimated_seconds().alias("estimated_seconds"),
    )
    return submissions.unionByName(
        completions(events).withColumnRenamed("completed_at", "at"),
        allowMissingColumns=True,
    )


def is_completion() -> Column:
    return F.col("msg_offset").isNull()


def turnaround_times(
    timeline: DataFrame, within_seconds: int = STATUS_LIFETIME_SECONDS
) -> DataFrame:
    """Compute the time from each submission to the first completion of its request id within `within_seconds`.

    `timeline` is the output of `build_request_timeline`. A running minimum in reverse time order avoids a
    many-to-many join between the submissions and completions of a reused id.
    """
    newest_first = [F.desc("at"), F.asc_nulls_first("msg_offset"), "msg_partition"]
    next_completion = running_min(F.when(is_completion(), F.col("at")))
    next_completed_at = F.col("following")
    return (
        with_running(
            timeline.distinct(), ["request_id"], newest_first, following=next_completion
        )
        .filter(~is_completion())
        .withColumn(
            "completed_at",
            F.when(
                next_completed_at <= add_seconds("at", within_seconds),
                next_completed_at,
            ),
        )
        .withColumn("turnaround_seconds", seconds_between("at", "completed_at"))
        .withColumn(
            "on_time", F.col("turnaround_seconds") <= F.col("estimated_seconds")
        )
        .select(
            *MESSAGE_KEYS,
            "request_id",
            "estimated_seconds",
            "completed_at",
            "turnaround_seconds",
            "on_time",
        )
    )


def worker_throughput(events: DataFrame) -> DataFrame:
    """Compute started and completed request counts, queue wait time and processing time per day and worker.

    Durations are measured from the latest event with the preceding status, so a request processed twice counts twice.
    """
    status = F.col("status")
    event_at = F.col("event_at")
    transitions = events.filter(status.isin(*STATUSES)).distinct()
    sort_keys = [event_at, F.array_position(F.lit(list(STATUSES)), status), "event_id"]
    latest_times = {
        f"{name}_at": running_max(F.when(status == name, event_at))
        for name in ("queued", "processing")
    }
    processing_seconds = F.when(
        status == "completed", seconds_between("processing_at", event_at)
    )
    return (
        with_running(transitions, ["request_id"], sort_keys, **latest_times)
        .filter(status != "queued")
        .groupBy(to_utc_date(event_at).alias("day"), "worker")
        .agg(
            F.count_if(status == "processing").alias("started"),
            F.count_if(status == "completed").alias("completed"),
            F.avg(
                F.when(status == "processing", seconds_between("queued_at", event_at))
            ).alias("mean_wait_seconds"),
            F.avg(processing_seconds).alias("mean_processing_seconds"),
            F.max(processing_seconds).alias("max_processing_seconds"),
        )
    )
