"""Service metrics over the prediction log. Days, hours and minutes are in UTC, based on `predicted_at`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from speciesmill.errors import require_positive
from speciesmill.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    seconds_between,
    truncate_timestamp,
    to_utc_date,
)
from speciesmill.functions.grades import confidence_band
from speciesmill.functions.numbers import floor_div, fraction_where
from speciesmill.operators.cache import CACHE_TTL_SECONDS, label_cache_hits
from speciesmill.operators.calls import (
    deduplicate_calls,
    is_error,
    is_scored,
    has_valid_latency,
    response_ms,
    uses_cache,
    with_species_names,
)
from speciesmill.operators.joins import broadcast_if_small, hot_keys, skew_aware_join
from speciesmill.operators.ordered import (
    top_n_per_group,
    row_position,
    running_max,
    running_sum,
    with_running,
)
from speciesmill.session import checkpoint

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Upper bounds of the response time histogram in milliseconds: the Prometheus client's default buckets.
LATENCY_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)


def _day() -> Column:
    return to_utc_date("predicted_at").alias("day")


def cache_outcomes(log: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    return label_cache_hits(
        log.filter(uses_cache()), "prediction_id", "predicted_at", ttl_seconds
    )


def serving_counters(log: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    traffic_stats = (
        deduplicate_calls(
            log, _day(), is_error().alias("error"), response_ms().alias("ms")
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("error").alias("errors"),
            fraction_where(F.col("error")).alias("error_rate"),
            F.avg("ms").alias("avg_response_time_ms"),
        )
    )
    is_hit = F.col("hit")
    cache_stats = (
        cache_outcomes(log, ttl_seconds)
        .groupBy(_day())
        .agg(
            F.count_if(is_hit).alias("cache_hits"),
            F.count_if(~is_hit).alias("cache_misses"),
            fraction_where(is_hit).alias("hit_rate"),
        )
    )
    return (
        traffic_stats.join(cache_stats, "day", "left")
        .fillna(0, ["cache_hits", "cache_misses"])
        .select(
            "day",
            "requests",
            "errors",
            "error_rate",
            "cache_hits",
            "cache_misses",
            "hit_rate",
            "avg_response_time_ms",
        )
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles with linear interpolation.

    A histogram identifies the few buckets containing the target ranks, and only their latencies are ranked. Buckets
    are logarithmic and one percent wide, so the number per day is bounded regardless of traffic.
    """
    latency_ms = F.col("processing_time_ms")
    cumulative_count = F.col("up_to")
    latencies = log.filter(has_valid_latency()).select(
        "prediction_id",
        _day(),
        F.floor(100 * F.log1p(latency_ms)).alias("bucket"),
        latency_ms,
    )
    positions = {name: q * (F.col("calls") - 1) for name, q in PERCENTILES.items()}
    target_ranks = F.array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        )
    )

    day_window = Window.partitionBy("day")
    target_buckets = (
        latencies.distinct()
        .groupBy("day", "bucket")
        .count()
        .withColumns(
            {
                "calls": F.sum("count").over(day_window),
                "up_to": F.sum("count").over(day_window.orderBy("bucket")),
            }
        )
        .withColumn("faster", cumulative_count - F.col("count"))
        .filter(
            F.exists(
                target_ranks,
                lambda rank: (F.col("faster") <= rank) & (rank < cumulative_count),
            )
        )
        .select("day", "bucket", "calls", "faster")
    )
    candidates = skew_aware_join(
        latencies, broadcast_if_small(target_buckets), ["day", "bucket"], "inner"
    ).distinct()
    latency_counts = candidates.groupBy(*target_buckets.columns, latency_ms).count()
    ranked = with_running(
        latency_counts,
        ["day", "bucket"],
        [latency_ms],
        up_to=running_sum(F.col("count")),
    )

    def interpolate_percentile(position: Column) -> Column:
        lower, upper = (
            F.min(
                F.when(
                    F.col("faster") + cumulative_count > round_fn(position), latency_ms
                )
            )
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy("day", "calls").agg(
        *(
            interpolate_percentile(position).alias(name)
            for name, position in positions.items()
        )
    )


def estimated_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles per day and model version with mergeable sketches (rank error <= 1/accuracy)."""
    estimates = F.percentile_approx(
        "processing_time_ms", list(PERCENTILES.values()), accuracy
    )
    return (
        deduplicate_calls(
            log.filter(has_valid_latency()),
            _day(),
            "model_version",
            "processing_time_ms",
        )
        .groupBy("day", "model_version")
        .agg(
            F.count("*").alias("calls"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def latency_histogram(log: DataFrame) -> DataFrame:
    latency_ms = F.col("processing_time_ms")
    bounds = {str(bound): float(bound) for bound in LATENCY_BOUNDS_MS} | {
        "+Inf": float("inf")
    }
    buckets = (
        F.struct(
            F.lit(label).alias("le_ms"),
            F.count_if(latency_ms <= bound).alias("calls"),
            F.sum(F.when(latency_ms <= bound, latency_ms).otherwise(0.0)).alias(
                "sum_ms"
            ),
        )
        for label, bound in bounds.items()
    )
    daily_buckets = (
        deduplicate_calls(log.filter(has_valid_latency()), _day(), latency_ms)
        .groupBy("day")
        .agg(F.array(*buckets).alias("buckets"))
    )
    return daily_buckets.select("day", F.inline("buckets"))


def prediction_counter(log: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Count scored calls by species and confidence band. Null marks a total over all species or all bands."""
    band = confidence_band(F.col("confidence")).alias("band")
    scored_calls = deduplicate_calls(
        log.filter(is_scored()), "model_version", "species_id", band
    )
    counts = with_species_names(
        scored_calls.groupBy("model_version", "species_id", "band").count(), classifiers
    )
    return counts.cube("species_name", "band").agg(F.sum("count").alias("predictions"))


def confidence_by_class(log: DataFrame, classifiers: DataFrame) -> DataFrame:
    confidence_stats = (
        deduplicate_calls(
            log.filter(is_scored()), "model_version", "species_id", "confidence"
        )
        .groupBy("model_version", "species_id")
        .agg(
            F.count("*").alias("calls"),
            F.sum("confidence").alias("total"),
            F.min("confidence").alias("least"),
            F.max("confidence").alias("greatest"),
        )
    )
    return (
        with_species_names(confidence_stats, classifiers)
        .groupBy("species_name")
        .agg(
            F.sum("calls").alias("predictions"),
            (F.sum("total") / F.sum("calls")).alias("mean_confidence"),
            F.min("least").alias("min_confidence"),
            F.max("greatest").alias("max_confidence"),
        )
    )


def _is_scored_client_call() -> Column:
    return is_scored() & F.col("client_id").isNotNull()


def _client_calls(
    log: DataFrame, *columns: str, window: WindowSpec | None = None
) -> DataFrame:
    scored_calls = log.filter(_is_scored_client_call())
    return deduplicate_calls(
        scored_calls, "client_id", "predicted_at", "confidence", *columns, window=window
    )


def _numbered_client_calls(log: DataFrame) -> DataFrame:
    """Number each client's scored calls as `call_no`. Only hot clients incur the cost of splitting across tasks."""
    order_cols = ["predicted_at", "prediction_id", "confidence"]
    is_hot_client = F.col("client_id").isin(
        list(hot_keys(log.filter(_is_scored_client_call()), "client_id"))
    )
    hot_calls = with_running(
        _client_calls(log.filter(is_hot_client)),
        ["client_id"],
        order_cols,
        call_no=row_position(),
    )
    client_window = Window.partitionBy("client_id").orderBy(*order_cols)
    regular_calls = _client_calls(
        log.filter(~is_hot_client), window=client_window
    ).withColumn("call_no", F.row_number().over(client_window))
    return hot_calls.unionByName(regular_calls)


def rolling_confidence(log: DataFrame, calls: int = 100) -> DataFrame:
    """Number each client's scored calls and compute the rolling mean confidence over a window of size `calls`.

    Each client's calls are processed in overlapping blocks: the tail of each block is replicated into the next.
    """
    require_positive(calls=calls)
    numbered_calls = _numbered_client_calls(log)
    call_no = F.col("call_no")
    block_size = 100 * calls
    primary_block = floor_div(call_no, block_size)
    block_window = Window.partitionBy("client_id", "block").orderBy(call_no)
    rolling_sum = F.col("so_far") - F.lag("so_far", calls, 0.0).over(block_window)
    return (
        numbered_calls.withColumn(
            "block",
            F.explode(
                F.sequence(primary_block, floor_div(call_no + calls - 1, block_size))
            ),
        )
        # Repartition by block so that no task buffers its calls in two sorts at once.
        .repartition("client_id", "block")
        .withColumn(
            "so_far",
            F.sum("confidence").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("mean_confidence", rolling_sum / F.least(call_no, F.lit(calls)))
        .filter(F.col("block") == primary_block)
        .select("prediction_id", "client_id", "call_no", "mean_confidence")
    )


def recent_predictions(
    log: DataFrame, classifiers: DataFrame, count: int = 10
) -> DataFrame:
    newest_first = [F.desc("predicted_at"), F.desc("prediction_id")]
    latest_calls = top_n_per_group(
        _client_calls(log, "model_version", "species_id"),
        ["client_id"],
        newest_first,
        count,
        "rank",
    )
    return with_species_names(latest_calls, classifiers).select(
        "client_id",
        "rank",
        "prediction_id",
        "predicted_at",
        "species_name",
        "confidence",
    )


def version_in_use(log: DataFrame, production_intervals: DataFrame) -> DataFrame:
    """Summarize traffic per day and model version, counting calls served outside its Production intervals."""
    boundary_events = F.array(
        F.struct(F.col("start.event_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end.event_at").alias("at"), F.lit(-1).alias("change")),
    )
    stage_changes = checkpoint(
        production_intervals.select("model_version", F.inline(boundary_events))
        .dropna(subset="at")
        .groupBy("model_version", "at")
        .agg(F.sum("change").alias("change"))
    )

    # Pre-aggregate calls by minute, keeping exact timestamps in the few minutes when the version's stage changed.
    change_minutes = stage_changes.select(
        "model_version",
        truncate_timestamp("at", MINUTE).alias("minute"),
        F.lit(True).alias("eventful"),
    )
    calls = deduplicate_calls(
        log.filter(F.col("model_version").isNotNull()),
        "model_version",
        "predicted_at",
        is_error().alias("error"),
        F.when(is_scored(), F.col("confidence")).alias("confidence"),
    ).withColumn("minute", truncate_timestamp("predicted_at", MINUTE))
    call_stats = (
        skew_aware_join(calls, change_minutes.distinct(), ["model_version", "minute"])
        .groupBy(
            "model_version",
            F.when(F.col("eventful"), F.col("predicted_at"))
            .otherwise(F.col("minute"))
            .alias("at"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if("error").alias("errors"),
            F.count("confidence").alias("scored"),
            F.sum("confidence").alias("confidence"),
        )
    )

    events = call_stats.unionByName(stage_changes, allowMissingColumns=True)
    changes_first = ["at", F.asc_nulls_last("change")]
    events_with_stage = with_running(
        events,
        ["model_version"],
        changes_first,
        in_production=running_sum(F.col("change")),
    )
    return (
        events_with_stage.dropna(subset="calls")
        .groupBy(to_utc_date("at").alias("day"), "model_version")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("errors").alias("errors"),
            F.try_divide(F.sum("confidence"), F.sum("scored")).alias("mean_confidence"),
            F.sum(
                F.when(F.col("in_production") > 0, 0).otherwise(F.col("calls"))
            ).alias("off_production_calls"),
        )
        .withColumn(
            "share", F.col("calls") / F.sum("calls").over(Window.partitionBy("day"))
        )
        .select(
            "day",
            "model_version",
            "calls",
            "share",
            "errors",
            "mean_confidence",
            "off_production_calls",
        )
    )


def _with_max_event_time(log: DataFrame) -> DataFrame:
    """Return each call with `newest`, the running maximum of predicted_at in arrival order.

    Calls are partitioned by arrival minute. Each minute starts with a seed row that has a null logged_at and the
    maximum predicted_at of all earlier minutes. Only hot minutes incur the cost of splitting across tasks.
    """
    sentinel_minute = F.lit(-(2**63))
    minute = F.coalesce(
        floor_div(F.unix_seconds("logged_at"), MINUTE), sentinel_minute
    ).alias("minute")
    arrivals = log.select("prediction_id", "logged_at", "predicted_at", minute)
    max_per_minute = arrivals.groupBy("minute").agg(
        F.max("predicted_at").alias("newest")
    )
    seed_rows = with_running(
        max_per_minute,
        [],
        ["minute"],
        predicted_at=running_max(F.col("newest"), before=True),
    )
    seeded_arrivals = arrivals.unionByName(
        checkpoint(seed_rows.drop("newest").dropna()), allowMissingColumns=True
    )

    # Break logged_at ties by event time, so calls logged together do not mark each other as late.
    arrival_order = ["logged_at", "predicted_at"]
    order_cols = [*arrival_order, "prediction_id"]
    is_hot_minute = F.col("minute").isin(list(hot_keys(arrivals, "minute")))
    hot_calls = deduplicate_calls(
        seeded_arrivals.filter(is_hot_minute), "minute", *arrival_order
    )
    hot_with_max = with_running(
        hot_calls, ["minute"], order_cols, newest=running_max(F.col("predicted_at"))
    )

    # Pin the partition count: time-ordered calls compress well, so coalescing by shuffle size would enlarge the sorts.
    num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = seeded_arrivals.filter(~is_hot_minute).repartition(
        num_partitions, "minute"
    )
    minute_window = (
        Window.partitionBy("minute")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    regular_calls = deduplicate_calls(
        repartitioned, "minute", *arrival_order, window=minute_window
    )
    regular_with_max = regular_calls.withColumn(
        "newest", F.max("predicted_at").over(minute_window)
    )
    is_call = F.col("logged_at").isNotNull() | (F.col("minute") == sentinel_minute)
    return hot_with_max.unionByName(regular_with_max).filter(is_call).drop("minute")


def late_arrivals(
    log: DataFrame, allowed_lateness_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count calls per hour that arrived more than `allowed_lateness_seconds` behind the maximum event time so far."""
    # Group by epoch seconds: whole-hour timestamps collide in the aggregate's fast hash map, allocating a second map.
    hour = F.unix_seconds(truncate_timestamp("predicted_at", HOUR)).alias("hour_start")
    arrivals = _with_max_event_time(log)
    hourly_stats = arrivals.groupBy(hour).agg(
        F.count("*").alias("calls"),
        F.count_if(
            F.col("newest") > add_seconds("predicted_at", allowed_lateness_seconds)
        ).alias("late_calls"),
        F.max(seconds_between("predicted_at", "logged_at")).alias("max_delay_seconds"),
    )
    return hourly_stats.withColumn("hour_start", F.timestamp_seconds("hour_start"))


def estimated_distinct_images(log: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate daily and cumulative distinct images using daily HyperLogLog sketches of 2**precision registers."""
    calls_with_hash = log.filter(F.col("image_hash").isNotNull())
    daily_sketches = (
        deduplicate_calls(
            calls_with_hash, _day(), F.xxhash64("image_hash").alias("picture")
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg("picture", precision).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_sketches.withColumn(
        "so_far", F.hll_union_agg("sketch").over(Window.orderBy("day"))
    ).select(
        "day",
        "calls",
        F.hll_sketch_estimate("sketch").alias("distinct_images"),
        F.hll_sketch_estimate("so_far").alias("distinct_so_far"),
    )


def frequent_images(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the images that account for at least `min_share` of the calls with an image hash.

    Deduplication already shuffles all calls, after which exact counts cost no more than
    a sketch would, so `estimated_calls` is exact.
    """
    counts = (
        deduplicate_calls(log.filter(F.col("image_hash").isNotNull()), "image_hash")
        .groupBy("image_hash")
        .agg(F.count("*").alias("estimated_calls"))
    )
    counts_with_total = counts.withColumn(
        "total_calls", counts.agg(F.sum("estimated_calls")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_calls") / F.col("total_calls") >= min_share
    )


def minute_counts(calls: DataFrame) -> DataFrame:
    """Count calls, scored calls and errors per minute. The input log or stream must already be deduplicated."""
    return (
        calls.groupBy(F.window("predicted_at", "1 minute"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_scored()).alias("predictions"),
            F.count_if(is_error()).alias("errors"),
        )
        .select(
            F.col("window.start").alias("minute_start"),
            "calls",
            "predictions",
            "errors",
        )
    )


def sliding_health(
    calls: DataFrame, window_seconds: int = 5 * MINUTE, slide_seconds: int = MINUTE
) -> DataFrame:
    """Compute request rate, error rate and response time per sliding window of a deduplicated log or stream."""
    return (
        calls.groupBy(
            F.window(
                "predicted_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"
            )
        )
        .agg(
            F.count("*").alias("calls"),
            (F.count("*") / window_seconds).alias("calls_per_second"),
            fraction_where(is_error()).alias("error_rate"),
            F.avg(response_ms()).alias("mean_ms"),
            F.max(response_ms()).alias("max_ms"),
        )
        .select(
            F.col("window.start").alias("span_start"),
            F.col("window.end").alias("span_end"),
            "*",
        )
        .drop("window")
    )
