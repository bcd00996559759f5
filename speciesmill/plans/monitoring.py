"""Jobs that compute serving metrics from the prediction log. All of them count duplicate log rows only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.operators import drift, monitoring
from speciesmill.operators.cache import CACHE_TTL_SECONDS
from speciesmill.operators.drift import BASELINE_DAYS
from speciesmill.operators.registry import production_intervals
from speciesmill.sources.catalog import Tables, read_table
from speciesmill.sources.models import CLASSIFIER, classifier_files


def _read_prediction_log(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "prediction_log")


def cache_outcomes(
    spark: SparkSession, tables: Tables, *, cache_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Label each successful request as a prediction cache hit or miss, with the cache entry's write time."""
    outcomes = monitoring.cache_outcomes(
        _read_prediction_log(spark, tables), cache_seconds
    )
    return outcomes.select("prediction_id", "image_hash", "hit", "written_at")


def serving_counters(
    spark: SparkSession, tables: Tables, *, cache_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Compute daily request, error, cache hit and cache miss counts, and mean latency."""
    return monitoring.serving_counters(
        _read_prediction_log(spark, tables), cache_seconds
    )


def latency_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact daily p50, p95 and p99 latency."""
    return monitoring.latency_percentiles(_read_prediction_log(spark, tables))


def latency_percentiles_approx(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate p50, p95 and p99 latency per day and model version, without sorting the requests."""
    return monitoring.estimated_latency_percentiles(_read_prediction_log(spark, tables))


def latency_histogram(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute a daily cumulative latency histogram, including the total latency for each bucket."""
    return monitoring.latency_histogram(_read_prediction_log(spark, tables))


def prediction_counter(
    spark: SparkSession, tables: Tables, *, model_name: str = CLASSIFIER
) -> DataFrame:
    """Count predictions by species and confidence band, with all subtotals."""
    return monitoring.prediction_counter(
        _read_prediction_log(spark, tables), classifier_files(spark, tables, model_name)
    )


def confidence_by_class(
    spark: SparkSession, tables: Tables, *, model_name: str = CLASSIFIER
) -> DataFrame:
    """Summarise prediction confidence per species, across model versions."""
    return monitoring.confidence_by_class(
        _read_prediction_log(spark, tables), classifier_files(spark, tables, model_name)
    )


def rolling_confidence(
    spark: SparkSession, tables: Tables, *, calls: int = 100
) -> DataFrame:
    """Compute each client's rolling mean confidence over its last `calls` predictions."""
    return monitoring.rolling_confidence(_read_prediction_log(spark, tables), calls)


def recent_predictions(
    spark: SparkSession,
    tables: Tables,
    *,
    model_name: str = CLASSIFIER,
    count: int = 10,
) -> DataFrame:
    """Return each client's latest predictions, newest first."""
    return monitoring.recent_predictions(
        _read_prediction_log(spark, tables),
        classifier_files(spark, tables, model_name),
        count,
    )


def version_in_use(
    spark: SparkSession, tables: Tables, *, model_name: str = CLASSIFIER
) -> DataFrame:
    """Report daily usage and performance per model version, including requests served while not in Production."""
    events = read_table(spark, tables, "registry_events").filter(
        F.col("model_name") == model_name
    )
    return monitoring.version_in_use(
        _read_prediction_log(spark, tables), production_intervals(events)
    )


def late_arrivals(
    spark: SparkSession, tables: Tables, *, wait_seconds: int = 600
) -> DataFrame:
    """Count the events per hour that exceed an allowed lateness of `wait_seconds`, to help choose a watermark."""
    return monitoring.late_arrivals(_read_prediction_log(spark, tables), wait_seconds)


def distinct_images_approx(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the number of distinct images per day and overall, to help size the prediction cache."""
    return monitoring.estimated_distinct_images(_read_prediction_log(spark, tables))


def frequent_images_approx(
    spark: SparkSession, tables: Tables, *, least_share: float = 0.002
) -> DataFrame:
    """Find the most frequently submitted images, which benefit most from caching."""
    return monitoring.frequent_images(_read_prediction_log(spark, tables), least_share)


def class_drift(
    spark: SparkSession,
    tables: Tables,
    *,
    model_name: str = CLASSIFIER,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Measure daily drift in the predicted species distribution against the log's first `baseline_days` days."""
    return drift.class_drift(
        _read_prediction_log(spark, tables),
        classifier_files(spark, tables, model_name),
        baseline_days,
    )


def confidence_drift(
    spark: SparkSession, tables: Tables, *, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Measure daily drift in the confidence distribution against the log's first `baseline_days` days."""
    return drift.confidence_drift(_read_prediction_log(spark, tables), baseline_days)
