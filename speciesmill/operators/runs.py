"""Recorded training runs and their metrics.

A run may log a step more than once. Each (run, metric, step) is deduplicated to the most recently logged value, with
ties broken by the largest value. A metric's last value is its deduplicated value at the highest step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.functions.numbers import finite_or_null, try_parse_double

CURVE_METRICS = ("train_loss", "train_accuracy", "val_loss", "val_accuracy")
FINAL_ACCURACY = "final_val_accuracy"


def param(name: str) -> Column:
    """Return the run's last value for a parameter, or null if it is missing."""
    return F.try_element_at(
        F.filter("params", lambda entry: entry["name"] == name), F.lit(-1)
    )["val"]


def is_successful() -> Column:
    """Check that a run is FINISHED and does not have the parameter status=failed.

    Grid search also marks trials that raised an exception as FINISHED, and flags them with that parameter.
    """
    return (F.col("status") == "FINISHED") & ~param("status").eqNullSafe("failed")


def hyperparameters() -> list[Column]:
    return [
        param("base_model").alias("base_model"),
        try_parse_double(param("learning_rate")).alias("learning_rate"),
        try_parse_double(param("dropout")).alias("dropout"),
    ]


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return `run_id`, `status` and `start_ms` of each experiment's last started run, breaking ties by lowest id."""
    newest_first = F.struct(
        F.bitwise_not("start_ms").alias("age"), "run_id", "status", "start_ms"
    )
    return (
        runs.groupBy("experiment")
        .agg(F.min(newest_first).alias("run"))
        .select("experiment", "run.*")
        .drop("age")
    )


def _last_logged(metric: str, *order_by: str) -> Column:
    return F.max(
        F.when(
            F.col("metric") == metric, F.struct(*order_by, "logged_ms", "metric_value")
        )
    )["metric_value"]


def pivot_last_values(metrics: DataFrame, *names: str) -> DataFrame:
    """Pivot the named metrics' last values to one row per `run_id`. Missing and non-finite values become null."""
    metric_cols = (
        finite_or_null(_last_logged(name, "step")).alias(name) for name in names
    )
    return (
        metrics.filter(F.col("metric").isin(*names)).groupBy("run_id").agg(*metric_cols)
    )


def points(metrics: DataFrame, *names: str) -> DataFrame:
    """Deduplicate and pivot the named metrics to one row per `run_id` and `step`. Values may be NaN or infinite."""
    metric_cols = (_last_logged(name).alias(name) for name in names)
    return (
        metrics.filter(F.col("metric").isin(*names))
        .groupBy("run_id", "step")
        .agg(*metric_cols)
    )


def curves(metrics: DataFrame, *names: str) -> DataFrame:
    """Return `points` with non-finite values replaced by null."""
    return points(metrics, *names).withColumns(
        {name: finite_or_null(F.col(name)) for name in names}
    )


def latest_metric_records(metrics: DataFrame) -> DataFrame:
    """Return the record with the last value and the row count for each run and metric. Also works on streams."""
    latest = F.max(F.struct("step", "logged_ms", "metric_value"))
    return metrics.groupBy("run_id", "metric").agg(
        latest["step"].alias("step"),
        finite_or_null(latest["metric_value"]).alias("metric_value"),
        F.timestamp_millis(latest["logged_ms"]).alias("logged_at"),
        F.count("*").alias("logged_rows"),
    )


def run_summary(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    last_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("step")))
        for name in CURVE_METRICS
    )
    final_metrics = (
        points(metrics, *CURVE_METRICS)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("epochs_logged"),
            *(
                finite_or_null(value).alias(name)
                for name, value in zip(CURVE_METRICS, last_values)
            ),
        )
    )
    run_metadata = runs.select(
        "run_id", "experiment", is_successful().alias("succeeded"), *hyperparameters()
    )
    return run_metadata.join(final_metrics, "run_id", "left").fillna(
        {"epochs_logged": 0}
    )


def best_epochs(metrics: DataFrame) -> DataFrame:
    """Return each run's earliest step with the highest positive validation accuracy, and the loss at that step."""
    accuracy = F.col("val_accuracy")
    best = F.min(
        F.struct((-accuracy).alias("cost"), "step", "val_accuracy", "val_loss")
    )
    return (
        curves(metrics, "val_accuracy", "val_loss")
        .filter(accuracy > 0)
        .groupBy("run_id")
        .agg(
            best["step"].alias("best_step"),
            best["val_accuracy"].alias("best_val_accuracy"),
            best["val_loss"].alias("val_loss"),
        )
    )


def with_final_accuracy(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add `succeeded` and `val_accuracy`, the final validation accuracy (null unless the run succeeded)."""
    return (
        runs.withColumn("succeeded", is_successful())
        .join(pivot_last_values(metrics, FINAL_ACCURACY), "run_id", "left")
        .withColumn("val_accuracy", F.when(F.col("succeeded"), F.col(FINAL_ACCURACY)))
        .drop(FINAL_ACCURACY)
    )


def experiment_dashboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    start_ms = F.col("start_ms")
    end_ms = F.col("end_ms")
    duration_seconds = F.when(end_ms >= start_ms, (end_ms - start_ms) / 1000)
    return (
        with_final_accuracy(runs, metrics)
        .groupBy("experiment")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("succeeded").alias("succeeded_runs"),
            F.count_if(F.col("status") == "RUNNING").alias("running_runs"),
            F.sum(duration_seconds).alias("total_seconds"),
            F.avg(duration_seconds).alias("mean_seconds"),
            F.max("val_accuracy").alias("best_val_accuracy"),
            F.avg("val_accuracy").alias("mean_val_accuracy"),
        )
    )
