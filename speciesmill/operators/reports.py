"""Reports that join runs, their metrics, their environments and the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.functions.grades import is_overfit, quality_tier, recommendation
from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.registry import VERSION_KEYS, registrations
from speciesmill.operators.releases import registered_runs
from speciesmill.operators.runs import (
    FINAL_ACCURACY,
    pivot_last_values,
    latest_runs,
    param,
    is_successful,
)

KEY_METRICS = (
    "final_train_accuracy",
    "final_val_accuracy",
    "test_accuracy",
    "final_train_loss",
    "final_val_loss",
    "test_loss",
)

RECOMMENDATIONS = {
    "deploy": "ready for Production",
    "stage": "try it in Staging first",
    "retrain": "train again with more data or other settings",
    "improve": "not usable; look at the data and the architecture",
    "check": "the run recorded no validation accuracy",
}


def _started_at() -> Column:
    return F.timestamp_millis("start_ms").alias("started_at")


def _highest_versions(versions_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return each model's highest version and its stage, keyed by `experiment`, which shares the model's name."""
    return versions_df.groupBy(
        F.col("model_name").alias("experiment"), *extra_group_cols
    ).agg(
        F.max("model_version").alias("model_version"),
        F.max_by("stage", "model_version").alias("model_stage"),
    )


def verify_latest_runs(
    runs_df: DataFrame, metrics_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Return each experiment's latest run of any status, with key metrics, grades and the latest model version."""
    accuracy = F.col(FINAL_ACCURACY)
    return (
        latest_runs(runs_df)
        .join(pivot_last_values(metrics_df, *KEY_METRICS), "run_id", "left")
        .join(_highest_versions(versions_df), "experiment", "left")
        .select(
            "experiment",
            "run_id",
            "status",
            _started_at(),
            *KEY_METRICS,
            "model_version",
            "model_stage",
            quality_tier(accuracy).alias("quality"),
            is_overfit(accuracy, F.col("test_accuracy")).alias("overfit"),
        )
    )


def training_reports(
    runs_df: DataFrame,
    metrics_df: DataFrame,
    versions_df: DataFrame,
    settings_df: DataFrame,
) -> DataFrame:
    """Build report columns and formatted text for each successful run whose environment is in `settings_df`."""
    accuracy = F.col(FINAL_ACCURACY)
    successful_runs_df = runs_df.filter(is_successful()).select(
        "run_id", "experiment", "environment_id"
    )
    report_df = (
        skew_aware_join(successful_runs_df, settings_df, ["environment_id"], "inner")
        .join(
            pivot_last_values(metrics_df, FINAL_ACCURACY, "test_accuracy"),
            "run_id",
            "left",
        )
        .join(
            _highest_versions(versions_df, "run_id"), ["experiment", "run_id"], "left"
        )
        .select(
            "run_id",
            "epochs",
            "batch_size",
            "learning_rate",
            accuracy.alias("val_accuracy"),
            "test_accuracy",
            "model_version",
            "model_stage",
            quality_tier(accuracy).alias("quality"),
            recommendation(accuracy).alias("recommendation"),
            is_overfit(accuracy, F.col("test_accuracy")).alias("overfit"),
        )
    )
    return report_df.withColumn("report", _report_text())


def _report_text() -> Column:
    def format_accuracy_line(label: str, col_name: str) -> Column:
        value = F.when(
            F.col(col_name).isNotNull(), F.format_string("%.4f", col_name)
        ).otherwise("not recorded")
        return F.concat(F.lit(f"{label} accuracy: "), value)

    rate = F.col("learning_rate")
    rate_text = F.when(
        F.abs(rate).between(1e-9, 1e9),
        F.call_function("format_number", rate, F.lit("0." + "#" * 26)),
    )
    recommendation_text = F.create_map(
        *(F.lit(text) for pair in RECOMMENDATIONS.items() for text in pair)
    )[F.col("recommendation")]
    version_text = F.format_string(
        "version %d, stage %s", "model_version", "model_stage"
    )
    return F.concat_ws(
        "\n",
        F.format_string("Training report for run %s", "run_id"),
        F.format_string(
            "Settings: epochs %d, batch size %d, learning rate %s",
            "epochs",
            "batch_size",
            F.coalesce(rate_text, rate.cast("string")),
        ),
        format_accuracy_line("Validation", "val_accuracy"),
        format_accuracy_line("Test", "test_accuracy"),
        F.concat(
            F.lit("Registry: "),
            F.when(F.col("model_version").isNotNull(), version_text).otherwise(
                "not registered"
            ),
        ),
        F.format_string("Quality: %s", F.upper("quality")),
        F.format_string(
            "Recommendation: %s (%s)", "recommendation", recommendation_text
        ),
        F.when(
            F.col("overfit"),
            "Warning: validation and test accuracy are far apart; the model may be overfitted.",
        ),
    )


def version_lineage(
    versions_df: DataFrame, runs_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Join each version to its training run. Run columns are null when there is no matching run."""
    run_cols = [
        F.col("status").alias("run_status"),
        _started_at(),
        param("base_model").alias("base_model"),
    ]
    run_details_df = runs_df.select("run_id", "experiment", *run_cols).join(
        pivot_last_values(metrics_df, "val_accuracy"), "run_id", "left"
    )
    run_found = F.col("experiment").isNotNull().alias("run_found")
    return skew_aware_join(versions_df, run_details_df, ["run_id"]).select(
        *VERSION_KEYS, "stage", "run_id", run_found, *run_details_df.columns[1:]
    )


def unregistered_runs(runs_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return successful runs with no register event, flagging whether their experiment's model was ever registered."""
    model_names_df = registrations(events_df).select(
        F.col("model_name").alias("experiment")
    )
    registered_models_df = model_names_df.distinct().withColumn("known", F.lit(True))
    unregistered_df = runs_df.filter(is_successful()).join(
        registered_runs(events_df), "run_id", "left_anti"
    )
    return skew_aware_join(
        unregistered_df, registered_models_df, ["experiment"]
    ).select(
        "run_id",
        "experiment",
        _started_at(),
        F.col("known").isNotNull().alias("model_known"),
    )
