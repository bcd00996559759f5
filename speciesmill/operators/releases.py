"""Plan changes to the model registry. These functions only compute the changes; `RegistryLog` writes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.functions.clock import to_utc_date
from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.registry import (
    ARCHIVED,
    PRODUCTION,
    STAGING,
    UNSTAGED,
    VERSION_KEYS,
    registrations,
    version_metadata,
)
from speciesmill.operators.runs import FINAL_ACCURACY, pivot_last_values, param

STAGING_ACCURACY_THRESHOLD = 0.75


def registered_runs(events_df: DataFrame) -> DataFrame:
    """Return the distinct `run_id`s from all register events, regardless of the version's current state."""
    return registrations(events_df).select("run_id").dropna().distinct()


def assign_version_numbers(candidates_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Assign each candidate its model's next version number, skipping runs that are already registered.

    Expects one `run_id` per `model_name`. Version numbers are never reused, even after a deletion.
    """
    max_versions_df = (
        registrations(events_df)
        .groupBy("model_name")
        .agg(F.max("model_version").alias("highest"))
    )
    return (
        candidates_df.join(registered_runs(events_df), "run_id", "left_anti")
        .join(max_versions_df, "model_name", "left")
        .select(
            "model_name",
            F.coalesce(F.col("highest") + 1, F.lit(1)).alias("model_version"),
            "run_id",
        )
    )


def plan_promotions(
    versions_df: DataFrame,
    metrics_df: DataFrame,
    threshold: float = STAGING_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Return unstaged versions with their run's final accuracy; `new_stage` is Staging if it exceeds `threshold`."""
    accuracy = F.col(FINAL_ACCURACY)
    new_stage = F.when(accuracy > threshold, STAGING).otherwise(UNSTAGED)
    unstaged_df = skew_aware_join(
        versions_df.filter(F.col("stage") == UNSTAGED),
        pivot_last_values(metrics_df, FINAL_ACCURACY),
        ["run_id"],
    )
    return unstaged_df.select(
        *VERSION_KEYS,
        "run_id",
        accuracy.alias("val_accuracy"),
        new_stage.alias("new_stage"),
    )


def summarize_production_versions(versions_df: DataFrame) -> DataFrame:
    """Aggregate Production versions per model into the maximum version (`highest`) and a count (`serving`)."""
    production_df = versions_df.filter(F.col("stage") == PRODUCTION)
    return production_df.groupBy("model_name").agg(
        F.max("model_version").alias("highest"), F.count("*").alias("serving")
    )


def plan_production_repairs(versions_df: DataFrame) -> DataFrame:
    """For models with multiple Production versions, set `new_stage` to keep the highest and archive the rest."""
    conflicts_df = summarize_production_versions(versions_df).filter(
        F.col("serving") > 1
    )
    new_stage = F.when(
        F.col("model_version") == F.col("highest"), PRODUCTION
    ).otherwise(ARCHIVED)
    return skew_aware_join(
        versions_df.filter(F.col("stage") == PRODUCTION),
        conflicts_df,
        ["model_name"],
        "inner",
    ).select(
        *VERSION_KEYS,
        F.col("highest").alias("kept_version"),
        new_stage.alias("new_stage"),
    )


def plan_rollbacks(versions_df: DataFrame, to_version: int | None = None) -> DataFrame:
    """Return each Production model's rollback target, or null, and the number of versions the rollback would archive.

    The default target is the highest archived version below the current one that was previously in Production.
    An explicit `to_version` can be restored even if the model has no Production version.
    """
    version = F.col("model_version")
    in_production = F.col("stage") == PRODUCTION
    if to_version is None:
        is_eligible = (
            (F.col("stage") == ARCHIVED)
            & F.col("was_in_production")
            & (version < F.col("highest"))
        )
    else:
        is_eligible = version == to_version
    target = F.max(F.when(is_eligible, version))
    return (
        skew_aware_join(
            versions_df,
            summarize_production_versions(versions_df),
            ["model_name"],
            "inner" if to_version is None else "left",
        )
        .groupBy("model_name")
        .agg(
            F.max("highest").alias("from_version"),
            target.alias("to_version"),
            F.when(target.isNull(), 0)
            .otherwise(F.count_if(in_production & ~is_eligible))
            .alias("archived_versions"),
        )
    )


def missing_tags(
    events_df: DataFrame, runs_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Return `tag_key` and `tag_value` for missing standard tags that can be backfilled from each version's run."""

    def format_accuracy(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.format_string("%.4f", col_name))

    standard_tags = {
        "val_accuracy": format_accuracy(FINAL_ACCURACY),
        "test_accuracy": format_accuracy("test_accuracy"),
        "base_model": param("base_model"),
        "training_date": to_utc_date(F.timestamp_millis("start_ms")).cast("string"),
    }
    tag_map = F.create_map(
        *(part for key, value in standard_tags.items() for part in (F.lit(key), value))
    )
    run_details_df = runs_df.join(
        pivot_last_values(metrics_df, FINAL_ACCURACY, "test_accuracy"), "run_id", "left"
    )
    return (
        skew_aware_join(
            version_metadata(events_df),
            run_details_df.select("run_id", tag_map.alias("offered")),
            ["run_id"],
            "inner",
        )
        .select(
            *VERSION_KEYS, "tags", F.explode("offered").alias("tag_key", "tag_value")
        )
        .filter(
            F.col("tag_value").isNotNull()
            & ~F.array_contains("tags.tag_key", F.col("tag_key"))
        )
        .drop("tags")
    )
