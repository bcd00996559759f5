"""Hyperparameter grid searches. Runs that share a `sweep_id` are trials of the same search."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.functions.clock import format_compact_timestamp
from speciesmill.operators.ordered import row_position, running_max, with_running
from speciesmill.operators.runs import (
    hyperparameters,
    is_successful,
    with_final_accuracy,
)

# Search grid dimensions, outermost first.
BACKBONES = ("small", "medium", "large")
LEARNING_RATES = (0.001, 0.0001)
DROPOUTS = (0.2, 0.5)

NEW_BEST_TAG = "best_model"
WINNER_TAG = "winner"


class Trial(NamedTuple):
    trial: int
    backbone: str
    learning_rate: float
    dropout: float

    @property
    def name(self) -> str:
        """The run name without its start timestamp suffix."""
        return f"{self.backbone}_lr{self.learning_rate}_dropout{self.dropout}"


def build_param_grid(
    backbones=BACKBONES, learning_rates=LEARNING_RATES, dropouts=DROPOUTS
) -> list[Trial]:
    return [
        Trial(number, *params)
        for number, params in enumerate(product(backbones, learning_rates, dropouts), 1)
    ]


def _filter_trial_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("sweep_id").isNotNull())


def trial_coverage(runs: DataFrame, trials: list[Trial]) -> DataFrame:
    """Count total and successful runs for each sweep and planned trial."""

    def matches_trial(trial: Trial) -> Column:
        numeric_params_match = (F.col("learning_rate") == trial.learning_rate) & (
            F.col("dropout") == trial.dropout
        )
        return (F.col("base_model") == trial.backbone) & numeric_params_match

    def build_trial_summary(trial: Trial) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in trial._asdict().items()),
            F.lit(trial.name).alias("planned_name"),
            F.count_if(F.col("tried") == trial.trial).alias("runs"),
            F.count_if(F.col("passed") == trial.trial).alias("succeeded_runs"),
        )

    return (
        _filter_trial_runs(runs)
        .select(
            "sweep_id",
            "start_ms",
            is_successful().alias("succeeded"),
            *hyperparameters(),
        )
        .withColumn(
            "tried",
            F.coalesce(
                *(F.when(matches_trial(trial), trial.trial) for trial in trials)
            ),
        )
        .withColumn("passed", F.when(F.col("succeeded"), F.col("tried")))
        .groupBy("sweep_id")
        .agg(
            F.timestamp_millis(F.min("start_ms")).alias("began"),
            F.array(*map(build_trial_summary, trials)).alias("plan"),
        )
        .select("sweep_id", "began", F.inline("plan"))
        .withColumn(
            "planned_name",
            F.concat_ws("_", "planned_name", format_compact_timestamp("began")),
        )
        .drop("began")
    )


def leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each trial's accuracy, its `rank` within the sweep, and whether it was a `new_best` when it ran."""
    accuracy = F.col("val_accuracy")
    trials = with_final_accuracy(_filter_trial_runs(runs), metrics).select(
        "run_id", "sweep_id", "start_ms", "val_accuracy"
    )
    run_order = ["start_ms", "run_id"]
    with_previous_best = with_running(
        trials, ["sweep_id"], run_order, best_before=running_max(accuracy, before=True)
    )
    ranked = with_running(
        with_previous_best,
        ["sweep_id"],
        [accuracy.desc_nulls_last(), *run_order],
        position=row_position(),
    )
    return ranked.select(
        "run_id",
        "sweep_id",
        "val_accuracy",
        F.when(accuracy.isNotNull(), F.col("position").cast("int")).alias("rank"),
        (accuracy > F.greatest("best_before", F.lit(0.0)))
        .eqNullSafe(True)
        .alias("new_best"),
    )


def best_trials(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the successful trial with the highest positive accuracy in each sweep.

    Ties are broken by earliest start time. The trial's columns are null if no trial qualifies.
    """
    accuracy = F.col("val_accuracy")
    output_cols = ["run_id", "val_accuracy", "base_model", "learning_rate", "dropout"]
    candidate = F.when(
        accuracy > 0, F.struct((-accuracy).alias("cost"), "start_ms", *output_cols)
    )
    return (
        with_final_accuracy(
            _filter_trial_runs(runs).select("*", *hyperparameters()), metrics
        )
        .groupBy("sweep_id")
        .agg(
            F.count("*").alias("trials"),
            F.count_if(accuracy > 0).alias("competing"),
            F.min(candidate).alias("winner"),
        )
        .select(
            "sweep_id",
            "trials",
            "competing",
            *(f"winner.{name}" for name in output_cols),
        )
    )
