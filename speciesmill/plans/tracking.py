"""Jobs that compare, verify and report on recorded training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.operators import reports, runs, schedules, settings, sweeps
from speciesmill.operators.registry import current_versions
from speciesmill.sources.catalog import Tables, read_table, repartition_if_small
from speciesmill.sources.sinks import Output


def _read_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "training_runs")


def _read_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "run_metrics")


def _read_current_versions(spark: SparkSession, tables: Tables) -> DataFrame:
    return current_versions(read_table(spark, tables, "registry_events"))


def run_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise each run's main parameters and final metrics."""
    return runs.run_summary(_read_runs(spark, tables), _read_metrics(spark, tables))


def metric_curves(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return training and validation loss and accuracy per run and epoch."""
    return runs.curves(_read_metrics(spark, tables), *runs.CURVE_METRICS)


def best_epoch(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each run's epoch with the best validation accuracy, and its loss."""
    return runs.best_epochs(_read_metrics(spark, tables))


def early_stopping(
    spark: SparkSession,
    tables: Tables,
    *,
    patience: int = schedules.EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Simulate early stopping and return each run's stop epoch, restored epoch and number of epochs saved."""
    return schedules.early_stopping(_read_metrics(spark, tables), patience)


def lr_plateau_halving(spark: SparkSession, tables: Tables) -> DataFrame:
    """Simulate a schedule that halves each run's learning rate after two epochs without improvement."""
    return schedules.plateau_schedule(
        _read_metrics(spark, tables), _read_runs(spark, tables), schedules.HALVING_RULE
    )


def lr_plateau_tenth(spark: SparkSession, tables: Tables) -> DataFrame:
    """Simulate a schedule that divides each run's learning rate by 10 after four epochs without improvement."""
    return schedules.plateau_schedule(
        _read_metrics(spark, tables), _read_runs(spark, tables), schedules.TENTH_RULE
    )


def grid_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report which parameter grid combinations each sweep has run and which are still missing."""
    return sweeps.trial_coverage(_read_runs(spark, tables), sweeps.build_param_grid())


def grid_leaderboard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank each sweep's trials and flag those that were the best so far when they ran."""
    return sweeps.leaderboard(_read_runs(spark, tables), _read_metrics(spark, tables))


def grid_winner(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Select each sweep's best trial; write the trials to `grid_winners` and a tag for each to `winner_tags`."""
    out = Output(spark, output)
    best_trials = out.save(
        "grid_winners",
        sweeps.best_trials(_read_runs(spark, tables), _read_metrics(spark, tables)),
    )
    tag_cols = [
        F.lit(sweeps.WINNER_TAG).alias("tag_key"),
        F.lit("True").alias("tag_value"),
    ]
    out.save(
        "winner_tags", best_trials.dropna(subset="run_id").select("run_id", *tag_cols)
    )
    return best_trials


def training_dashboard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise each experiment's runs: outcomes, training time and accuracy."""
    return runs.experiment_dashboard(
        _read_runs(spark, tables), _read_metrics(spark, tables)
    )


def verify_latest_runs(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Check each experiment's latest run: metrics, latest version, quality and overfitting; write `verifications`."""
    verifications = reports.verify_latest_runs(
        _read_runs(spark, tables),
        _read_metrics(spark, tables),
        _read_current_versions(spark, tables),
    )
    return Output(spark, output).save("verifications", verifications)


def training_report(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Report on every successful run in a valid environment, with a recommendation; write `training_reports`."""
    valid_settings = settings.get_valid_settings(
        settings.validate_environments(
            repartition_if_small(read_table(spark, tables, "environments"))
        )
    )
    run_reports = reports.training_reports(
        _read_runs(spark, tables),
        _read_metrics(spark, tables),
        _read_current_versions(spark, tables),
        valid_settings,
    )
    return Output(spark, output).save("training_reports", run_reports)
