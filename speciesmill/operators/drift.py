"""Prediction drift from an initial baseline period, measured by the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speciesmill.errors import require_positive
from speciesmill.functions.clock import to_utc_date
from speciesmill.operators.calls import deduplicate_calls, is_scored, with_species_names
from speciesmill.session import checkpoint

BASELINE_DAYS = 7
CONFIDENCE_BINS = 10

# Lower bound on proportions, since a missing category would make the PSI infinite.
MIN_PROPORTION = 0.0001


def psi_term(proportion: Column, baseline_proportion: Column) -> Column:
    p = F.greatest(proportion, F.lit(MIN_PROPORTION))
    q = F.greatest(baseline_proportion, F.lit(MIN_PROPORTION))
    return (p - q) * F.log(p / q)


def _split_baseline_period(
    daily_totals: DataFrame, baseline_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split daily totals into baseline and comparison periods, checkpointing first so the log is read only once."""
    require_positive(baseline_days=baseline_days)
    daily_totals = checkpoint(daily_totals)
    in_baseline = F.col("day") < F.date_add(
        daily_totals.agg(F.min("day")).scalar(), baseline_days
    )
    return daily_totals.filter(in_baseline), daily_totals.filter(~in_baseline)


def class_drift(
    log: DataFrame, classifiers: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute call counts, PSI term and daily PSI per post-baseline day and species seen that day or in the baseline."""
    scored_calls = deduplicate_calls(
        log.filter(is_scored()),
        to_utc_date("predicted_at").alias("day"),
        "model_version",
        "species_id",
    )
    species_counts = with_species_names(
        scored_calls.groupBy("day", "model_version", "species_id").count(), classifiers
    )
    baseline, comparison = _split_baseline_period(species_counts, baseline_days)

    expected_counts = (
        baseline.groupBy("species_name")
        .agg(F.sum("count").alias("expected"))
        .withColumn("days", comparison.agg(F.collect_set("day")).scalar())
        .select(
            F.explode("days").alias("day"),
            "species_name",
            "expected",
            F.lit(0).alias("count"),
        )
    )
    day_window = Window.partitionBy("day")
    proportions = (
        F.col(count_col) / F.sum(count_col).over(day_window)
        for count_col in ("day_calls", "baseline_calls")
    )
    return (
        expected_counts.union(
            comparison.select("day", "species_name", F.lit(0), "count")
        )
        .groupBy("day", "species_name")
        .agg(
            F.sum("expected").alias("baseline_calls"), F.sum("count").alias("day_calls")
        )
        .withColumn("psi_term", psi_term(*proportions))
        .withColumn("day_psi", F.sum("psi_term").over(day_window))
    )


def confidence_drift(log: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Compare each post-baseline day with the baseline by mean confidence and PSI over equal-width confidence bins."""
    confidence_bin = F.least(
        F.floor(CONFIDENCE_BINS * F.col("confidence")), F.lit(CONFIDENCE_BINS - 1)
    )
    bin_cols = [f"bin_{i}" for i in range(CONFIDENCE_BINS)]
    daily_totals = (
        deduplicate_calls(
            log.filter(is_scored()),
            to_utc_date("predicted_at").alias("day"),
            "confidence",
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("calls"),
            F.sum("confidence").alias("total"),
            *(
                F.count_if(confidence_bin == i).alias(name)
                for i, name in enumerate(bin_cols)
            ),
        )
    )
    baseline, comparison = _split_baseline_period(daily_totals, baseline_days)
    baseline_totals = baseline.agg(
        F.struct(*(F.sum(name).alias(name) for name in ("calls", "total", *bin_cols)))
    ).scalar()
    calls = F.col("calls")
    baseline_col = F.col("baseline")
    return comparison.withColumn("baseline", baseline_totals).select(
        "day",
        calls,
        (F.col("total") / calls).alias("mean_confidence"),
        (baseline_col["total"] / baseline_col["calls"]).alias("baseline_confidence"),
        sum(
            psi_term(F.col(name) / calls, baseline_col[name] / baseline_col["calls"])
            for name in bin_cols
        ).alias("psi"),
    )
