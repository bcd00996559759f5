"""Shared helpers for the prediction log. A call is identified by `prediction_id` and may have duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from speciesmill.operators.joins import skew_aware_join

UNKNOWN_SPECIES = "Unknown"


def deduplicate_calls(
    log: DataFrame, *columns: Column | str, window: WindowSpec | None = None
) -> DataFrame:
    """Deduplicate calls, selecting only `prediction_id` and the given columns to minimize the shuffle.

    Pass `window` if one is applied next, so that deduplication shares its shuffle and sort. It must be partitioned
    or ordered by prediction_id and each of the columns, so that only duplicates tie.
    """
    selected = log.select("prediction_id", *columns)
    if window is None:
        return selected.distinct()
    is_first_occurrence = F.row_number().over(window) == F.rank().over(window)
    return (
        selected.withColumn("_first_copy", is_first_occurrence)
        .filter("_first_copy")
        .drop("_first_copy")
    )


def is_error() -> Column:
    return F.col("http_status") >= 400


def is_scored() -> Column:
    """Return whether the call succeeded with a species and a confidence between 0 and 1."""
    return (
        (F.col("http_status") == 200)
        & F.col("species_id").isNotNull()
        & F.col("confidence").between(0, 1)
    )


def has_valid_latency() -> Column:
    return (F.col("processing_time_ms") >= 0) & (
        F.col("processing_time_ms") < float("inf")
    )


def uses_cache() -> Column:
    return (F.col("http_status") == 200) & F.col("image_hash").isNotNull()


def response_ms() -> Column:
    """Return the processing time if it is finite and non-negative, otherwise null."""
    return F.when(has_valid_latency(), F.col("processing_time_ms"))


def with_species_names(df: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Add `species_name`, looked up by `model_version` and `species_id` because class lists differ by version."""
    species_lookup = classifiers.select(
        "model_version",
        F.posexplode("classes.name").alias("species_id", "species_name"),
    )
    return skew_aware_join(df, species_lookup, ["model_version", "species_id"]).fillna(
        {"species_name": UNKNOWN_SPECIES}
    )
