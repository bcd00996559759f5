"""Append events to the model registry's change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import RegistryError
from speciesmill.operators.ordered import row_position, with_running
from speciesmill.operators.registry import VERSION_KEYS, current_versions
from speciesmill.operators.releases import summarize_production_versions
from speciesmill.sources.catalog import Tables, create_small_df
from speciesmill.sources.sinks import Output

_EVENT_DETAIL_TYPES = {
    "run_id": "string",
    "stage": "string",
    "archive_existing": "boolean",
    "tag_key": "string",
    "text_value": "string",
}


def build_event(event_type: str, **details: Column | str | bool | None) -> Column:
    """Build an event struct for `RegistryLog.record`. Details are literals or columns of the model version's row."""
    detail_cols = (
        F.lit(details.get(name)).cast(dtype).alias(name)
        for name, dtype in _EVENT_DETAIL_TYPES.items()
    )
    return F.struct(F.lit(event_type).alias("event_type"), *detail_cols)


def transition_event(stage: str, archive_existing: bool = False) -> Column:
    return build_event("transition", stage=stage, archive_existing=archive_existing)


def create_version_df(spark: SparkSession, model_name: str, version: int) -> DataFrame:
    row = {"model_name": model_name, "model_version": version}
    return create_small_df(spark, [row], "model_name string, model_version bigint")


class RegistryLog:
    """Registry change log in an output directory, initialized as a copy of the log in the input tables.

    `events` is this job's snapshot of the log. Appends use sequence numbers for optimistic concurrency control:
    if another job has appended since the snapshot, this one fails instead of acting on stale state.
    """

    def __init__(self, output: Output, tables: Tables):
        self._journal = output.continued(tables, "registry_events")
        self._entry = self._journal.next_entry()
        self.events = self._journal.read()

    def versions(self, model_name: str | None = None) -> DataFrame:
        """Return the current versions, optionally filtered to one model."""
        return current_versions(
            self.events
            if model_name is None
            else self.events.filter(F.col("model_name") == model_name)
        )

    def record(self, versions_df: DataFrame, *events: Column) -> None:
        """Atomically append the events for each version, in order, after all existing events."""
        self._append(
            with_running(versions_df, [], VERSION_KEYS, position=row_position()), events
        )

    def record_one(self, model_name: str, version: int, *events: Column) -> None:
        self._append(
            create_version_df(self._journal.spark, model_name, version).withColumn(
                "position", F.lit(1)
            ),
            events,
        )

    def _append(self, numbered_df: DataFrame, events: Sequence[Column]) -> None:
        last_event_id, last_event_at = (
            self.events.agg(F.max(name)).scalar() for name in ("event_id", "event_at")
        )
        id_offset = (F.col("position") - 1) * len(events) + F.col("step") + 1
        new_events_df = numbered_df.select(
            *VERSION_KEYS,
            "position",
            F.posexplode(F.array(*events)).alias("step", "event"),
        ).select(
            (F.coalesce(last_event_id, F.lit(0)) + id_offset).alias("event_id"),
            F.greatest(last_event_at, F.current_timestamp()).alias("event_at"),
            *VERSION_KEYS,
            "event.*",
        )
        if not self._journal.append(new_events_df, self._entry):
            raise RegistryError(
                "Another job changed the registry in the meantime; run this one again."
            )
        self._entry += 1
        self.events = self._journal.read()


def find_production_mismatches(
    versions_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Return the expected versions that are not the sole Production version of their model."""
    sole_production_df = (
        summarize_production_versions(versions_df)
        .filter(F.col("serving") == 1)
        .withColumnRenamed("highest", "model_version")
    )
    return expected_df.select(*VERSION_KEYS).join(
        sole_production_df, VERSION_KEYS, "left_anti"
    )


def assert_sole_production_version(
    versions_df: DataFrame, expected_df: DataFrame
) -> None:
    for mismatch in find_production_mismatches(versions_df, expected_df).take(1):
        raise RegistryError(
            f"Version {mismatch.model_version} of {mismatch.model_name} is not alone in Production."
        )
