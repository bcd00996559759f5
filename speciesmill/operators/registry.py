"""Reconstruct model registry state from its change log.

Events are ordered by `event_at`, then `event_id`. A version's first `register` creates it in stage "None" and
`delete` removes it permanently; events outside that lifetime are ignored. An archiving transition is a `transition`
to Staging or Production with `archive_existing`, which also archives the model's other versions in that stage.

The log is never replayed sequentially. A version's stage is derived from its latest transition and any later
archiving transition to that stage, so even a model with very many versions is distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.ordered import running_min, with_running

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)
VERSION_KEYS = ["model_name", "model_version"]

_DELETED = "deleted"


def _event_order() -> Column:
    """Return the sort key that orders events in the log."""
    return F.struct("event_at", "event_id")


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _is_stage_transition() -> Column:
    return _is_event_type("transition") & F.col("stage").isin(*STAGES)


def _is_archiving_transition() -> Column:
    return (
        _is_event_type("transition")
        & F.col("stage").isin(STAGING, PRODUCTION)
        & F.col("archive_existing").eqNullSafe(True)
    )


def registrations(events_df: DataFrame) -> DataFrame:
    """Return all register events, including duplicates and those for deleted versions."""
    return events_df.filter(_is_event_type("register"))


def _version_lifetimes(events_df: DataFrame) -> DataFrame:
    """Return each version's `run_id` and the sort keys of its creation (`born`) and deletion (`died`), if any."""
    created_df = (
        registrations(events_df)
        .groupBy(*VERSION_KEYS)
        .agg(
            F.min(_event_order()).alias("born"),
            F.min_by("run_id", _event_order()).alias("run_id"),
        )
    )
    deletes_df = events_df.filter(_is_event_type("delete")).select(
        *VERSION_KEYS, _event_order().alias("deleted")
    )
    valid_deletes_df = skew_aware_join(
        deletes_df, created_df, VERSION_KEYS, "inner"
    ).filter(F.col("deleted") > F.col("born"))
    return (
        created_df.unionByName(valid_deletes_df, allowMissingColumns=True)
        .groupBy(*VERSION_KEYS, "born", "run_id")
        .agg(F.min("deleted").alias("died"))
    )


def _effective_transitions(events_df: DataFrame, lifetimes_df: DataFrame) -> DataFrame:
    """Return transitions within each version's lifetime: sort key (`moment`), `stage` and archiving flag (`sweeps`)."""
    transitions_df = events_df.filter(_is_stage_transition()).select(
        *VERSION_KEYS,
        _event_order().alias("moment"),
        "stage",
        _is_archiving_transition().alias("sweeps"),
    )
    event_order = F.col("moment")
    deletion_order = F.col("died")
    in_lifetime = (event_order > F.col("born")) & (
        deletion_order.isNull() | (event_order < deletion_order)
    )
    return (
        skew_aware_join(transitions_df, lifetimes_df, VERSION_KEYS, "inner")
        .filter(in_lifetime)
        .select(*transitions_df.columns)
    )


def current_versions(events_df: DataFrame) -> DataFrame:
    """Return the versions that exist after all events, with `run_id`, `stage`, `born` and `was_in_production`."""
    event_order = _event_order()
    creation_order = F.col("born")
    versions_df = (
        events_df.filter(
            _is_event_type("register")
            | _is_event_type("delete")
            | _is_stage_transition()
        )
        .groupBy(*VERSION_KEYS)
        .agg(
            F.min(F.when(_is_event_type("register"), event_order)).alias("born"),
            F.min_by("run_id", F.when(_is_event_type("register"), event_order)).alias(
                "run_id"
            ),
            F.max(F.when(_is_event_type("delete"), event_order)).alias("deleted"),
            F.max(
                F.when(
                    _is_stage_transition(),
                    F.struct(event_order.alias("moment"), "stage"),
                )
            ).alias("move"),
            F.max(
                F.when(
                    _is_stage_transition() & (F.col("stage") == PRODUCTION), event_order
                )
            ).alias("promoted"),
        )
        .filter(
            creation_order.isNotNull()
            & (F.col("deleted").isNull() | (F.col("deleted") < creation_order))
        )
        .withColumn(
            "stage",
            F.when(
                F.col("move.moment") > creation_order, F.col("move.stage")
            ).otherwise(UNSTAGED),
        )
    )
    archivals_df = _effective_transitions(
        events_df.filter(_is_archiving_transition()), _version_lifetimes(events_df)
    )
    latest_archivals_df = archivals_df.groupBy("model_name", "stage").agg(
        F.max("moment").alias("swept")
    )
    return skew_aware_join(
        versions_df, latest_archivals_df, ["model_name", "stage"]
    ).select(
        *VERSION_KEYS,
        "run_id",
        F.when(F.col("swept") > F.col("move.moment"), ARCHIVED)
        .otherwise(F.col("stage"))
        .alias("stage"),
        "born",
        (F.col("promoted") > creation_order)
        .eqNullSafe(True)
        .alias("was_in_production"),
    )


def stage_intervals(events_df: DataFrame) -> DataFrame:
    """Split each version's lifetime into intervals at every event that sets its stage.

    Each interval has a `stage`, `start` and `end` sort keys (`end` is null while open), a `next_stage` and a
    `superseded` flag, set if another version's archiving transition ended it. Adjacent intervals may share a stage.
    """
    lifetimes_df = _version_lifetimes(events_df)
    lifetime_bounds = F.array(
        F.struct(
            F.col("born").alias("moment"), F.lit(UNSTAGED).alias("stage"), "run_id"
        ),
        F.struct(
            F.col("died").alias("moment"), F.lit(_DELETED).alias("stage"), "run_id"
        ),
    )
    version_events_df = (
        lifetimes_df.select(*VERSION_KEYS, F.inline(lifetime_bounds))
        .dropna(subset="moment")
        .unionByName(
            _effective_transitions(events_df, lifetimes_df), allowMissingColumns=True
        )
    )

    # In descending order, the running minimum over preceding rows is the chronologically next event.
    newest_first = [F.desc("moment")]
    next_archival_agg = running_min(
        F.when(F.col("sweeps"), F.col("moment")), before=True
    )
    with_archival_df = with_running(
        version_events_df,
        ["model_name", "stage"],
        newest_first,
        swept=next_archival_agg,
    )
    with_next_event_df = with_running(
        with_archival_df,
        VERSION_KEYS,
        newest_first,
        following=running_min(F.struct("moment", "stage"), True),
    )

    next_archival = F.col("swept")
    next_event = F.col("following")
    is_superseded = next_archival.isNotNull() & (
        next_event.isNull() | (next_archival < next_event["moment"])
    )

    def build_interval(
        stage: Column, start: Column, end: Column, next_stage: Column, superseded: bool
    ) -> Column:
        fields = {
            "stage": stage,
            "start": start,
            "end": end,
            "next_stage": next_stage,
            "superseded": F.lit(superseded),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    stage = F.col("stage")
    event_order = F.col("moment")
    archived = F.lit(ARCHIVED)
    end_args = (next_event["moment"], next_event["stage"], False)
    split_intervals = F.array(
        build_interval(stage, event_order, next_archival, archived, True),
        build_interval(archived, next_archival, *end_args),
    )
    intervals = F.when(is_superseded, split_intervals).otherwise(
        F.array(build_interval(stage, event_order, *end_args))
    )
    return with_next_event_df.filter(stage != _DELETED).select(
        *VERSION_KEYS, "run_id", F.inline(intervals)
    )


def version_states(events_df: DataFrame) -> DataFrame:
    """Return each existing version's registration, current stage and the time its stage last changed."""
    stage_changed = F.col("next_stage") != F.col("stage")
    registered_at = F.min("start.event_at")
    return (
        stage_intervals(events_df)
        .groupBy(*VERSION_KEYS)
        .agg(
            F.max("run_id").alias("run_id"),
            registered_at.alias("registered_at"),
            F.max(F.when(F.col("end").isNull(), F.col("stage"))).alias("stage"),
            F.coalesce(
                F.max(F.when(stage_changed, F.col("end.event_at"))), registered_at
            ).alias("stage_since"),
        )
        .dropna(subset="stage")
    )


def production_intervals(events_df: DataFrame) -> DataFrame:
    """Filter `stage_intervals` to the Production stage."""
    return stage_intervals(events_df).filter(F.col("stage") == PRODUCTION)


def merge_production_intervals(events_df: DataFrame) -> DataFrame:
    """Merge each version's contiguous Production intervals, returning the start event, end time and end reason."""
    direct_reason = F.when(F.col("next_stage") == _DELETED, "deleted").otherwise(
        "transition"
    )
    end_reason = F.when(F.col("superseded"), "superseded").otherwise(direct_reason)
    exit_event = F.when(
        F.col("next_stage") != PRODUCTION, F.struct("end", end_reason.alias("reason"))
    )
    # Gaps and islands: contiguous intervals share the same next exit from Production.
    return (
        with_running(
            production_intervals(events_df),
            VERSION_KEYS,
            [F.desc("start")],
            exit=running_min(exit_event),
        )
        .groupBy(*VERSION_KEYS, "exit")
        .agg(F.min("start").alias("start"))
        .select(
            F.col("start.event_id").alias("start_event_id"),
            *VERSION_KEYS,
            F.col("start.event_at").alias("started_at"),
            F.col("exit.end.event_at").alias("ended_at"),
            F.col("exit.reason").alias("end_reason"),
        )
    )


def latest_by_stage(versions_df: DataFrame) -> DataFrame:
    return versions_df.groupBy("model_name", "stage").agg(
        F.max("model_version").alias("model_version"),
        F.max_by("run_id", "model_version").alias("run_id"),
        F.count("*").alias("versions"),
    )


def model_summaries(versions_df: DataFrame) -> DataFrame:
    """Summarize each model for scoring: version count and latest version overall, in Production and in Staging."""

    def get_latest_version(stage: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col("model_version")))

    return versions_df.groupBy("model_name").agg(
        F.count("model_version").alias("versions"),
        F.max("model_version").alias("latest_version"),
        get_latest_version(PRODUCTION).alias("production_version"),
        get_latest_version(STAGING).alias("staging_version"),
    )


def version_metadata(events_df: DataFrame) -> DataFrame:
    """Return each existing version's `run_id`, `tags` sorted by key, and `description`. A null value removes a tag."""
    tag_key = F.col("tag_key")
    text_value = F.col("last.text_value")
    latest_metadata_df = (
        events_df.filter(
            (_is_event_type("set_tag") & tag_key.isNotNull())
            | _is_event_type("describe")
        )
        .groupBy(
            *VERSION_KEYS, F.when(_is_event_type("set_tag"), tag_key).alias("tag_key")
        )
        .agg(
            F.max(F.struct(_event_order().alias("moment"), "text_value")).alias("last")
        )
        .filter(text_value.isNotNull())
    )
    existing_versions_df = _version_lifetimes(events_df).filter(F.col("died").isNull())
    in_lifetime = F.col("last.moment") > F.col("born")
    tag = F.when(
        in_lifetime & tag_key.isNotNull(),
        F.struct(tag_key, text_value.alias("tag_value")),
    )
    return (
        skew_aware_join(latest_metadata_df, existing_versions_df, VERSION_KEYS, "inner")
        .unionByName(existing_versions_df, allowMissingColumns=True)
        .groupBy(*VERSION_KEYS, "run_id")
        .agg(
            F.sort_array(F.collect_list(tag)).alias("tags"),
            F.max(F.when(in_lifetime & tag_key.isNull(), text_value)).alias(
                "description"
            ),
        )
    )
