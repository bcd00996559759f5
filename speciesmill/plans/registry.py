"""Jobs that query and update the model registry.

Updates are appended to the `registry_events` log in the job's output folder, which is initialised from the log in the
input tables. Pass the same output folder to later jobs to continue from that state.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import RegistryError
from speciesmill.operators import registry, releases, reports
from speciesmill.operators.registry import ARCHIVED, PRODUCTION, STAGING, VERSION_KEYS
from speciesmill.operators.runs import latest_runs, is_successful
from speciesmill.operators.scoring import evaluate_models
from speciesmill.session import checkpoint
from speciesmill.sources.catalog import Tables, table_roots, read_table
from speciesmill.sources.models import (
    CLASSIFIER,
    classifier_files,
    map_broadcast_groups,
    loadable_versions,
)
from speciesmill.sources.pictures import read_image_contents
from speciesmill.sources.registry_log import (
    RegistryLog,
    assert_sole_production_version,
    build_event,
    find_production_mismatches,
    create_version_df,
    transition_event,
)
from speciesmill.sources.sinks import Output


def _read_registry_events(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "registry_events")


def registry_state(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Rebuild each existing version's stage and transition time from the event log, and write `registry_state`."""
    return Output(spark, output).save(
        "registry_state", registry.version_states(_read_registry_events(spark, tables))
    )


def latest_versions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the highest version per model and stage."""
    return registry.latest_by_stage(
        registry.current_versions(_read_registry_events(spark, tables))
    )


def version_tags(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the current tags and description of every existing version."""
    return registry.version_metadata(_read_registry_events(spark, tables)).drop(
        "run_id"
    )


def version_lineage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Trace every existing version back to its training run."""
    runs = read_table(spark, tables, "training_runs")
    metrics = read_table(spark, tables, "run_metrics")
    return reports.version_lineage(
        registry.current_versions(_read_registry_events(spark, tables)), runs, metrics
    )


def unregistered_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find successful runs whose model was never registered."""
    return reports.unregistered_runs(
        read_table(spark, tables, "training_runs"), _read_registry_events(spark, tables)
    )


def production_timeline(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the audit history of when each version was in Production and why it left that stage."""
    return registry.merge_production_intervals(_read_registry_events(spark, tables))


def register_from_run(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    run_id: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Register each experiment's latest successful run, or the given run, as its model's only Production version.

    The model name defaults to the experiment name and can only be overridden together with `run_id`. Runs that are
    already registered are skipped. Returns all versions after the update, with the change this job made to each.
    """
    runs = read_table(spark, tables, "training_runs")
    if run_id is None:
        if model_name is not None:
            raise RegistryError("A model name can only be given together with a run.")
        selected_runs = latest_runs(runs.filter(is_successful()))
    else:
        selected_runs = runs.filter(F.col("run_id") == run_id)
        if selected_runs.isEmpty():
            raise RegistryError(f"There is no run {run_id}.")
    candidates = selected_runs.select(
        F.coalesce(F.lit(model_name), "experiment").alias("model_name"), "run_id"
    )

    log = RegistryLog(Output(spark, output), tables)
    versions_before = log.versions().select(
        *VERSION_KEYS, F.col("stage").alias("stage_before")
    )
    new_versions = checkpoint(releases.assign_version_numbers(candidates, log.events))
    log.record(
        new_versions,
        build_event("register", run_id=F.col("run_id")),
        transition_event(PRODUCTION, archive_existing=True),
    )
    versions_after = checkpoint(log.versions())
    assert_sole_production_version(versions_after, new_versions)

    previous_stage = F.col("stage_before")
    change = (
        F.when(previous_stage.isNull(), "registered")
        .when(previous_stage != F.col("stage"), "archived")
        .otherwise("none")
    )
    return versions_after.join(versions_before, VERSION_KEYS, "left").select(
        *VERSION_KEYS, "run_id", "stage", change.alias("change")
    )


def promotion_gate(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    bar: float = releases.STAGING_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Promote unstaged versions to Staging if their final validation accuracy exceeds `bar`. Nothing is archived."""
    log = RegistryLog(Output(spark, output), tables)
    promotion_plan = checkpoint(
        releases.plan_promotions(
            log.versions(), read_table(spark, tables, "run_metrics"), bar
        )
    )
    log.record(
        promotion_plan.filter(F.col("new_stage") == STAGING), transition_event(STAGING)
    )
    return promotion_plan


def production_repair(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Repair models with multiple Production versions by keeping the highest and archiving the rest."""
    log = RegistryLog(Output(spark, output), tables)
    repairs = checkpoint(releases.plan_production_repairs(log.versions()))
    log.record(
        repairs.filter(F.col("new_stage") == ARCHIVED), transition_event(ARCHIVED)
    )
    assert_sole_production_version(
        log.versions(), repairs.filter(F.col("new_stage") == PRODUCTION)
    )
    return repairs


def production_rollback(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Roll back every model, or the given one, to its previous Production version or to the given version.

    Without `version`, each completed run rolls back one more step. A rollback is journaled by ID in `planned_rollbacks`
    before it is applied and in `finished_rollbacks` afterwards, so rerunning an interrupted job resumes that rollback.
    """
    if version is not None and model_name is None:
        raise RegistryError("A version can only be given together with a model name.")
    out = Output(spark, output)
    log = RegistryLog(out, tables)
    new_plan = releases.plan_rollbacks(log.versions(model_name), version)
    planned_journal, finished_journal = (
        out.journal(f"{state}_rollbacks", new_plan.schema)
        for state in ("planned", "finished")
    )
    request_hash = hashlib.sha256(repr((model_name, version)).encode()).hexdigest()[:16]
    rollback_id = next(
        candidate_id
        for index in count()
        if not finished_journal.has(candidate_id := f"{request_hash}-{index}")
    )
    is_resuming = planned_journal.has(rollback_id)
    rollbacks = (
        planned_journal.read(rollback_id) if is_resuming else checkpoint(new_plan)
    )
    target_versions = rollbacks.select(
        "model_name", F.col("to_version").alias("model_version")
    ).dropna()
    if model_name is not None and target_versions.isEmpty():
        target_description = (
            "earlier Production version" if version is None else f"version {version}"
        )
        raise RegistryError(
            f"{model_name} has no {target_description} to roll back to."
        )
    planned_journal.append(rollbacks, rollback_id)
    pending = (
        find_production_mismatches(log.versions(model_name), target_versions)
        if is_resuming
        else target_versions
    )
    log.record(pending, transition_event(PRODUCTION, archive_existing=True))
    assert_sole_production_version(log.versions(model_name), target_versions)
    finished_journal.append(rollbacks, rollback_id)
    return rollbacks


def staging_challenge(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    margin: float = 0.0,
) -> DataFrame:
    """Promote the Staging model if its test accuracy exceeds the served model's by more than `margin`.

    Returns both evaluations, with each version's previous `stage` and its `new_stage`.
    """
    out = Output(spark, output)
    log = RegistryLog(out, tables)
    roots = [out.location, *table_roots(tables)]
    versions_by_stage = loadable_versions(spark, roots, model_name)
    served_version = versions_by_stage[PRODUCTION]
    staged_version = versions_by_stage.get(STAGING, versions_by_stage[PRODUCTION])
    evaluate = partial(
        evaluate_models, read_image_contents(spark, tables, "class_name", split="test")
    )
    results = checkpoint(
        map_broadcast_groups(
            classifier_files(
                spark, roots, model_name, [served_version, staged_version]
            ),
            evaluate,
        )
    )

    accuracy_by_version = dict(results.select("model_version", "accuracy").collect())
    is_served = F.col("model_version") == served_version
    stage = new_stage = F.when(is_served, PRODUCTION).otherwise(STAGING)
    if (
        len(accuracy_by_version) == 2
        and accuracy_by_version[staged_version]
        > accuracy_by_version[served_version] + margin
    ):
        log.record_one(
            model_name,
            staged_version,
            transition_event(PRODUCTION, archive_existing=True),
        )
        assert_sole_production_version(
            log.versions(model_name),
            create_version_df(spark, model_name, staged_version),
        )
        new_stage = F.when(is_served, ARCHIVED).otherwise(PRODUCTION)
    return results.withColumns({"stage": stage, "new_stage": new_stage})


def version_tag_backfill(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Backfill each version's missing accuracy, backbone and date tags from its run. No tag is overwritten."""
    log = RegistryLog(Output(spark, output), tables)
    runs = read_table(spark, tables, "training_runs")
    metrics = read_table(spark, tables, "run_metrics")
    new_tags = checkpoint(releases.missing_tags(log.events, runs, metrics))
    log.record(
        new_tags,
        build_event("set_tag", tag_key=F.col("tag_key"), text_value=F.col("tag_value")),
    )
    return new_tags


def edit_version(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str,
    version: int,
    stage: str | None = None,
    archive_existing: bool = False,
    tags: tuple[str, ...] = (),
    description: str | None = None,
    delete: bool = False,
) -> DataFrame:
    """Update one version's stage, tags or description, or delete it, and return the model's resulting versions.

    Pass KEY=VALUE to set a tag, or KEY alone to remove it.
    """
    if stage not in (None, *registry.STAGES):
        raise RegistryError(
            f"{stage} is none of the stages {', '.join(registry.STAGES)}."
        )
    log = RegistryLog(Output(spark, output), tables)
    if log.versions(model_name).filter(F.col("model_version") == version).isEmpty():
        raise RegistryError(f"{model_name} has no version {version}.")

    parsed_tags = (tag.partition("=") for tag in tags)
    events = [
        build_event("set_tag", tag_key=key, text_value=value if sep else None)
        for key, sep, value in parsed_tags
    ]
    if description is not None:
        events.append(build_event("describe", text_value=description))
    if stage is not None:
        events.append(transition_event(stage, archive_existing))
    if delete:
        events.append(build_event("delete"))
    if events:
        log.record_one(model_name, version, *events)
    return log.versions(model_name).select(*VERSION_KEYS, "run_id", "stage")
