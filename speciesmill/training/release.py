"""Publishing a run's model to the model registry."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from speciesmill.errors import RegistryError
from speciesmill.functions.scores import texts
from speciesmill.imaging.network import Network
from speciesmill.operators.registry import PRODUCTION, UNSTAGED, registrations
from speciesmill.sources.catalog import Tables, read_table
from speciesmill.sources.models import to_model_record
from speciesmill.sources.registry_log import RegistryLog, build_event, transition_event
from speciesmill.sources.sinks import Output


def release_model(
    output: Output,
    tables: Tables,
    model: Network,
    run_id: str,
    stage: str,
    tags: Mapping[str, str],
    description: str,
) -> Row:
    """Register the model as the next version and transition it to `stage`; Production archives its predecessors.

    The model file is written before the transition, so scorers never see a version that they cannot load. The call
    is idempotent: an already registered run keeps its version, and only the missing steps are run. Returns the
    version's row as recorded in the registry log.
    """
    log = RegistryLog(output, tables)
    registrations_df = registrations(log.events).filter(
        F.col("model_name") == model.name
    )
    run_version = F.min(F.when(F.col("run_id") == run_id, F.col("model_version")))
    latest_version, existing_version = registrations_df.agg(
        F.max("model_version"), run_version
    ).first()
    version = (
        (latest_version or 0) + 1 if existing_version is None else existing_version
    )

    def get_version_row() -> Row:
        for row in (
            log.versions(model.name).filter(F.col("model_version") == version).collect()
        ):
            return row
        raise RegistryError(
            f"Version {version} of {model.name}, from run {run_id}, has been deleted."
        )

    if existing_version is None:
        metadata_events = [
            build_event("set_tag", tag_key=key, text_value=value)
            for key, value in tags.items()
        ]
        metadata_events.append(build_event("describe", text_value=description))
        log.record_one(
            model.name,
            version,
            build_event("register", run_id=run_id),
            *metadata_events,
        )
    versioned_model = replace(
        model, uri=f"models/{model.name}/{version}", version=version
    )
    _add_model_file(output, tables, versioned_model, f"run-{run_id}")
    if stage != UNSTAGED and (
        existing_version is None or get_version_row().stage == UNSTAGED
    ):
        log.record_one(
            model.name,
            version,
            transition_event(stage, archive_existing=stage == PRODUCTION),
        )
    return get_version_row()


def _add_model_file(
    output: Output, tables: Tables, model: Network, entry_id: str
) -> None:
    """Append the model to `model_files`, replacing only an unregistered model with the same version or URI.

    Scorers would mistake that model for the new version, so it is moved to `displaced_model_files` with a warning.
    """
    model_files = output.namesake(tables, "model_files")
    if model_files.has(entry_id):
        return
    existing_df = (
        model_files.read()
        if model_files.has(0)
        else read_table(output.spark, tables, "model_files")
    )
    is_same_version = (F.col("model_name") == model.name) & (
        F.col("model_version") == model.version
    )
    is_conflict = is_same_version | (F.col("model_uri") == model.uri)
    if not existing_df.filter(is_conflict).isEmpty():
        output.journal("displaced_model_files", existing_df.schema).append(
            existing_df.filter(is_conflict), entry_id
        )
        logging.getLogger(__name__).warning(
            "An unregistered file in the place of %s was set aside.", model.uri
        )
        if model_files.has(0):
            output.restart("model_files", existing_df.filter(~is_conflict))
    enriched_model = replace(
        model, descriptions=_inherit_class_descriptions(existing_df, model)
    )
    output.continued(tables, "model_files", ~is_conflict).append_records(
        [to_model_record(enriched_model)], entry_id
    )


def _inherit_class_descriptions(
    model_files_df: DataFrame, model: Network
) -> tuple[str | None, ...]:
    """Return each class's latest non-empty description from earlier versions, as training images provide none."""
    descriptions_df = (
        model_files_df.filter(F.col("model_name") == model.name)
        .select("model_version", F.inline("classes"))
        .filter(
            (F.col("description") != "")
            & F.array_contains(texts(model.classes), F.col("name"))
        )
    )
    latest_by_class = dict(
        descriptions_df.groupBy("name")
        .agg(F.max_by("description", "model_version"))
        .collect()
    )
    return tuple(map(latest_by_class.get, model.classes))
