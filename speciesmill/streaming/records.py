"""Streaming jobs that incrementally update the tracking store and the model registry state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.registry import current_versions, model_summaries
from speciesmill.operators.runs import latest_metric_records
from speciesmill.sources.catalog import Tables
from speciesmill.sources.schemas import TABLE_SCHEMAS
from speciesmill.sources.sinks import Output
from speciesmill.streaming.runner import (
    StreamOptions,
    run_stream,
    run_streams,
    read_table_stream,
)

MODEL_SUMMARY_SCHEMA = "model_name string, versions bigint, latest_version bigint, production_version bigint, staging_version bigint"
HISTORY_BUCKETS = 32


def metric_ingest_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append logged metrics to `metric_history` and upsert the latest value per run and metric into `latest_metrics`.

    A late-arriving row for an earlier step is counted but never overwrites a later step.
    """
    out = Output(spark, output)
    metrics = read_table_stream(spark, tables, "run_metrics", pace)
    latest_metrics = latest_metric_records(metrics)
    history = out.journal("metric_history", TABLE_SCHEMAS["run_metrics"])
    table = out.stream_table(
        "latest_metrics", latest_metrics.schema, ["run_id", "metric"]
    )
    run_streams(
        out,
        pace,
        metric_history=(metrics, history.append),
        latest_metrics=(latest_metrics, table.upsert),
    )
    return table.read()


def registry_state_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Consume the registry event log and upsert each model's serving version into `current_models`.

    A late-arriving event can change the effect of every later event. Events that affect stages are therefore stored in
    `stage_events`, hash-partitioned by model, and each micro-batch rebuilds the affected models from only their
    buckets. A model's row is deleted once all of its versions are deleted.
    """
    out = Output(spark, output)
    history = out.stream_table(
        "stage_events",
        f"{TABLE_SCHEMAS['registry_events']}, bucket int",
        folders_by=["bucket"],
    )
    table = out.stream_table(
        "current_models",
        MODEL_SUMMARY_SCHEMA,
        ["model_name"],
        deleted=F.col("versions") == 0,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.hash("model_name"), F.lit(HISTORY_BUCKETS))
        history.upsert(batch.withColumn("bucket", bucket), batch_id)
        affected_models = batch.select("model_name").distinct()
        bucket_events = history.as_of(batch_id).filter(
            F.col("bucket").isin(batch.agg(F.collect_set(bucket)).first()[0])
        )
        versions = current_versions(
            skew_aware_join(bucket_events, affected_models, ["model_name"], "left_semi")
        )
        table.upsert(
            model_summaries(
                versions.unionByName(affected_models, allowMissingColumns=True)
            ),
            batch_id,
        )

    events = read_table_stream(spark, tables, "registry_events", pace)
    run_stream(
        events.filter(F.col("event_type").isin("register", "transition", "delete")),
        out,
        "current_models",
        pace,
        process_batch,
    )
    return table.read()
