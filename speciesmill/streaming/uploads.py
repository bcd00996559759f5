"""Streaming inference on uploads across model promotions and rollbacks, with a cache that persists between runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.functions.clock import add_seconds
from speciesmill.operators.cache import (
    CACHE_TTL_SECONDS,
    label_cache_hits,
    get_calls_to_relabel,
)
from speciesmill.operators.joins import map_broadcast_chunks, skew_aware_join
from speciesmill.operators.pictures import filter_readable
from speciesmill.operators.scoring import with_image_hash, with_own_predictions
from speciesmill.session import checkpoint
from speciesmill.sources.catalog import Tables, repartition_if_small
from speciesmill.sources.models import (
    CLASSIFIER,
    classifier_files,
    map_broadcast_groups,
    served_version_at,
)
from speciesmill.sources.sinks import Output
from speciesmill.streaming.runner import StreamOptions, run_stream, read_table_stream

_UPLOAD_COLUMNS = ["image_hash", "upload_id", "received_at"]
_PREDICTION_COLUMNS = ["model_version", "species_id", "species_name", "confidence"]
_SCORED_UPLOAD_SCHEMA = (
    "image_hash string, upload_id bigint, received_at timestamp, serving_version bigint, hit boolean, "
    "model_version bigint, species_id int, species_name string, confidence double"
)
_RESPONSE_SCHEMA = f"{_SCORED_UPLOAD_SCHEMA}, scored_at timestamp, http_status int"
_CACHE_ENTRY_SCHEMA = f"{_SCORED_UPLOAD_SCHEMA}, expires_at timestamp"


class UploadServer:
    """Serves uploads one micro-batch at a time. Cache lookups use the image hash, so only misses are decoded."""

    def __init__(
        self,
        tables: Tables,
        output: Output,
        cache_output: Output,
        model_name: str,
        ttl_seconds: int,
    ):
        self.spark = output.spark
        self.tables = tables
        self.model_name = model_name
        self.lifetime = ttl_seconds
        self.responses = output.stream_table(
            "upload_responses", _RESPONSE_SCHEMA, _UPLOAD_COLUMNS
        )
        # A late-arriving upload can turn a miss into a hit, which invalidates that miss's cache entry.
        self.cache = cache_output.stream_table(
            "answer_cache", _CACHE_ENTRY_SCHEMA, _UPLOAD_COLUMNS, F.col("hit")
        )

    def answer(self, batch: DataFrame, batch_id: int) -> None:
        serving_version = served_version_at(
            self.spark, self.tables, self.model_name, F.col("received_at")
        )
        uploads = checkpoint(
            with_image_hash(batch).select(
                *_UPLOAD_COLUMNS, serving_version.alias("serving_version")
            )
        )
        new_calls = uploads.dropna(subset=["image_hash", "serving_version"])
        prior_responses, entries = (
            checkpoint(
                get_calls_to_relabel(history, new_calls, "received_at", self.lifetime)
            )
            for history in (
                self.responses.as_of(batch_id - 1).filter(F.col("http_status") == 200),
                self.cache.read(),
            )
        )
        calls = (
            new_calls.union(prior_responses.select(*new_calls.columns))
            .union(entries.select(*new_calls.columns))
            .dropDuplicates(_UPLOAD_COLUMNS)
        )
        labelled = checkpoint(
            label_cache_hits(calls, "upload_id", "received_at", self.lifetime).join(
                calls, _UPLOAD_COLUMNS
            )
        )

        misses = labelled.filter(~F.col("hit")).withColumn(
            "model_version", F.col("serving_version")
        )
        predictions = self._answers(misses, entries, new_calls, batch)
        scored_misses = skew_aware_join(
            misses, predictions, ["image_hash", "model_version"], "inner"
        )
        entry_keys = ["image_hash", "written_at"]
        scored_calls = checkpoint(
            skew_aware_join(
                labelled,
                scored_misses.select(*entry_keys, *_PREDICTION_COLUMNS).dropDuplicates(
                    entry_keys
                ),
                entry_keys,
                "inner",
            )
        )

        status = (
            F.when(F.col("serving_version").isNull(), 503)
            .when(F.col("hit").isNull(), 400)
            .otherwise(200)
        )
        affected_uploads = uploads.union(
            prior_responses.select(*uploads.columns)
        ).dropDuplicates(_UPLOAD_COLUMNS)
        responses = affected_uploads.join(
            scored_calls.drop("serving_version"), _UPLOAD_COLUMNS, "left"
        ).withColumn("http_status", status)
        self.responses.upsert(
            responses.withColumnRenamed("written_at", "scored_at"), batch_id
        )
        tombstones = scored_calls.filter("hit").join(
            entries, _UPLOAD_COLUMNS, "left_semi"
        )
        cache_updates = scored_calls.filter(~F.col("hit")).unionByName(tombstones)
        expiry = add_seconds("written_at", self.lifetime)
        self.cache.upsert(
            cache_updates.withColumn("expires_at", expiry).drop("written_at"),
            self.cache.last_batch() + 1,
        )

    def _answers(
        self,
        misses: DataFrame,
        entries: DataFrame,
        new_calls: DataFrame,
        batch: DataFrame,
    ) -> DataFrame:
        """Return a prediction per readable image and model version in `misses`, scoring only those not yet cached."""
        join_keys = ["image_hash", "model_version"]
        cached = entries.select("image_hash", *_PREDICTION_COLUMNS).dropDuplicates(
            join_keys
        )
        first_uploads = new_calls.groupBy("image_hash").agg(
            F.min("upload_id").alias("upload_id")
        )
        to_score = checkpoint(
            misses.select(*join_keys)
            .distinct()
            .join(cached, join_keys, "left_anti")
            .join(first_uploads, "image_hash")
        )
        versions = [
            row.model_version
            for row in to_score.select("model_version").distinct().collect()
        ]
        models = classifier_files(self.spark, self.tables, self.model_name, versions)

        def score_chunk(chunk: DataFrame) -> DataFrame:
            images = repartition_if_small(batch.select("upload_id", "content")).join(
                chunk, "upload_id"
            )
            return filter_readable(
                map_broadcast_groups(models, partial(with_own_predictions, images))
            ).select(*cached.columns)

        return cached.union(map_broadcast_chunks(to_score, "upload_id", score_chunk))


def upload_serving_stream(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    cache_folder: str | None = None,
    cache_seconds: int = CACHE_TTL_SECONDS,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score each upload with the model served when it was received, or reuse a cached prediction for the same content.

    The status is 503 if no model was being served and 400 for unreadable content. A cache hit returns the cached
    prediction unchanged, even if the serving version has changed. Entries are stored in `answer_cache`, under the
    output directory or a `cache_folder` that later runs can reuse. Responses are upserted into `upload_responses`. A
    late-arriving upload corrects later responses for the same image, so results are independent of arrival order.
    """
    out = Output(spark, output)
    server = UploadServer(
        tables,
        out,
        Output(spark, cache_folder or out.location),
        model_name,
        cache_seconds,
    )
    uploads = read_table_stream(spark, tables, "uploads", pace).select(
        "upload_id", "received_at", "content"
    )
    run_stream(uploads, out, "uploads", pace, server.answer)
    is_cached = F.col("hit").eqNullSafe(True).alias("cached")
    return server.responses.read().select(
        "upload_id", "http_status", is_cached, *_PREDICTION_COLUMNS, "scored_at"
    )
