"""Inference jobs for saved classifiers. The served model is the highest Production version that has a model file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.functions.draws import SEED
from speciesmill.operators import scoring
from speciesmill.operators.cache import CACHE_TTL_SECONDS
from speciesmill.operators.evaluation import class_report_by_name
from speciesmill.operators.pictures import (
    filter_readable,
    get_decode_failures,
    with_image_stats,
)
from speciesmill.operators.registry import PRODUCTION, STAGING
from speciesmill.session import cached, checkpoint
from speciesmill.sources.catalog import Tables, read_table
from speciesmill.sources.folders import scan_folder
from speciesmill.sources.models import (
    CLASSIFIER,
    classifier_files,
    map_broadcast_groups,
    load_classifier,
    load_served_model,
    loadable_versions,
)
from speciesmill.sources.pictures import read_image_contents, read_upload_contents
from speciesmill.sources.sinks import Output

_CACHE_MISS_SCHEMA = (
    "upload_id bigint, image_hash string, species_id int, species_name string, confidence double, "
    "model_version bigint, received_at timestamp"
)


def score_dataset(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
) -> DataFrame:
    """Score every dataset image with the served model; write `dataset_predictions` and `unreadable_images`."""
    out = Output(spark, output)
    model = load_served_model(spark, tables, model_name)
    with cached(
        scoring.with_predictions(
            read_image_contents(spark, tables, "object_key", "class_name"), model
        )
    ) as scored:
        predictions = scoring.with_description_and_band(
            filter_readable(scored), model
        ).select(
            "object_key",
            "model_version",
            "species_id",
            "species_name",
            "description",
            "confidence",
            "band",
            (F.col("species_name") == F.col("class_name")).alias("matches_folder"),
        )
        out.save("unreadable_images", get_decode_failures(scored))
        return out.save("dataset_predictions", predictions)


def score_photo_folder(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    folder: str,
    escaped: bool = False,
    model_name: str = CLASSIFIER,
) -> DataFrame:
    """Score every JPEG and PNG file under a folder with the served model, and flag unreadable files.

    Each file is fully decoded, regardless of its name or size. Writes `photo_predictions`, with each image's size and
    mean colour, and `unreadable_files`, with failure reasons. Set `escaped` for a tree exported by `image_folder_scan`.
    """
    out = Output(spark, output)
    model = load_served_model(spark, tables, model_name)
    image_stats = with_image_stats(
        scan_folder(spark, folder, escaped).select("relative_path", "content"),
        output=model,
    )
    prediction_cols = scoring.prediction_columns(F.col("output"), model)
    predictions = image_stats.withColumns(
        {
            name: prediction_cols[name]
            for name in ("model_version", "species_name", "confidence")
        }
    )
    scored = out.save("photo_predictions", predictions.drop("output"))
    out.save("unreadable_files", get_decode_failures(scored, "relative_path"))
    return scored.withColumn("problem", F.col("problem").isNull()).withColumnRenamed(
        "problem", "readable"
    )


def top3_predictions(
    spark: SparkSession, tables: Tables, *, model_name: str = CLASSIFIER, count: int = 3
) -> DataFrame:
    """Return the served model's top `count` species predictions for each readable upload."""
    model = load_served_model(spark, tables, model_name)
    return scoring.top_predictions(
        read_upload_contents(spark, tables, "upload_id"), model, count
    )


def class_probabilities(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
) -> DataFrame:
    """Return all species probabilities for each distinct uploaded image, and write one JSON object per image."""
    model = load_served_model(spark, tables, model_name)
    probability_maps = checkpoint(
        scoring.probability_maps(read_upload_contents(spark, tables), model)
    )
    Output(spark, output).save_json(
        "class_probabilities", probability_maps.select(F.to_json(F.struct("*")))
    )
    return probability_maps.select(
        "image_hash", F.explode("probabilities").alias("species_name", "probability")
    )


def upload_admission(
    spark: SparkSession, tables: Tables, *, max_bytes: int = scoring.MAX_UPLOAD_BYTES
) -> DataFrame:
    """Validate uploads for scoring based on the content type and size declared by the client."""
    return scoring.validate_uploads(read_table(spark, tables, "uploads"), max_bytes)


def online_scoring_cached(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    cache_seconds: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Return the served model's prediction or status 400 for each upload, caching predictions by content hash.

    Writes `responses` and the resulting `prediction_cache`, whose TTL is `cache_seconds`. Misses are also appended to
    `cache_misses`, so the next run with the same output can reuse unexpired entries.
    """
    out = Output(spark, output)
    model = load_served_model(spark, tables, model_name)
    uploads = read_upload_contents(spark, tables, "upload_id", "received_at")
    miss_journal = out.journal("cache_misses", _CACHE_MISS_SCHEMA)
    previous_misses = miss_journal.read() if miss_journal.has(0) else None
    responses = out.save(
        "responses",
        scoring.cached_responses(uploads, model, cache_seconds, previous_misses),
    )
    miss_journal.append_new(
        scoring.cache_misses(responses),
        ["upload_id", "image_hash", "received_at", "model_version"],
    )
    current_version_misses = miss_journal.read().filter(
        F.col("model_version") == model.version
    )
    out.save(
        "prediction_cache", scoring.cache_entries(current_version_misses, cache_seconds)
    )
    return responses.drop("received_at")


def evaluate_model_versions(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    versions: list[int] | None = None,
) -> DataFrame:
    """Evaluate all saved versions, or the given ones, on the test split; write the results to `version_metrics`."""
    evaluate = partial(
        scoring.evaluate_models,
        read_image_contents(spark, tables, "class_name", split="test"),
    )
    results = checkpoint(
        map_broadcast_groups(
            classifier_files(spark, tables, model_name, versions), evaluate
        )
    )
    metric_aliases = {
        "accuracy": "test_accuracy",
        "loss": "test_loss",
        "top5_accuracy": "test_top_k_accuracy",
    }
    metrics = results.withColumnsRenamed(metric_aliases).unpivot(
        "model_version", list(metric_aliases.values()), "metric", "metric_value"
    )
    Output(spark, output).save(
        "version_metrics", metrics.select(F.lit(model_name).alias("model_name"), "*")
    )
    return results


def served_class_report(
    spark: SparkSession, tables: Tables, *, model_name: str = CLASSIFIER
) -> DataFrame:
    """Return the served model's precision, recall and F1 for each species on the test split."""
    images = read_image_contents(spark, tables, "class_name", split="test")
    predictions = filter_readable(
        scoring.with_predictions(images, load_served_model(spark, tables, model_name))
    )
    return class_report_by_name(predictions, "model_version", "species_name")


def version_agreement(
    spark: SparkSession,
    tables: Tables,
    *,
    model_name: str = CLASSIFIER,
    versions: list[int] | None = None,
) -> DataFrame:
    """Compare all saved versions, or the given ones, with the served model on the same uploads."""
    served_model = load_served_model(spark, tables, model_name)
    compare = partial(
        scoring.agreement, read_upload_contents(spark, tables), served=served_model
    )
    return map_broadcast_groups(
        classifier_files(spark, tables, model_name, versions), compare
    )


def ab_traffic_split(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    seed: int = SEED,
) -> DataFrame:
    """Split clients 50/50 between the served model and the Staging model, if any; write `client_arms` and `arm_totals`."""
    out = Output(spark, output)
    versions_by_stage = loadable_versions(spark, tables, model_name)
    arm_versions = [
        versions_by_stage[PRODUCTION],
        versions_by_stage.get(STAGING, versions_by_stage[PRODUCTION]),
    ]
    models = {
        version: load_classifier(spark, tables, model_name, version)
        for version in set(arm_versions)
    }
    uploads = read_upload_contents(spark, tables, "client_id")
    client_arms = out.save(
        "client_arms",
        scoring.split_traffic(
            uploads, *(models[version] for version in arm_versions), seed
        ),
    )
    out.save("arm_totals", scoring.arm_totals(client_arms))
    return client_arms
