"""Classifier inference over image tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.functions.clock import add_seconds
from speciesmill.functions.draws import SEED, shuffle_key
from speciesmill.functions.grades import confidence_band
from speciesmill.functions.numbers import fraction_where
from speciesmill.functions.scores import (
    argmax_class,
    top_k_classes,
    count_higher_scores,
    log_loss,
    texts,
)
from speciesmill.imaging.network import Network
from speciesmill.operators.cache import label_cache_hits
from speciesmill.operators.joins import fits_broadcast
from speciesmill.operators.pictures import (
    networks_by_column,
    filter_readable,
    with_model_outputs,
    with_routed_output,
)
from speciesmill.session import checkpoint

MAX_UPLOAD_BYTES = 10 * 1024 * 1024
NO_DESCRIPTION = "unavailable"
PREDICTION_COLUMNS = ["species_id", "species_name", "confidence", "model_version"]


def prediction_columns(probabilities: Column, model: Network) -> dict[str, Column]:
    """Build the `PREDICTION_COLUMNS` expressions, looking up species names in the model's class list."""
    return {
        "species_id": argmax_class(probabilities),
        "species_name": F.get(texts(model.classes), argmax_class(probabilities)),
        "confidence": F.array_max(probabilities),
        "model_version": F.when(
            probabilities.isNotNull(), F.lit(model.version).cast("bigint")
        ),
    }


def with_predictions(
    pictures: DataFrame, model: Network, timed: bool = False
) -> DataFrame:
    """Replace `content` with `problem` and the `PREDICTION_COLUMNS`, which are null when `problem` is set."""
    scored = with_model_outputs(pictures, {"probabilities": model}, timed=timed)
    return scored.withColumns(prediction_columns(F.col("probabilities"), model)).drop(
        "probabilities"
    )


def with_own_predictions(pictures: DataFrame, models: Sequence[Network]) -> DataFrame:
    """Score like `with_predictions`, routing each row to the model for its `model_version`. Drop unmatched rows."""
    models_by_version = {model.version: model for model in models}
    version = F.col("model_version")
    scored = with_routed_output(
        pictures.filter(version.isin(list(models_by_version))),
        "model_version",
        models_by_version,
        "output",
    )
    classes = F.coalesce(
        *(F.when(version == model.version, texts(model.classes)) for model in models),
        texts([]),
    )
    species_id = argmax_class(F.col("output"))
    prediction = {
        "species_id": species_id,
        "species_name": F.get(classes, species_id),
        "confidence": F.array_max("output"),
    }
    return scored.withColumns(prediction).drop("output")


def with_description_and_band(predictions: DataFrame, model: Network) -> DataFrame:
    """Add the predicted species' `description` and the confidence `band`."""
    descriptions = texts([text or NO_DESCRIPTION for text in model.descriptions])
    return predictions.withColumns(
        {
            "description": F.get(descriptions, F.col("species_id")),
            "band": confidence_band(F.col("confidence")),
        }
    )


def top_predictions(pictures: DataFrame, model: Network, k: int) -> DataFrame:
    """Return the top `k` species for each readable image, one per row, with a one-based `rank`."""
    passthrough_cols = pictures.drop("content").columns
    probabilities = F.col("probabilities")
    species_id = F.col("species_id")
    return (
        filter_readable(with_model_outputs(pictures, {"probabilities": model}))
        .select(
            "*",
            F.posexplode(top_k_classes(probabilities, k)).alias("place", "species_id"),
        )
        .select(
            *passthrough_cols,
            (F.col("place") + 1).alias("rank"),
            species_id,
            F.get(texts(model.classes), species_id).alias("species_name"),
            F.get(probabilities, species_id).alias("probability"),
        )
    )


def with_image_hash(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("image_hash", F.md5("content"))


def probability_maps(uploads: DataFrame, model: Network) -> DataFrame:
    """Return `image_hash` and a `probabilities` map keyed by species name for each distinct readable image.

    Images are hashed and scored in the task that reads them, so only the results are shuffled.
    """
    scored = filter_readable(
        with_model_outputs(
            with_image_hash(uploads).select("image_hash", "content"),
            {"probabilities": model},
        )
    )
    return scored.dropDuplicates(["image_hash"]).withColumn(
        "probabilities", F.map_from_arrays(texts(model.classes), "probabilities")
    )


def validate_uploads(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Validate each upload's declared content type and size, returning its `verdict` and `admitted` flag."""
    declared_bytes = F.col("declared_bytes")
    status = (
        F.when(
            ~F.col("content_type").startswith("image/").eqNullSafe(True), "not_image"
        )
        .when(declared_bytes.isNull() | (declared_bytes < 0), "unknown_size")
        .when(declared_bytes > max_bytes, "too_large")
        .otherwise("ok")
    )
    return uploads.select(
        "upload_id", status.alias("verdict"), (status == "ok").alias("admitted")
    )


def cached_responses(
    uploads: DataFrame, model: Network, ttl_seconds: int, misses: DataFrame | None
) -> DataFrame:
    """Return each upload's response and whether it was a cache hit. Only hashes and predictions are shuffled.

    `misses` holds the responses that populated the cache in earlier runs; those from other model versions are ignored.
    """
    requests = with_image_hash(uploads).select(
        "upload_id", "received_at", "image_hash", "content"
    )
    if misses is None:
        predictions = checkpoint(with_predictions(requests, model))
    else:
        is_unexpired = (
            add_seconds("received_at", ttl_seconds)
            > uploads.agg(F.min("received_at")).scalar()
        )
        misses = checkpoint(
            misses.filter(is_unexpired & (F.col("model_version") == model.version))
        )
        predictions = checkpoint(_predict_with_cache(requests, model, misses))
    has_prediction = F.col("species_id").isNotNull()
    lookups = predictions.filter(has_prediction).select(
        "image_hash", "upload_id", "received_at"
    )
    lookups = (
        lookups if misses is None else lookups.union(misses.select(*lookups.columns))
    )
    hit_flags = label_cache_hits(lookups, "upload_id", "received_at", ttl_seconds)
    return predictions.join(hit_flags.filter("hit"), lookups.columns, "left").select(
        "upload_id",
        "image_hash",
        F.when(has_prediction, 200).otherwise(400).alias("http_status"),
        *PREDICTION_COLUMNS,
        F.col("hit").isNotNull().alias("cached"),
        "received_at",
    )


def _predict_with_cache(
    requests: DataFrame, model: Network, misses: DataFrame
) -> DataFrame:
    """Run `with_predictions` without decoding cached images. If the cache is too large to broadcast, decode all."""
    cache = misses.groupBy("image_hash").agg(
        F.max(F.struct(*PREDICTION_COLUMNS)).alias("known")
    )
    if not cache.agg(fits_broadcast(F.to_json(F.struct("*")))).first()[0]:
        return with_predictions(requests, model)
    joined = requests.join(F.broadcast(cache), "image_hash", "left")
    scored = with_predictions(
        joined.withColumn("content", F.when(F.col("known").isNull(), F.col("content"))),
        model,
    )
    return scored.withColumns(
        {name: F.coalesce(F.col("known")[name], name) for name in PREDICTION_COLUMNS}
    ).drop("known")


def cache_misses(responses: DataFrame) -> DataFrame:
    return responses.filter((F.col("http_status") == 200) & ~F.col("cached")).drop(
        "http_status", "cached"
    )


def cache_entries(misses: DataFrame, ttl_seconds: int) -> DataFrame:
    """Build cache entries from the misses, with each image's prediction and latest expiry time."""
    expires_at = add_seconds(F.max("received_at"), ttl_seconds)
    return misses.groupBy("image_hash", *PREDICTION_COLUMNS).agg(
        expires_at.alias("expires_at")
    )


def _explode_model_results(model_results: Sequence[Column], fields_ddl: str) -> Column:
    """Explode per-model structs into rows. The cast names the struct fields, even when there are no models."""
    return F.inline(
        F.array(*model_results).cast(
            f"array<struct<model_version: bigint, {fields_ddl}>>"
        )
    )


def evaluate_models(images: DataFrame, models: Sequence[Network]) -> DataFrame:
    """Compute each model's accuracy, top-5 accuracy and loss on labelled images.

    An image whose class is unknown to the model counts as misclassified.
    """
    models_by_column = networks_by_column(models)

    def build_model_result(output_col: str, model: Network) -> Column:
        label = (
            F.array_position(texts(model.classes), F.col("class_name")).cast("int") - 1
        )
        return F.struct(
            F.lit(model.version), F.col(output_col).alias("probabilities"), label
        )

    probabilities = F.col("probabilities")
    label = F.col("label")
    label_prob = F.get(probabilities, label)
    return (
        filter_readable(
            with_model_outputs(images.select("class_name", "content"), models_by_column)
        )
        .select(
            _explode_model_results(
                [build_model_result(*item) for item in models_by_column.items()],
                "probabilities: array<double>, label: int",
            )
        )
        .groupBy("model_version")
        .agg(
            F.count("*").alias("images"),
            F.count_if(label < 0).alias("unknown_class_images"),
            fraction_where(argmax_class(probabilities) == label).alias("accuracy"),
            fraction_where(
                (label >= 0) & (count_higher_scores(probabilities, label_prob) < 5)
            ).alias("top5_accuracy"),
            F.avg(log_loss(label_prob)).alias("loss"),
        )
    )


def agreement(
    pictures: DataFrame, models: Sequence[Network], served: Network
) -> DataFrame:
    """Compute how often each model predicts the same species as the served model."""
    models_by_column = networks_by_column(
        [served, *(model for model in models if model.version != served.version)]
    )
    predictions = {
        model.version: prediction_columns(F.col(name), model)
        for name, model in models_by_column.items()
    }
    served_species = predictions[served.version]["species_name"]
    model_results = [
        F.struct(
            F.lit(version),
            predictions[version]["species_name"] == served_species,
            predictions[version]["confidence"],
        )
        for version in (model.version for model in models)
    ]
    return (
        filter_readable(
            with_model_outputs(pictures.select("content"), models_by_column)
        )
        .select(
            _explode_model_results(model_results, "agrees: boolean, confidence: double")
        )
        .groupBy("model_version")
        .agg(
            F.lit(served.version).cast("bigint").alias("served_version"),
            F.count("*").alias("uploads"),
            F.count_if("agrees").alias("agreeing"),
            fraction_where(F.col("agrees")).alias("agreement"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


def split_traffic(
    uploads: DataFrame, arm_a: Network, arm_b: Network, seed: int = SEED
) -> DataFrame:
    """Assign each client with readable uploads to an A/B test `arm` by id alone, and compute its mean confidence."""
    is_arm_a = shuffle_key(seed, "arm", "client_id") >= 0
    assigned = uploads.dropna(subset="client_id").select(
        "client_id", is_arm_a.alias("in_a"), "content"
    )
    return (
        filter_readable(
            with_routed_output(
                assigned, "in_a", {True: arm_a, False: arm_b}, "probabilities"
            )
        )
        .groupBy("client_id")
        .agg(
            F.count("*").alias("uploads"),
            F.when(is_arm_a, "A").otherwise("B").alias("arm"),
            F.when(is_arm_a, arm_a.version)
            .otherwise(arm_b.version)
            .cast("bigint")
            .alias("model_version"),
            F.avg(F.array_max("probabilities")).alias("mean_confidence"),
        )
    )


def arm_totals(clients: DataFrame) -> DataFrame:
    return clients.groupBy("arm", "model_version").agg(
        F.count("*").alias("clients"),
        F.sum("uploads").alias("uploads"),
        (F.sum(F.col("mean_confidence") * F.col("uploads")) / F.sum("uploads")).alias(
            "mean_confidence"
        ),
    )
