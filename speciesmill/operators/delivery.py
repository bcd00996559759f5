"""Upsert a delivered dataset into the image store and reconcile the result."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.errors import JobError
from speciesmill.operators.dataset import (
    ANNOTATIONS_PREFIX,
    IMAGES_PREFIX,
    SPLITS,
    filter_files_by_prefix,
    strip_key_prefix,
)
from speciesmill.operators.joins import broadcast_if_small, fits_broadcast

STORE_PREFIX = "datasets/"
DELIVERY_PREFIX = "incoming/"
README_KEY = "datasets/README.md"
MANIFEST_KEY = "datasets/metadata.json"


def _is_in_split() -> Column:
    return reduce(
        or_,
        (
            F.col("object_key").startswith(f"{IMAGES_PREFIX}{split}/")
            for split in SPLITS
        ),
    )


def map_to_store_keys(delivery: DataFrame) -> DataFrame:
    """Map each delivered `relative_path` to its store key, keeping only split files, annotations and the README."""
    key = F.col("object_key")
    return delivery.select(
        F.concat(F.lit(STORE_PREFIX), "relative_path").alias("object_key"),
        "size_bytes",
        "modified_at",
        "content",
    ).filter(_is_in_split() | key.startswith(ANNOTATIONS_PREFIX) | (key == README_KEY))


def merge(store: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert the delivered objects into the store by key. Raise JobError if images or annotations are missing."""
    delivery_stats = delivered.agg(
        F.count_if(_is_in_split()).alias("processed_images"),
        F.count_if(F.col("object_key").startswith(ANNOTATIONS_PREFIX)).alias(
            "annotations"
        ),
        fits_broadcast("object_key").alias("few_keys"),
    ).first()
    for folder in ("processed_images", "annotations"):
        if not delivery_stats[folder]:
            raise JobError(f"The delivery has no files in its {folder} folder.")
    # Broadcast the keys when they fit, to avoid shuffling the store's images.
    keys = delivered.select("object_key")
    return store.join(
        F.broadcast(keys) if delivery_stats.few_keys else keys,
        "object_key",
        "left_anti",
    ).unionByName(delivered)


def with_manifest(store: DataFrame, manifest: DataFrame) -> DataFrame:
    """Upsert the manifest document into the store."""
    manifest_object = manifest.select(
        F.lit(MANIFEST_KEY).alias("object_key"),
        F.octet_length("document").cast("bigint").alias("size_bytes"),
        F.coalesce("modified_at", F.current_timestamp()).alias("modified_at"),
        F.col("document").cast("binary").alias("content"),
    )
    return store.filter(F.col("object_key") != MANIFEST_KEY).unionByName(
        manifest_object
    )


def with_digest(objects: DataFrame) -> DataFrame:
    """Add the length and the MD5 of each object's content as `digest`."""
    length = F.length("content").cast("bigint")
    return objects.withColumn(
        "digest",
        F.struct(length.alias("content_bytes"), F.md5("content").alias("content_md5")),
    )


def _join_store_and_delivery(store: DataFrame, delivered: DataFrame) -> DataFrame:
    """Full outer join the `stored` and `delivered` digests on `object_key`."""
    digest = F.col("digest")
    stored_digests = filter_files_by_prefix(store, STORE_PREFIX).select(
        "object_key", digest.alias("stored")
    )
    return stored_digests.join(
        delivered.select("object_key", digest.alias("delivered")), "object_key", "full"
    )


def upload_actions(
    store: DataFrame, delivered: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return the merge action for each dataset key, along with its digest from `merged`.

    In the pre-merge store, only redelivered objects are hashed.
    """
    delivered_keys = delivered.select("object_key", F.lit(True).alias("delivered"))
    previous_objects = with_digest(
        store.join(broadcast_if_small(delivered_keys), "object_key", "left_semi")
    )
    old_digest = F.col("former")
    action = (
        F.when(old_digest.isNull(), "created")
        .when(old_digest == F.col("digest"), "unchanged")
        .otherwise("replaced")
    )
    return (
        filter_files_by_prefix(
            merged.filter(F.col("object_key") != MANIFEST_KEY), STORE_PREFIX
        )
        .join(delivered_keys, "object_key", "left")
        .join(
            previous_objects.select("object_key", F.col("digest").alias("former")),
            "object_key",
            "left",
        )
        .select(
            "object_key",
            "digest.*",
            F.when(F.col("delivered"), action).otherwise("kept").alias("action"),
        )
    )


def reconcile_splits(store: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count source files, target files, unmatched files and `digest` mismatches per split."""
    source = F.col("delivered")
    target = F.col("stored")
    return _counts_by_split(
        _join_store_and_delivery(
            store.filter(_is_in_split()), delivered.filter(_is_in_split())
        ),
        source_files=source.isNotNull(),
        target_files=target.isNotNull(),
        source_only=target.isNull(),
        target_only=source.isNull(),
        differing=source != target,
    )


def _counts_by_split(files: DataFrame, **conditions: Column) -> DataFrame:
    """Count the files matching each condition per split, including empty splits."""
    file_split = F.substring_index(strip_key_prefix(IMAGES_PREFIX), "/", 1)

    def build_split_counts(split: str) -> Column:
        counts = (
            F.count_if((F.col("split") == split) & condition).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(F.lit(split).alias("split"), *counts).alias(split)

    all_match = reduce(
        and_,
        (
            F.col(f"{split}.source_files") == F.col(f"{split}.target_files")
            for split in SPLITS
        ),
    )
    return (
        files.withColumn("split", file_split)
        .agg(*map(build_split_counts, SPLITS))
        .select(F.inline(F.array(*SPLITS)), all_match.alias("all_match"))
        .select(
            "split",
            *conditions,
            (F.col("source_files") == F.col("target_files")).alias("counts_match"),
            "all_match",
        )
    )
