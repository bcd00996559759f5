"""Operators that expose the image store as a labelled dataset.

A dataset image has the key `datasets/processed_images/SPLIT/CLASS/REST`, where REST ends in an image extension.
Content is never decoded here, so duplicate and unreadable files are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.functions.clock import format_iso_timestamp
from speciesmill.operators.joins import broadcast_if_small, skew_aware_join
from speciesmill.operators.ordered import row_position, with_running

IMAGES_PREFIX = "datasets/processed_images/"
NUMBERED_PREFIX = "datasets/numbered_images/"
ANNOTATIONS_PREFIX = "datasets/annotations/"
SPLITS = ("train", "val", "test")

# Names that appear alongside the class folders but are not classes.
EXCLUDED_CLASS_NAMES = ("", "datasets", ".DS_Store")

MANIFEST_SCHEMA = (
    "dataset_name string, version string, upload_date string, "
    "statistics struct<train_images: bigint, val_images: bigint, test_images: bigint, total_images: bigint, "
    "num_classes: int>, paths struct<train: string, val: string, test: string, annotations: string>, "
    "species array<string>"
)


def has_image_extension(path: Column) -> Column:
    return path.rlike(r"(?i)\.(png|jpg|jpeg)\z")


def strip_key_prefix(prefix: str) -> Column:
    """Return the part of `object_key` after the prefix."""
    return F.substr("object_key", F.lit(len(prefix) + 1))


def filter_files_by_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the objects under a prefix, excluding folder markers, with the rest of the key as `relative_path`."""
    key = F.col("object_key")
    return objects.filter(key.startswith(prefix) & ~key.endswith("/")).withColumn(
        "relative_path", strip_key_prefix(prefix)
    )


def get_dataset_images(objects: DataFrame, split: str | None = None) -> DataFrame:
    """Return the dataset images for one or all splits, with `relative_path`, `split` and `class_name`."""
    if split:
        objects = objects.filter(
            F.col("object_key").startswith(f"{IMAGES_PREFIX}{split}/")
        )
    path_parts = F.split("relative_path", "/", 3)
    return (
        filter_files_by_prefix(objects, IMAGES_PREFIX)
        .filter(has_image_extension(F.get(path_parts, 2)))
        .withColumns(
            {"split": F.get(path_parts, 0), "class_name": F.get(path_parts, 1)}
        )
        .filter(
            F.col("split").isin(*SPLITS)
            & ~F.col("class_name").isin(*EXCLUDED_CLASS_NAMES)
        )
    )


def get_numbered_images(objects: DataFrame) -> DataFrame:
    """Return the numbered dataset's images, with `split` and an integer `label` parsed from the parent folder."""
    path_pattern = r"(?s)\A(train|val)/(?:.*/)?([0-9]{1,9})/[^/]*\z"
    path = F.col("relative_path")
    return (
        filter_files_by_prefix(objects, NUMBERED_PREFIX)
        .filter(path.rlike(path_pattern) & has_image_extension(path))
        .withColumn("split", F.regexp_extract(path, path_pattern, 1))
        .withColumn("label", F.regexp_extract(path, path_pattern, 2).try_cast("int"))
    )


def build_class_index(images: DataFrame) -> DataFrame:
    """Assign each distinct `class_name` a zero-based `class_idx` in byte order."""
    numbered = with_running(
        images.select("class_name").distinct(),
        [],
        ["class_name"],
        position=row_position(),
    )
    return numbered.select(
        "class_name", (F.col("position") - 1).cast("int").alias("class_idx")
    )


def with_class_index(images: DataFrame) -> DataFrame:
    return skew_aware_join(
        images, broadcast_if_small(build_class_index(images)), ["class_name"], "inner"
    )


def build_class_map_json(
    class_index: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Build a JSON object mapping one column of the class index to another, ordered by `class_idx`."""
    entry = F.struct(F.col(key_col).cast("string"), F.col(value_col))
    entries = F.sort_array(F.collect_list(F.struct("class_idx", entry.alias("entry"))))[
        "entry"
    ]
    return class_index.agg(F.to_json(F.map_from_entries(entries)).alias("document"))


def build_manifest(images: DataFrame, name: str, version: str) -> DataFrame:
    """Return a single row with the dataset manifest as a JSON `document` and the latest `modified_at`.

    The upload date comes from the most recently modified image, so the manifest is deterministic.
    """
    class_stats = images.groupBy("class_name").agg(
        *(F.count_if(F.col("split") == split).alias(split) for split in SPLITS),
        F.count("*").alias("total"),
        F.max("modified_at").alias("modified_at"),
    )
    counts = [
        F.coalesce(F.sum(count_col), F.lit(0)).alias(f"{count_col}_images")
        for count_col in (*SPLITS, "total")
    ]
    paths = [F.lit(f"{IMAGES_PREFIX}{split}/").alias(split) for split in SPLITS]
    manifest = F.struct(
        F.lit(name).alias("dataset_name"),
        F.lit(version).alias("version"),
        F.concat(format_iso_timestamp(F.max("modified_at")), F.lit("Z")).alias(
            "upload_date"
        ),
        F.struct(*counts, F.count("*").cast("int").alias("num_classes")).alias(
            "statistics"
        ),
        F.struct(*paths, F.lit(ANNOTATIONS_PREFIX).alias("annotations")).alias("paths"),
        F.sort_array(F.collect_list("class_name")).alias("species"),
    )
    return class_stats.agg(
        F.to_json(manifest).alias("document"), F.max("modified_at").alias("modified_at")
    )


def split_class_counts(images: DataFrame) -> DataFrame:
    """Roll up image counts and `size_bytes` by split and class, by split (class null) and overall (both null)."""
    counts = images.groupBy("split", "class_name").agg(
        F.count("*").alias("images"), F.sum("size_bytes").alias("bytes")
    )
    return counts.rollup("split", "class_name").agg(
        F.sum("images").alias("images"), F.sum("bytes").alias("total_bytes")
    )


def class_balance(images: DataFrame) -> DataFrame:
    """Compute each class's image count and share, with the mean and sample standard deviation of all counts."""
    counts = images.groupBy("class_name").agg(F.count("*").alias("images"))
    stats = F.struct(
        F.sum("images").alias("total"),
        F.avg("images").alias("mean"),
        F.stddev("images").alias("stddev"),
    )
    overall_stats = counts.agg(stats).scalar()
    return counts.withColumn("overall", overall_stats).select(
        "class_name",
        "images",
        (F.col("images") / F.col("overall.total")).alias("share"),
        F.col("overall.mean").alias("mean_images"),
        F.col("overall.stddev").alias("stddev_images"),
    )


def duplicate_content(images: DataFrame) -> DataFrame:
    """Find content shared by two or more images. Only digests are shuffled, never the image bytes."""
    counts_by_class = images.groupBy(
        F.md5("content").alias("content_md5"),
        F.length("content").alias("length"),
        "class_name",
    ).agg(F.count("*").alias("copies"), F.min("object_key").alias("first_key"))
    return (
        counts_by_class.groupBy("content_md5", "length")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("classes"),
            F.min("first_key").alias("first_key"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("redundant_bytes", F.col("length") * (F.col("copies") - 1))
        .drop("length")
    )


def diff_class_vocabularies(
    classifiers: DataFrame, class_index: DataFrame
) -> DataFrame:
    """Compare each classifier's class list with the dataset's class index, one row per version and class in either."""
    model_classes = classifiers.select(
        "model_version", F.posexplode("classes.name").alias("model_idx", "class_name")
    )
    versions = classifiers.agg(F.collect_list("model_version")).scalar()
    dataset_classes = class_index.withColumn("versions", versions).select(
        F.explode("versions").alias("model_version"),
        "class_name",
        F.col("class_idx").alias("dataset_idx"),
    )
    model_idx = F.col("model_idx")
    dataset_idx = F.col("dataset_idx")
    status = (
        F.when(dataset_idx.isNull(), "model_only")
        .when(model_idx.isNull(), "dataset_only")
        .when(model_idx == dataset_idx, "same_index")
        .otherwise("other_index")
    )
    return model_classes.join(
        dataset_classes, ["model_version", "class_name"], "full"
    ).withColumn("status", status)
