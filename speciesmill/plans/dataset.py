"""Jobs that ingest, profile and split the image dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import JobError
from speciesmill.functions.draws import GEOMETRIC_AUGMENTATION, SEED
from speciesmill.functions.grades import to_display_name
from speciesmill.operators import dataset, delivery, sampling
from speciesmill.operators.sampling import (
    BATCH_SIZE,
    EPOCHS,
    HOLDOUT_FRACTION,
    TRAINING,
)
from speciesmill.session import checkpoint, run_concurrently
from speciesmill.sources.catalog import Tables, read_table, repartition_if_small
from speciesmill.sources.folders import scan_folder, write_folder
from speciesmill.sources.models import CLASSIFIER, classifier_files
from speciesmill.sources.pictures import read_images
from speciesmill.sources.sinks import Output

DATASET_NAME = "species-pictures"
DATASET_VERSION = "1.0"


def _read_image_keys(
    spark: SparkSession, tables: Tables, split: str | None = None
) -> DataFrame:
    return read_images(spark, tables, split).select("object_key", "class_name")


def _load_delivery(store: DataFrame, prefix: str, folder: str | None) -> DataFrame:
    files = (
        scan_folder(store.sparkSession, folder)
        if folder
        else dataset.filter_files_by_prefix(store, prefix)
    )
    return delivery.map_to_store_keys(files)


def dataset_upload(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    delivery_prefix: str = delivery.DELIVERY_PREFIX,
    delivery_folder: str | None = None,
    name: str = DATASET_NAME,
    version: str = DATASET_VERSION,
) -> DataFrame:
    """Upsert a delivery into the image store and report whether each file was created, replaced or unchanged.

    The delivery is read from a key prefix in the store or from a directory tree. Writes the merged `bucket_objects`
    (including the manifest), a standalone `manifest`, and `upload_check`, which reconciles delivered and stored
    files per split. Fails if any delivered image is missing or has a checksum mismatch. The upload is idempotent
    and never deletes files.
    """
    out = Output(spark, output)
    store = read_table(spark, tables, "bucket_objects")
    incoming_files = _load_delivery(store, delivery_prefix, delivery_folder)
    merged = delivery.merge(store, incoming_files)
    manifest = checkpoint(
        dataset.build_manifest(dataset.get_dataset_images(merged), name, version)
    )
    saved_objects, _ = run_concurrently(
        spark,
        lambda: out.save(
            "bucket_objects",
            delivery.with_digest(delivery.with_manifest(merged, manifest)),
        ),
        lambda: out.save_json("manifest", manifest.select("document")),
    )
    for split in out.save(
        "upload_check",
        delivery.reconcile_splits(saved_objects, delivery.with_digest(incoming_files)),
    ).collect():
        if split.source_only or split.differing:
            raise JobError(
                f"Split {split.split}: {split.source_only} files are missing and {split.differing} differ."
            )
        if not split.counts_match:
            logging.getLogger(__name__).info(
                "Split %s: %d files were delivered, and the store has %d.", *split[:3]
            )
    return delivery.upload_actions(store, incoming_files, saved_objects)


def split_reconciliation(
    spark: SparkSession,
    tables: Tables,
    *,
    delivery_prefix: str = delivery.DELIVERY_PREFIX,
    delivery_folder: str | None = None,
) -> DataFrame:
    """Reconcile a delivery against the store for each split, without copying any files."""
    store = read_table(spark, tables, "bucket_objects")
    return delivery.reconcile_splits(
        *map(
            delivery.with_digest,
            (store, _load_delivery(store, delivery_prefix, delivery_folder)),
        )
    )


def _export_and_scan(objects: DataFrame, out: Output) -> DataFrame:
    """Export the dataset's non-empty files to a directory tree, verify the file count, and return a scan of it."""
    non_empty_files = dataset.filter_files_by_prefix(
        objects, dataset.IMAGES_PREFIX
    ).filter(F.length("content") > 0)
    written_count = 0

    def export_files(path: str) -> None:
        nonlocal written_count
        written_count = write_folder(
            repartition_if_small(non_empty_files.select("relative_path", "content")),
            path,
        )

    folder = out.snapshot("processed_images", export_files)
    files = scan_folder(out.spark, folder, escaped=True)
    if files.count() != written_count:
        raise JobError(
            f"{folder} does not list the {written_count} files that were written to it."
        )
    return files


def image_folder_scan(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Recursively scan a directory and return each file's path, size and checksum.

    If `folder` is omitted, export the store's dataset to split and class directories for file-based tools, then
    scan that export.
    """
    if folder:
        files = scan_folder(spark, folder)
    else:
        files = _export_and_scan(
            read_table(spark, tables, "bucket_objects"), Output(spark, output)
        )
    return files.select(
        "relative_path",
        F.length("content").cast("bigint").alias("content_bytes"),
        F.md5("content").alias("content_md5"),
        dataset.has_image_extension(F.col("relative_path")).alias("is_image"),
    )


def dataset_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the images in all splits with their class name and index."""
    return dataset.with_class_index(read_images(spark, tables)).select(
        "object_key", "relative_path", "split", "class_name", "class_idx", "size_bytes"
    )


def class_map(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Index the classes and write `class_indices` (name to index) and `class_names` (index to name) as JSON."""
    out = Output(spark, output)
    classes = dataset.build_class_index(read_images(spark, tables))
    run_concurrently(
        spark,
        lambda: out.save_json(
            "class_indices",
            dataset.build_class_map_json(classes, "class_name", "class_idx"),
        ),
        lambda: out.save_json(
            "class_names",
            dataset.build_class_map_json(classes, "class_idx", "class_name"),
        ),
    )
    return classes.withColumn("display_name", to_display_name(F.col("class_name")))


def integer_label_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the images whose class directory is an integer label, skipping other directories."""
    return dataset.get_numbered_images(
        read_table(spark, tables, "bucket_objects")
    ).select("object_key", "split", "label")


def dataset_manifest(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    name: str = DATASET_NAME,
    version: str = DATASET_VERSION,
) -> DataFrame:
    """Write the dataset's `manifest`, a JSON document of counts, paths and species, then read it back and return it."""
    document = dataset.build_manifest(read_images(spark, tables), name, version).select(
        "document"
    )
    path = Output(spark, output).save_json("manifest", document)
    return spark.read.json(path, dataset.MANIFEST_SCHEMA, mode="FAILFAST").select(
        *(f"statistics.{split}_images" for split in (*dataset.SPLITS, "total")),
        "statistics.num_classes",
        "species",
        "paths",
    )


def split_class_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count images and bytes by split and class, with a subtotal per split and a grand total."""
    return dataset.split_class_counts(read_images(spark, tables))


def class_balance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how evenly images are distributed across classes."""
    return dataset.class_balance(read_images(spark, tables))


def duplicate_content(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find byte-identical duplicate images and report their classes and wasted storage."""
    return dataset.duplicate_content(read_images(spark, tables))


def class_vocabulary_diff(
    spark: SparkSession, tables: Tables, *, model_name: str = CLASSIFIER
) -> DataFrame:
    """Compare each saved classifier's classes and their order with the dataset's."""
    classes = dataset.build_class_index(read_images(spark, tables))
    return dataset.diff_class_vocabularies(
        classifier_files(spark, tables, model_name), classes
    )


def cap_per_class(spark: SparkSession, tables: Tables, *, limit: int = 50) -> DataFrame:
    """Return a balanced sample of the first `limit` images in each class, ordered by key."""
    return sampling.cap_per_class(_read_image_keys(spark, tables), limit)


def stratified_split(
    spark: SparkSession,
    tables: Tables,
    *,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly hold out an exact fraction of each class for validation. Deterministic for a given seed."""
    split = sampling.stratified_split(_read_image_keys(spark, tables), share, seed)
    return split.select("object_key", "class_name", "class_size", "val_size", "subset")


def directory_validation_split(
    spark: SparkSession, tables: Tables, *, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Hold out the first files in each class's training directory for validation, with no random sampling."""
    split = sampling.numbered_leading_split(
        _read_image_keys(spark, tables, "train"), share
    )
    return split.select("object_key", "class_name", "position", "subset")


def epoch_batches(
    spark: SparkSession,
    tables: Tables,
    *,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Reshuffle the training images for each epoch and assign them to batches."""
    batches = sampling.epoch_batches(
        _read_image_keys(spark, tables, "train"), epochs, batch_size, seed
    )
    return batches.select("epoch", "object_key", "class_name", "position", "batch_no")


def augmentation_plan(
    spark: SparkSession, tables: Tables, *, epochs: int = EPOCHS, seed: int = SEED
) -> DataFrame:
    """List the rotation, shift, shear, zoom and flip parameters for each training image and epoch.

    Images held out by `directory_validation_split` are excluded.
    """
    training_subset = sampling.leading_split(
        _read_image_keys(spark, tables, "train")
    ).filter(F.col("subset") == TRAINING)
    return sampling.augmentation_plan(
        training_subset, GEOMETRIC_AUGMENTATION, epochs, seed
    ).drop("brightness", "contrast")
