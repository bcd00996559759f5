"""Tests for dataset uploads, class maps, splits and shuffles."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from speciesmill.errors import JobError
from speciesmill.functions.grades import to_display_name, to_folder_name
from speciesmill.operators import sampling
from speciesmill.plans import dataset
from speciesmill.sources import folders
from speciesmill.sources.folders import escape_path, unescape_path
from tests import awkward
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    index_by,
    rows,
    using_settings,
    write_tables,
    read_output_rows,
    read_output_lines,
)
from tests.scenes import Scenario, first_fifth_keys


def read_object_contents(spark, output):
    return {
        row["object_key"]: row["content"]
        for row in read_output_rows(spark, output, "bucket_objects")
    }


def test_upload_upserts_objects_and_is_idempotent(spark, awkward_tables, output):
    before = {
        row["object_key"]: row["content"] for row in awkward.TABLES["bucket_objects"]
    }
    actions = index_by(
        "object_key", dataset.dataset_upload(spark, awkward_tables, output)
    )
    after = read_object_contents(spark, output)

    [manifest] = read_output_lines(output, "manifest")
    delivered = {
        key: before[key.replace("datasets", "incoming", 1)]
        for key, row in actions.items()
        if row["action"] != "kept"
    }
    assert after == before | delivered | {"datasets/metadata.json": manifest.encode()}
    assert (
        json.loads(manifest)["statistics"]["total_images"]
        == dataset.dataset_index(spark, output).count()
    )
    reconciled = index_by("split", dataset.split_reconciliation(spark, output))
    assert all(
        row["source_only"] == row["differing"] == 0 for row in reconciled.values()
    )
    assert all(
        row.items() <= reconciled[row["split"]].items()
        for row in read_output_rows(spark, output, "upload_check")
    )

    rerun_result = rows(dataset.dataset_upload(spark, output, output))
    assert {row["action"] for row in rerun_result} == {
        "kept",
        "unchanged",
    } and read_object_contents(spark, output) == after


def test_upload_accepts_directory_tree(spark, empty_tables, tmp_path, output):
    folder = tmp_path / "delivery [1]"
    for name in (
        "processed_images/val/pike/é 1%.png",
        "annotations/all.json",
        "notes.txt",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"x")
    result = index_by(
        "object_key",
        dataset.dataset_upload(
            spark, empty_tables, output, delivery_folder=str(folder)
        ),
    )
    assert set(result) == {
        "datasets/processed_images/val/pike/é 1%.png",
        "datasets/annotations/all.json",
    }
    scanned = index_by(
        "relative_path",
        dataset.image_folder_scan(spark, empty_tables, folder=str(folder)),
    )
    assert [path for path, row in scanned.items() if row["is_image"]] == [
        "processed_images/val/pike/é 1%.png"
    ]


def test_upload_includes_hidden_and_empty_files_with_batched_listing(
    spark, empty_tables, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(folders, "ENTRIES_PER_WALK", 3)
    images = {"_a.png": b"a", ".b.png": b"b", "empty.png": b"", "_deep/.er/c.png": b"c"}
    source_files = {
        f"processed_images/train/pike/{name}": content
        for name, content in images.items()
    } | {"annotations/a": b""}
    for name, content in source_files.items():
        (tmp_path / "delivery" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "delivery" / name).write_bytes(content)
    dataset.dataset_upload(
        spark, empty_tables, output, delivery_folder=str(tmp_path / "delivery")
    )
    assert {
        f"datasets/{name}": content for name, content in source_files.items()
    }.items() <= read_object_contents(spark, output).items()
    listing_df = folders.scan_folder(spark, str(tmp_path / "delivery")).drop("content")
    assert (
        not listing_df.inputFiles()
        and "EvalPython"
        not in listing_df._jdf.queryExecution().executedPlan().toString()
    )


def test_folder_name_round_trips_through_display_name(spark):
    assert (
        spark.range(1)
        .select(to_folder_name(to_display_name(F.lit("silver_bream"))))
        .first()[0]
        == "silver_bream"
    )


@pytest.mark.parametrize("missing", ["processed_images", "annotations"])
def test_upload_rejects_incomplete_delivery(spark, tmp_path, output, missing):
    objects = [
        row
        for row in awkward.TABLES["bucket_objects"]
        if not row["object_key"].startswith(f"incoming/{missing}")
    ]
    with pytest.raises(JobError, match=missing):
        dataset.dataset_upload(
            spark, write_tables(tmp_path, bucket_objects=objects), output
        )
    assert not Path(output).exists()


def test_escaped_keys_are_safe_paths_and_round_trip(spark):
    fragments = F.array(
        *map(
            F.lit,
            [
                "/",
                "/",
                ".",
                "..",
                "_",
                "a",
                "~",
                "!",
                "%2F",
                "+",
                " ",
                "*",
                "é" * 50,
                "._COPYING_",
                "\n",
            ],
        )
    )
    sampled_fragments = (
        F.get(fragments, F.pmod(F.hash("id", F.lit(i)), F.lit(22))) for i in range(8)
    )
    keys_df = (
        spark.range(20_000)
        .select(F.concat_ws("", *sampled_fragments).alias("key"))
        .distinct()
    )
    result = rows(
        keys_df.withColumn("path", escape_path(F.col("key"))).withColumn(
            "back", unescape_path(F.col("path"))
        )
    )

    assert all(row["back"] == row["key"] for row in result)
    paths = {row["path"] for row in result}
    segments = {segment for path in paths for segment in path.split("/")}
    assert all(
        0 < len(segment) < 255
        and segment.isascii()
        and segment[0] not in "._"
        and not segment.endswith("._COPYING_")
        for segment in segments
    )
    assert not paths & {str(parent) for path in paths for parent in Path(path).parents}
    assert (
        spark.range(1).select(escape_path(F.lit("train/pike/a_1.png"))).first()[0]
        == "train/pike/a_1.png"
    )


def test_written_class_maps_are_inverses(spark, awkward_tables, output):
    class_to_idx = {
        row["class_name"]: row["class_idx"]
        for row in rows(dataset.class_map(spark, awkward_tables, output))
    }
    assert list(map(json.loads, read_output_lines(output, "class_indices"))) == [
        class_to_idx
    ]
    assert list(map(json.loads, read_output_lines(output, "class_names"))) == [
        {str(idx): name for name, idx in class_to_idx.items()}
    ]


def test_stratified_split_has_exact_per_class_counts(spark, scene):
    result = index_by("object_key", dataset.stratified_split(spark, scene.tables))
    class_sizes = Counter(image["class_name"] for image in scene.images)
    val_sizes = Counter(
        row["class_name"] for row in result.values() if row["subset"] == "validation"
    )
    assert len(result) == len(scene.images)
    for row in result.values():
        size = class_sizes[row["class_name"]]
        assert row["class_size"] == size
        assert (
            row["val_size"]
            == val_sizes[row["class_name"]]
            == (0 if size == 1 else max(1, round(size / 5)))
        )


def test_stratified_split_depends_on_seed_not_key_order(spark, tables):
    first_mask, second_mask = (
        [
            row["subset"] == "validation"
            for row in rows(
                dataset.stratified_split(spark, tables, seed=seed).orderBy("object_key")
            )
        ]
        for seed in (42, 43)
    )
    correlations = np.corrcoef(
        [first_mask, second_mask, range(len(first_mask))]
    ) - np.eye(3)
    assert np.abs(correlations).max() < 4 / math.sqrt(len(first_mask))


@pytest.mark.parametrize(
    "job", [dataset.stratified_split, dataset.epoch_batches, dataset.augmentation_plan]
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, awkward_tables, tmp_path, job
):
    expected = rows(job(spark, awkward_tables))
    for start in range(3):
        write_tables(
            tmp_path, bucket_objects=awkward.TABLES["bucket_objects"][::-1][start::3]
        )
    with using_settings(spark, CLUSTER_LIKE_CONF):
        assert_rows_equal(rows(job(spark, str(tmp_path))), expected)


def test_split_fractions_are_exact_and_validated(spark):
    images_df = spark.range(100).select(
        F.col("id").cast("string").alias("object_key"),
        F.lit("pike").alias("class_name"),
    )
    for split_fn in (
        sampling.leading_split,
        sampling.numbered_leading_split,
        sampling.random_split,
    ):
        assert split_fn(images_df, 0.29).filter("subset != 'training'").count() == 29
    with pytest.raises(JobError, match="between 0 and 1"):
        sampling.stratified_split(images_df, 20)


def test_each_epoch_is_an_independent_shuffle(spark, scene):
    train_count = sum(image["split"] == "train" for image in scene.images)
    result = rows(
        dataset.epoch_batches(spark, scene.tables).orderBy("epoch", "object_key")
    )
    positions = np.array([row["position"] for row in result]).reshape(10, train_count)
    assert (np.sort(positions) == np.arange(train_count)).all()
    assert all(row["batch_no"] == row["position"] // 32 for row in result)
    assert np.abs(
        np.corrcoef([*positions, range(train_count)]) - np.eye(11)
    ).max() < 5 / math.sqrt(train_count)


def test_augmentation_parameters_are_uniform_and_independent(spark, tables):
    images = Scenario(tables).images
    train_keys = {
        image["object_key"] for image in images if image["split"] == "train"
    } - first_fifth_keys(images)
    result = rows(dataset.augmentation_plan(spark, tables))
    assert sorted((row["object_key"], row["epoch"]) for row in result) == [
        (key, epoch) for key in sorted(train_keys) for epoch in range(10)
    ]

    ranges = {
        "rotation_degrees": (-20, 20),
        "shift_x": (-0.2, 0.2),
        "shift_y": (-0.2, 0.2),
        "shear": (-0.2, 0.2),
        "zoom": (0.8, 1.2),
    }
    normalized = np.array(
        [
            [(row[name] - low) / (high - low) for row in result]
            for name, (low, high) in ranges.items()
        ]
    )
    flips = [row["flip"] for row in result]
    sqrt_n = math.sqrt(len(result))
    assert 0 <= normalized.min() and normalized.max() <= 1
    assert (
        np.abs(np.sort(normalized) - np.linspace(0, 1, len(result))).max() < 2 / sqrt_n
    )
    assert abs(np.mean(flips) - 0.5) < 2 / sqrt_n
    assert np.abs(np.corrcoef([*normalized, flips]) - np.eye(6)).max() < 5 / sqrt_n
