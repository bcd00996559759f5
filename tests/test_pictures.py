"""Test the image decoding jobs against plain Python reference implementations."""

from collections import Counter
from hashlib import md5

import numpy as np
import pyarrow as pa

from speciesmill.imaging.codec import decode_rgb
from speciesmill.imaging.network import Network
from speciesmill.imaging.pixels import augment
from speciesmill.operators.pictures import map_images
from speciesmill.plans import pictures
from tests import awkward
from tests.brute_force import network_input, network_output
from tests.helpers import assert_rows_equal, frame, rows, read_output_rows
from tests.scenes import first_fifth_keys, pixels


def unreadable_keys(scene):
    return sorted(
        image["object_key"]
        for image in scene.images
        if pixels(image["content"]) is None
    )


def test_decode_audit(spark, scene, output):
    def build_expected_row(image):
        rgb = pixels(image["content"])
        stats = (
            [None] * 5
            if rgb is None
            else [len(rgb[0]), len(rgb), *rgb.mean(axis=(0, 1)).tolist()]
        )
        columns = ("width", "height", "mean_red", "mean_green", "mean_blue")
        return {
            "object_key": image["object_key"],
            "readable": rgb is not None,
            **dict(zip(columns, stats)),
        }

    assert_rows_equal(
        rows(pictures.image_decode_audit(spark, scene.tables, output)),
        list(map(build_expected_row, scene.images)),
    )
    quarantined_rows = read_output_rows(spark, output, "unreadable_images")
    assert sorted(row["object_key"] for row in quarantined_rows) == unreadable_keys(
        scene
    )
    assert {row["reason"] for row in quarantined_rows} == {
        "empty",
        "truncated",
        "unknown_format",
    }


def test_size_stats(spark, scene):
    def compute_expected_stats(class_name):
        images = [
            image
            for image in scene.readable_images
            if class_name in (None, image["class_name"])
        ]
        stats = {"class_name": class_name, "images": len(images)}
        for dimension, axis in (("width", 1), ("height", 0)):
            lengths = [image["rgb"].shape[axis] for image in images]
            stats |= {
                f"min_{dimension}": min(lengths),
                f"max_{dimension}": max(lengths),
                f"avg_{dimension}": sum(lengths) / len(lengths),
            }
        return stats | {
            "avg_bytes": sum(len(image["content"]) for image in images) / len(images)
        }

    classes = {None, *(image["class_name"] for image in scene.readable_images)}
    assert_rows_equal(
        rows(pictures.image_size_stats(spark, scene.tables)),
        list(map(compute_expected_stats, classes)),
    )


def test_preprocessing(spark, scene):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "model_uri": uri,
            "pixels": network_input(upload["rgb"], model),
        }
        for upload in scene.readable_uploads
        for uri, model in scene.backbones.items()
    ]
    assert_rows_equal(rows(pictures.preprocess_images(spark, scene.tables)), expected)


def test_backbone_features(spark, scene, output):
    expected = [
        {
            "object_key": image["object_key"],
            "model_uri": uri,
            "split": image["split"],
            "class_name": image["class_name"],
        }
        | {"features": network_output(image["rgb"], model)}
        for image in scene.readable_images
        for uri, model in scene.backbones.items()
    ]
    assert_rows_equal(
        rows(pictures.backbone_features(spark, scene.tables, output)), expected
    )
    assert sorted(
        row["object_key"]
        for row in read_output_rows(spark, output, "unreadable_images")
    ) == unreadable_keys(scene)
    partition_df = spark.read.parquet(
        f"{output}/backbone_features.parquet/snapshot=1/model_uri=*small/split=val"
    )
    assert partition_df.count() == sum(
        image["split"] == "val" for image in scene.readable_images
    )


def test_augmented_images_are_reproducible_from_recorded_parameters(
    spark, scene, output
):
    validation_keys = first_fifth_keys(scene.images)
    originals = {
        image["object_key"]: image["rgb"]
        for image in scene.readable_images
        if image["split"] == "train" and image["object_key"] not in validation_keys
    }
    result = rows(pictures.augmented_images(spark, scene.tables, output, variants=3))
    assert sorted((row["object_key"], row["variant"]) for row in result) == [
        (key, n) for key in sorted(originals) for n in range(3)
    ]

    stored_rows = read_output_rows(spark, output, "augmented_images")
    assert Counter(md5(row["content"]).hexdigest() for row in stored_rows) == Counter(
        row["content_md5"] for row in result
    )
    num_changed = 0
    for row in stored_rows:
        original = originals[row["object_key"]]
        params = {
            name: np.array([value])
            for name, value in row.items()
            if isinstance(value, (float, bool))
        }
        assert np.array_equal(
            decode_rgb(row["content"]), augment(original[None], params)[0]
        )
        num_changed += not np.array_equal(decode_rgb(row["content"]), original)
    assert num_changed > 0.95 * len(stored_rows)


def test_large_network_input_reduces_batch_size(spark):
    def get_batch_sizes(decoded):
        return [pa.array([len(decoded.pictures)] * len(decoded.pictures))]

    uploads_df = frame(
        spark, "uploads", [{"content": content} for content in awkward.PICTURES]
    ).coalesce(1)
    for size, expected in ((8, len(awkward.PICTURES)), (224, 19)):
        batch_sizes_df = map_images(
            uploads_df,
            get_batch_sizes,
            {"together": "bigint"},
            [Network("", "", 1, size, "unit", ())],
        )
        assert max(row["together"] for row in rows(batch_sizes_df)) == expected


def test_empty_input_returns_no_rows(spark, empty_tables):
    jobs = (
        pictures.image_decode_audit,
        pictures.image_size_stats,
        pictures.preprocess_images,
    )
    for job in (*jobs, pictures.backbone_features, pictures.augmented_images):
        assert rows(job(spark, empty_tables)) == []
