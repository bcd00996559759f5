"""Jobs that decode images for auditing, preprocessing, feature extraction and augmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import JobError
from speciesmill.functions.draws import GEOMETRIC_COLOUR_AUGMENTATION, SEED
from speciesmill.imaging.network import Network
from speciesmill.operators import pictures, sampling
from speciesmill.sources.catalog import Tables, create_small_df
from speciesmill.sources.models import (
    to_model_file_df,
    backbone_files,
    map_broadcast_groups,
    read_backbone,
)
from speciesmill.sources.pictures import read_image_contents, read_upload_contents
from speciesmill.sources.sinks import Output


def image_decode_audit(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Return each dataset image's size and mean colour, and write decode errors to `unreadable_images`."""
    out = Output(spark, output)
    audit = out.save(
        "image_audit",
        pictures.with_image_stats(read_image_contents(spark, tables, "object_key")),
    )
    out.save("unreadable_images", pictures.get_decode_failures(audit))
    return audit.withColumn("problem", F.col("problem").isNull()).withColumnRenamed(
        "problem", "readable"
    )


def image_size_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise the dimensions and file sizes of readable images, per class and overall."""
    return pictures.size_stats(read_image_contents(spark, tables, "class_name"))


def preprocess_images(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resize and normalise each readable upload to match each backbone's input format."""
    uploads = read_upload_contents(spark, tables, "upload_id")

    def prepare_inputs(networks: list[Network]) -> DataFrame:
        backbones = pictures.networks_by_column(networks)
        return pictures.unpivot_network_outputs(
            pictures.with_model_inputs(uploads, backbones), backbones, "pixels"
        )

    return pictures.filter_readable(
        map_broadcast_groups(backbone_files(spark, tables), prepare_inputs)
    )


def import_backbone(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    name: str,
    onnx_file: str,
    image_size: int = 224,
    scaling: str = "signed",
) -> DataFrame:
    """Add a pretrained ONNX model, exported without its classification head, to `model_files` as a frozen backbone.

    The graph must accept float images, channels-first or channels-last, with "unit", "signed" or "standard" scaling.
    Feature map outputs are reduced by global average pooling. The model is run once on import as a smoke test.
    Training jobs can then select the backbone by name, and it is bundled with every model built on it.
    """
    backbone = read_backbone(spark, onnx_file, name, image_size, scaling)
    summary = {"model_uri": backbone.uri, "features": backbone.width}
    model_files = Output(spark, output).continued(tables, "model_files")
    if not model_files.read().filter(F.col("model_uri") == backbone.uri).isEmpty():
        raise JobError(f"There is a backbone called {name} already.")
    model_files.append_new(to_model_file_df(spark, backbone), ["model_uri"])
    return create_small_df(spark, [summary], "model_uri string, features int")


def backbone_features(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Extract features from the dataset with all frozen backbones in a single pass.

    Writes `backbone_features`, partitioned by backbone and split. Unreadable images are written with a null
    `model_uri` and are also listed in `unreadable_images`.
    """
    out = Output(spark, output)
    images = read_image_contents(spark, tables, "object_key", "split", "class_name")

    def extract_features(networks: list[Network]) -> DataFrame:
        backbones = pictures.networks_by_column(networks)
        return pictures.unpivot_network_outputs(
            pictures.with_model_outputs(images, backbones), backbones, "features"
        )

    features = map_broadcast_groups(backbone_files(spark, tables), extract_features)
    saved_features = out.save(
        "backbone_features", features, partition_by=["model_uri", "split"]
    )
    out.save(
        "unreadable_images",
        pictures.get_decode_failures(
            saved_features.filter(F.col("model_uri").isNull())
        ).distinct(),
    )
    return saved_features.filter(F.col("model_uri").isNotNull()).select(
        "object_key", "model_uri", "split", "class_name", "features"
    )


def augmented_images(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    variants: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Generate rotated, shifted, zoomed, sheared, flipped and colour-jittered variants of the training images.

    Writes the variants to `augmented_images` as PNGs and returns their parameters and checksums. Images held out by
    `directory_validation_split` are excluded to prevent validation data from leaking into training.
    """
    train_images = read_image_contents(
        spark, tables, "object_key", "class_name", split="train"
    )
    training_subset = (
        sampling.leading_split(train_images)
        .filter(F.col("subset") == sampling.TRAINING)
        .drop("subset")
    )
    augmented = pictures.augmented_variants(
        training_subset, GEOMETRIC_COLOUR_AUGMENTATION, variants, seed
    )
    saved_images = Output(spark, output).save("augmented_images", augmented)
    metadata_cols = {
        "content_bytes": F.length("content").cast("bigint"),
        "content_md5": F.md5("content"),
    }
    return saved_images.withColumns(metadata_cols).drop("content")
