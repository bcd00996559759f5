"""Image table readers that partition the data so decoding runs on all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speciesmill.operators.dataset import get_dataset_images
from speciesmill.sources.catalog import Tables, read_table, repartition_if_small


def read_images(
    spark: SparkSession, tables: Tables, split: str | None = None
) -> DataFrame:
    """Read the dataset images from `bucket_objects`, optionally filtered to one split."""
    return get_dataset_images(read_table(spark, tables, "bucket_objects"), split)


def read_image_contents(
    spark: SparkSession, tables: Tables, *columns: str, split: str | None = None
) -> DataFrame:
    """Read `content` and the given columns from the dataset images."""
    return repartition_if_small(
        read_images(spark, tables, split).select(*columns, "content")
    )


def read_upload_contents(
    spark: SparkSession, tables: Tables, *columns: str
) -> DataFrame:
    """Read `content` and the given columns from `uploads`."""
    return repartition_if_small(
        read_table(spark, tables, "uploads").select(*columns, "content")
    )
