"""Jobs that compute evaluation metrics from each run's saved raw outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speciesmill.operators import evaluation
from speciesmill.sources.catalog import Tables, read_table


def epoch_accuracy_loss(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute percentage accuracy and batch-averaged loss for each training, validation and test pass."""
    return evaluation.epoch_accuracy_loss(read_table(spark, tables, "sample_outputs"))


def heldout_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute top-1, top-3 and top-5 accuracy and log loss for each validation and test pass."""
    return evaluation.heldout_metrics(read_table(spark, tables, "sample_outputs"))


def confusion_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the confusion matrix on each run's test set."""
    return evaluation.confusion_matrix(read_table(spark, tables, "sample_outputs"))


def class_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute per-class precision, recall and F1 on each run's test set."""
    return evaluation.class_report(read_table(spark, tables, "sample_outputs"))
