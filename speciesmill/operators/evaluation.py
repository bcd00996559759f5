"""Accuracy, loss and confusion matrices computed from the raw logits saved by each run.

An output is valid if all its logits are finite and its label is an index into them. A pass is one phase of one
epoch of one run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speciesmill.functions.numbers import is_finite, ratio_or_zero, fraction_where
from speciesmill.functions.scores import (
    PROBABILITY_FLOOR,
    argmax_class,
    count_higher_scores,
    cross_entropy,
)

PASS_KEYS = ["run_id", "phase", "epoch"]


def _with_sample_metrics(outputs: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns per output, which may include `predicted`, `correct`, `loss` and `classes_above`.

    These four metrics are null for invalid outputs. They are computed before deduplication,
    so the logit arrays are never shuffled.
    """
    logits = F.col("logits")
    label = F.col("label")
    label_logit = F.col("own")
    is_valid = label_logit.isNotNull()
    # Emit these two values through a generator so they are evaluated once per row, not once per logit.
    logit_stats = F.struct(
        F.when(F.forall(logits, is_finite), F.get(logits, label))
        .cast("double")
        .alias("own"),
        F.array_max(logits).cast("double").alias("greatest"),
    )
    metrics = {
        "predicted": F.when(is_valid, argmax_class(logits)),
        "correct": F.when(is_valid, argmax_class(logits) == label),
        "loss": F.when(is_valid, cross_entropy(logits, label_logit, F.col("greatest"))),
        "classes_above": F.when(is_valid, count_higher_scores(logits, label_logit)),
    }
    return (
        outputs.select("*", F.inline(F.array(logit_stats)))
        .withColumns(metrics)
        .select("output_id", *columns)
        .distinct()
    )


def epoch_accuracy_loss(outputs: DataFrame) -> DataFrame:
    """Compute percent accuracy and the mean of batch mean losses per pass. Both are zero if no output is valid."""
    batch_metrics = (
        _with_sample_metrics(outputs, *PASS_KEYS, "batch_no", "correct", "loss")
        .groupBy(*PASS_KEYS, "batch_no")
        .agg(
            F.count("loss").alias("samples"),
            F.count_if("correct").alias("correct"),
            F.avg("loss").alias("loss"),
        )
    )
    return batch_metrics.groupBy(*PASS_KEYS).agg(
        F.sum("samples").alias("samples"),
        F.count("loss").alias("batches"),
        ratio_or_zero(100.0 * F.sum("correct"), F.sum("samples")).alias(
            "accuracy_percent"
        ),
        F.coalesce(F.avg("loss"), F.lit(0.0)).alias("loss"),
    )


def heldout_metrics(outputs: DataFrame) -> DataFrame:
    """Compute accuracy, top-3 and top-5 accuracy (ties count as correct) and clipped log loss per val or test pass."""
    return (
        _with_sample_metrics(
            outputs.filter(F.col("phase").isin("val", "test")),
            *PASS_KEYS,
            "correct",
            "loss",
            "classes_above",
        )
        .dropna(subset="correct")
        .groupBy(*PASS_KEYS)
        .agg(
            F.count("*").alias("samples"),
            fraction_where(F.col("correct")).alias("accuracy"),
            *(
                fraction_where(F.col("classes_above") < k).alias(f"top{k}_accuracy")
                for k in (3, 5)
            ),
            F.avg(F.least("loss", F.lit(-math.log(PROBABILITY_FLOOR)))).alias(
                "log_loss"
            ),
        )
    )


def _confusion_counts(outputs: DataFrame) -> DataFrame:
    """Return the non-zero cells of each run's test confusion matrix. The class count bounds the rows per run."""
    predictions = _with_sample_metrics(
        outputs.filter(F.col("phase") == "test"), "run_id", "label", "predicted"
    )
    return (
        predictions.dropna(subset="predicted")
        .groupBy("run_id", "label", "predicted")
        .agg(F.count("*").alias("samples"))
    )


def confusion_matrix(outputs: DataFrame) -> DataFrame:
    label_total = F.sum("samples").over(Window.partitionBy("run_id", "label"))
    return _confusion_counts(outputs).withColumn(
        "share_of_label", F.col("samples") / label_total
    )


def class_report(outputs: DataFrame) -> DataFrame:
    return _report(_confusion_counts(outputs), "run_id")


def class_report_by_name(
    predictions: DataFrame, group_col: str, prediction_col: str
) -> DataFrame:
    """Build a classification report from the true `class_name` and the predicted name in `prediction_col`."""
    confusion_counts = (
        predictions.groupBy(group_col, "class_name", prediction_col)
        .count()
        .toDF(group_col, "label", "predicted", "samples")
    )
    return _report(confusion_counts, group_col).withColumnRenamed(
        "class_id", "class_name"
    )


def _report(confusion_counts: DataFrame, group_col: str) -> DataFrame:
    """Compute precision, recall and F1 per group and class, plus each group's macro and weighted F1."""
    label = F.col("label")
    predicted = F.col("predicted")
    class_id = F.col("class_id")
    conditions = {
        "support": label == class_id,
        "predicted": predicted == class_id,
        "correct": label == predicted,
    }
    support = F.col("support")
    correct = F.col("correct")
    group_window = Window.partitionBy(group_col)
    return (
        confusion_counts.withColumn(
            "class_id", F.explode(F.array_distinct(F.array(label, predicted)))
        )
        .groupBy(group_col, "class_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("samples")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("precision", ratio_or_zero(correct, predicted))
        .withColumn("recall", ratio_or_zero(correct, support))
        .withColumn("f1", ratio_or_zero(2 * correct, support + predicted))
        .withColumn("macro_f1", F.avg("f1").over(group_window))
        .withColumn(
            "weighted_f1",
            F.sum(F.col("f1") * support).over(group_window)
            / F.sum(support).over(group_window),
        )
    )
