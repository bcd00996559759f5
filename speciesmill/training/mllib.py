"""Models trained with MLlib's built-in estimators."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.errors import JobError
from speciesmill.functions.scores import texts
from speciesmill.imaging.network import Layer, Network
from speciesmill.operators.evaluation import class_report_by_name
from speciesmill.operators.sampling import TEST, TRAINING
from speciesmill.session import checkpoint
from speciesmill.sources.catalog import create_small_df
from speciesmill.training.examples import Examples, feature_column_name
from speciesmill.training.steps import (
    Dataset,
    log_backbone_params,
    log_dataset_info,
    prepare_examples,
)
from speciesmill.training.tracking import Run, Tracker

LAYER_SCHEMA = "class_name string, images bigint, weights array<double>, bias double, objective double"
MAX_ITERATIONS = 1000


def _feature_vector(backbone: Network) -> Column:
    return array_to_vector(F.col(feature_column_name(backbone))).alias("features")


def _prepare_run(
    tracker: Tracker, run: Run, dataset: Dataset, backbone: Network
) -> Examples:
    log_backbone_params(run, backbone)
    tracker.start(run.run_id, [run])
    examples = prepare_examples(tracker, run.run_id, dataset, [backbone])
    log_dataset_info(run, examples)
    return examples


def _get_training_data(examples: Examples, backbone: Network) -> DataFrame:
    """Return the training subset partitioned and sorted by key, so that a seeded fit is reproducible."""
    label = (F.array_position(texts(examples.classes), F.col("class_name")) - 1).cast(
        "double"
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(examples.classes))}
    }
    return checkpoint(
        examples.sharded(
            TRAINING, examples.partitions(TRAINING), feature_column_name(backbone)
        )
        .sortWithinPartitions("object_key")
        .select(
            _feature_vector(backbone), label.alias("label", metadata=label_metadata)
        )
    )


def fit_softmax(
    tracker: Tracker,
    run: Run,
    dataset: Dataset,
    backbone: Network,
    l2_penalty: float,
    tolerance: float,
) -> None:
    """Minimise mean cross-entropy plus `l2_penalty` times the squared weights; save the model and the `layer` table."""
    run.params.update(optimizer="L-BFGS", penalty=l2_penalty, tolerance=tolerance)
    examples = _prepare_run(tracker, run, dataset, backbone)
    if len(examples.classes) == 1:
        # MLlib would fit an infinite intercept for a single class.
        weights, biases, objectives = np.zeros((1, backbone.width)), np.zeros(1), [0.0]
    else:
        estimator = LogisticRegression(
            family="multinomial",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(_get_training_data(examples, backbone))
        weights, biases = (
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
        )
        objectives = model.summary.objectiveHistory

    for iteration, objective in enumerate(objectives):
        run.measure({"objective": objective}, iteration)
    tracker.save_model(
        run, backbone.with_head([Layer(weights, biases, "softmax")], examples.classes)
    )
    rows = (
        {
            "class_name": name,
            "images": size,
            "weights": coefficients,
            "bias": bias,
            "objective": objectives[-1],
        }
        for name, size, coefficients, bias in zip(
            examples.classes, examples.class_sizes, weights.tolist(), biases
        )
    )
    tracker.save_table(
        run.run_id, "layer", create_small_df(tracker.spark, rows, LAYER_SCHEMA)
    )


def fit_and_evaluate_forest(
    tracker: Tracker,
    run: Run,
    dataset: Dataset,
    backbone: Network,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> None:
    """Train, save and reload a random forest, write its predictions to `verdicts`, and log test metrics on the run."""
    run.params.update(
        model_type="RandomForest", trees=num_trees, max_depth=max_depth, seed=seed
    )
    examples = _prepare_run(tracker, run, dataset, backbone)
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    model = estimator.fit(_get_training_data(examples, backbone))

    importances = model.featureImportances.toArray().tolist()
    tracker.save_json(
        run.run_id,
        "feature_importances",
        {f"feature_{i}": value for i, value in enumerate(importances)},
    )
    tracker.save_class_map(run.run_id, examples.classes)
    reloaded_model = RandomForestClassificationModel.load(
        tracker.save(run.run_id, "model", model.save)
    )

    df = examples.rows.select(
        "object_key", "class_name", "subset", _feature_vector(backbone)
    )
    for column, forest in (
        ("before_saving", model),
        ("predicted_class", reloaded_model),
    ):
        output_params = {
            forest.predictionCol: column,
            forest.rawPredictionCol: "",
            forest.probabilityCol: "",
        }
        predicted_class = F.get(texts(examples.classes), F.col(column).cast("int"))
        df = forest.transform(df, output_params).withColumn(column, predicted_class)
    predictions_df = tracker.save_table(run.run_id, "verdicts", df.drop("features"))
    for mismatch in predictions_df.filter(
        F.col("before_saving") != F.col("predicted_class")
    ).take(1):
        raise JobError(
            f"The forest predicts differently for {mismatch.object_key} after being saved and loaded."
        )

    report_df = class_report_by_name(
        predictions_df.filter(F.col("subset") == TEST), "subset", "predicted_class"
    )
    metrics_df = report_df.agg(
        (F.sum("correct") / F.sum("support")).alias("accuracy"),
        F.max("weighted_f1").alias("weighted_f1"),
        F.max("macro_f1").alias("macro_f1"),
    )
    run.measure(metrics_df.first().asDict())
