"""Model training jobs.

Each job logs its run to the tracking store in its output folder and registers its model under the experiment name.
Run IDs are derived from the stored images, backbone weights and settings, which makes jobs idempotent: a rerun with
the same output folder resumes after the last completed epoch and does not repeat training or registration.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import EmptyDatasetError, JobError
from speciesmill.functions.draws import (
    GEOMETRIC_AUGMENTATION,
    SEED,
    ROTATION_COLOUR_AUGMENTATION,
)
from speciesmill.functions.scores import texts
from speciesmill.operators import sampling, sweeps
from speciesmill.operators.dataset import get_numbered_images
from speciesmill.operators.joins import broadcast_if_small
from speciesmill.operators.registry import PRODUCTION, STAGING, UNSTAGED
from speciesmill.operators.releases import STAGING_ACCURACY_THRESHOLD
from speciesmill.operators.runs import (
    CURVE_METRICS,
    curves,
    hyperparameters,
    pivot_last_values,
    param,
    is_successful,
)
from speciesmill.operators.sampling import (
    BATCH_SIZE,
    EPOCHS,
    TEST,
    TRAINING,
    VALIDATION,
)
from speciesmill.operators.schedules import (
    HALVING_RULE,
    EARLY_STOPPING_PATIENCE,
    TENTH_RULE,
)
from speciesmill.sources.catalog import Tables, read_table, create_small_df
from speciesmill.sources.models import (
    CLASSIFIER,
    load_backbone,
    load_backbones,
    load_served_model,
    read_backbone,
)
from speciesmill.sources.pictures import read_images
from speciesmill.sources.sinks import Output
from speciesmill.training import mllib, steps
from speciesmill.training.examples import feature_column_name, is_scaling_only
from speciesmill.training.fit import (
    NUM_SHARDS,
    Recipe,
    Settings,
    highest_accuracy,
    lowest_loss,
)
from speciesmill.training.search import search
from speciesmill.training.steps import Dataset
from speciesmill.training.tracking import Run, Tracker, compute_deterministic_id


def _version_columns(version: Row) -> list[Column]:
    return [
        F.lit(version.model_version).cast("bigint").alias("model_version"),
        F.lit(version.stage).alias("stage"),
    ]


def train_and_promote(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    experiment: str = CLASSIFIER,
    backbone: str = "small",
    settings: Settings = Settings(),
    per_class: int | None = None,
) -> DataFrame:
    """Fit a softmax layer on a frozen backbone and promote the model to Production. This is the main training job.

    Holds out 20% of each class for validation and archives previous Production versions. Returns the saved model's
    prediction for every readable dataset image. For a quick, balanced run, set `per_class` to use only the first N
    images of each class.
    """
    tracker = Tracker(Output(spark, output))
    images = read_images(spark, tables)
    if per_class is not None:
        selected_keys = sampling.cap_per_class(
            images.select("object_key", "class_name"), per_class
        ).select("object_key")
        images = images.join(
            broadcast_if_small(selected_keys), "object_key", "left_semi"
        )
    dataset = Dataset.stratified(images, settings.seed)
    head_config = Recipe(load_backbone(spark, tables, backbone), settings.learning_rate)
    run = Run(
        compute_deterministic_id(
            images, "training", experiment, head_config.backbone.digest, settings
        ),
        experiment,
        "training",
    )
    steps.train(tracker, run, dataset, head_config, settings)

    final_metrics = steps.load_final_metrics(tracker, run.run_id)
    version = steps.register(
        tracker, tables, run.run_id, backbone, final_metrics, PRODUCTION
    )
    accuracy = (
        F.lit(final_metrics.final_val_accuracy).cast("double").alias("val_accuracy")
    )
    return tracker.read_table(run.run_id, "verdicts").select(
        "object_key",
        "class_name",
        "subset",
        "predicted_class",
        "confidence",
        accuracy,
        *_version_columns(version),
    )


def train_staged_model(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    experiment: str = CLASSIFIER,
    backbone: str = "medium",
    settings: Settings = Settings(),
    bar: float = STAGING_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Train a head with two hidden layers on augmented images; promote to Staging if validation accuracy exceeds `bar`.

    The first 20% of each class's training folder is the validation set, used for learning rate scheduling and early
    stopping. The test split is used only for evaluation. Returns the saved model's predictions for the validation and
    test images.
    """

    def assign_subsets(images: DataFrame) -> DataFrame:
        is_test = F.col("split") == "test"
        test_images = images.filter(is_test).withColumn("subset", F.lit(TEST))
        return sampling.leading_split(images.filter(~is_test)).unionByName(test_images)

    tracker = Tracker(Output(spark, output))
    images = read_images(spark, tables).filter(F.col("split") != "val")
    head_config = Recipe(
        load_backbone(spark, tables, backbone),
        settings.learning_rate,
        hidden=(512, 256),
        dropout=(0.0, 0.5, 0.3),
        plateau=HALVING_RULE,
        merit=lowest_loss,
        patience=EARLY_STOPPING_PATIENCE,
    )
    run = Run(
        compute_deterministic_id(
            images, "staged", experiment, head_config.backbone.digest, settings
        ),
        experiment,
        "staged",
    )
    steps.train(
        tracker,
        run,
        Dataset(images, assign_subsets, augmentation=GEOMETRIC_AUGMENTATION),
        head_config,
        settings,
    )

    final_metrics = steps.load_final_metrics(tracker, run.run_id)
    stage = STAGING if (final_metrics.final_val_accuracy or 0.0) > bar else UNSTAGED
    version = steps.register(
        tracker, tables, run.run_id, backbone, final_metrics, stage
    )
    accuracy = F.when(F.col("subset") == TEST, final_metrics.test_accuracy).otherwise(
        final_metrics.final_val_accuracy
    )
    return (
        tracker.read_table(run.run_id, "verdicts")
        .filter(F.col("subset") != TRAINING)
        .withColumn("accuracy", accuracy.cast("double"))
        .select(
            "object_key",
            "subset",
            "class_name",
            "predicted_class",
            "confidence",
            "accuracy",
            *_version_columns(version),
        )
    )


def train_best_checkpoint(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    experiment: str = "numbered-classifier",
    backbone: str = "large",
    settings: Settings = Settings(epochs=20),
) -> DataFrame:
    """Train on the dataset with integer class folders, validate after each epoch, and save the best epoch's model.

    Training images are reshuffled and augmented every epoch, and the learning rate is divided by 10 on a plateau.
    Returns the logged metric history, with accuracies as percentages.
    """
    tracker = Tracker(Output(spark, output))
    numbered_images = get_numbered_images(read_table(spark, tables, "bucket_objects"))
    images = numbered_images.withColumn("class_name", F.col("label").cast("string"))
    subset = F.when(F.col("split") == "train", TRAINING).otherwise(VALIDATION)
    dataset = Dataset(
        images,
        lambda df: df.withColumn("subset", subset),
        (TRAINING, VALIDATION),
        ROTATION_COLOUR_AUGMENTATION,
    )
    frozen_backbone = load_backbone(spark, tables, backbone)
    head_config = Recipe(
        frozen_backbone,
        settings.learning_rate,
        dropout=(0.0,),
        plateau=TENTH_RULE,
        merit=highest_accuracy,
    )
    run = Run(
        compute_deterministic_id(
            images, "checkpointed", experiment, frozen_backbone.digest, settings
        ),
        experiment,
        "checkpointed",
    )
    steps.train(tracker, run, dataset, head_config, settings, percent=True)

    sample_count_names = ("train_samples", "val_samples")
    param_cols = (
        param(name).alias(name) for name in (*sample_count_names, "kept_epoch")
    )
    logged_params = tracker.runs.read(run.run_id).select(*param_cols).first()
    return curves(
        tracker.logged_metrics(run.run_id), *CURVE_METRICS, "learning_rate"
    ).select(
        F.col("step").cast("int").alias("epoch"),
        *(
            F.lit(logged_params[name]).cast("bigint").alias(name)
            for name in sample_count_names
        ),
        *CURVE_METRICS,
        "learning_rate",
        (F.col("step") == int(logged_params.kept_epoch)).alias("is_best"),
    )


def train_pooled_backbone(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    onnx_file: str,
    image_size: int = 224,
    scaling: str = "signed",
    experiment: str = "pooled-classifier",
    settings: Settings = Settings(),
) -> DataFrame:
    """Train a softmax layer on the pooled features of a headless convolutional network (transfer learning).

    The ONNX graph outputs a channels-first or channels-last feature map, which is reduced by global average pooling.
    The layer is fitted on the train split, the earliest epoch with the highest val accuracy is selected, and the test
    split has no effect on the model. The graph and layer are saved as one model. Returns the features and the saved
    model's prediction for every readable image.
    """
    tracker = Tracker(Output(spark, output))
    frozen_backbone = read_backbone(spark, onnx_file, "pooled", image_size, scaling)
    dataset = Dataset.by_split(read_images(spark, tables))
    run = Run(
        compute_deterministic_id(
            dataset.images, "pooled", experiment, frozen_backbone.digest, settings
        ),
        experiment,
        "pooled",
    )
    steps.train(
        tracker,
        run,
        dataset,
        Recipe(frozen_backbone, settings.learning_rate, merit=highest_accuracy),
        settings,
    )

    features = tracker.read_table(run.run_id, "features").select(
        "object_key", F.col(feature_column_name(frozen_backbone)).alias("features")
    )
    predictions = tracker.read_table(run.run_id, "verdicts").join(
        features, "object_key"
    )
    return predictions.select(
        "object_key", "split", "class_name", "features", "predicted_class", "confidence"
    )


def fine_tune_served_model(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    model_name: str = CLASSIFIER,
    settings: Settings = Settings(),
    bar: float = STAGING_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Fine-tune the served model and register the result; promote to Staging if validation accuracy exceeds `bar`.

    All layers are trained, on the train split only, while any ONNX backbone stays frozen. Images of classes unknown to
    the model are listed in the run's `unknown_class_images`. For every other readable image, returns the predicted
    class and the true class's probability before and after fine-tuning.
    """
    tracker = Tracker(Output(spark, output))
    served_model = load_served_model(spark, tables, model_name)
    if [layer.activation for layer in served_model.layers] != ["relu"] * (
        len(served_model.layers) - 1
    ) + ["softmax"]:
        raise JobError(
            "Only a model of ReLU layers under one softmax layer can be trained further."
        )
    images = read_images(spark, tables)
    is_known_class = F.array_contains(texts(served_model.classes), F.col("class_name"))
    dataset = Dataset.by_split(images.filter(is_known_class), served_model.classes)
    frozen_backbone = replace(served_model, layers=())
    dataset = replace(dataset, keep_pixels=is_scaling_only(frozen_backbone))
    run_id = compute_deterministic_id(
        images,
        "tuning",
        model_name,
        served_model.version,
        served_model.digest,
        settings,
        dataset.keep_pixels,
    )
    run = Run(run_id, model_name, "tuning")
    run.params.update(base_version=served_model.version)
    tracker.save_table(
        run.run_id,
        "unknown_class_images",
        images.filter(~is_known_class).select("object_key", "class_name"),
    )
    head_config = Recipe(
        frozen_backbone,
        settings.learning_rate,
        dropout=(0.0,) * len(served_model.layers),
        start=served_model.layers,
    )
    steps.train(tracker, run, dataset, head_config, settings)

    final_metrics = steps.load_final_metrics(tracker, run.run_id)
    stage = STAGING if (final_metrics.final_val_accuracy or 0.0) > bar else UNSTAGED
    version = steps.register(
        tracker, tables, run.run_id, served_model.uri, final_metrics, stage
    )

    def read_predictions(table: str, suffix: str) -> DataFrame:
        column_aliases = {
            "predicted_class": f"predicted_{suffix}",
            "own_probability": f"probability_{suffix}",
        }
        return (
            tracker.read_table(run.run_id, table)
            .select(*join_keys, *column_aliases)
            .withColumnsRenamed(column_aliases)
        )

    join_keys = ["object_key", "split", "class_name"]
    comparison = read_predictions("starting_verdicts", "before").join(
        read_predictions("verdicts", "after"), join_keys
    )
    comparison_cols = (
        f"{name}_{suffix}"
        for name in ("predicted", "probability")
        for suffix in ("before", "after")
    )
    base_version = F.lit(served_model.version).cast("bigint").alias("base_version")
    return comparison.select(
        *join_keys, *comparison_cols, base_version, *_version_columns(version)
    )


def grid_search_training(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    experiment: str = "grid-search",
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    shards: int = NUM_SHARDS,
    backbones: tuple[str, ...] = sweeps.BACKBONES,
    learning_rates: tuple[float, ...] = sweeps.LEARNING_RATES,
    dropouts: tuple[float, ...] = sweeps.DROPOUTS,
) -> DataFrame:
    """Train a softmax layer for every combination of backbone, learning rate and dropout, and save the best.

    All trials share one split, one decoding of the pictures and each epoch's pass over the data. Each is logged as a
    run of one sweep; one that fails is logged with its error. Writes and returns the `leaderboard`.
    """
    tracker = Tracker(Output(spark, output))
    settings = Settings(epochs, batch_size, seed=seed, shards=shards)
    trials = sweeps.build_param_grid(backbones, learning_rates, dropouts)
    dataset = Dataset.stratified(read_images(spark, tables), seed)
    frozen_backbones = load_backbones(spark, tables, backbones)
    digests = [backbone.digest for backbone in frozen_backbones]
    sweep = Run(
        f"sweep-{compute_deterministic_id(dataset.images, experiment, digests, settings, trials)}",
        experiment,
        "sweep",
    )
    if not tracker.runs.has(sweep.run_id):
        with tracker.attempt(sweep):
            runs = search(tracker, sweep, dataset, trials, frozen_backbones, settings)
        tracker.log(sweep.run_id, runs)

    metric_aliases = {
        "final_train_accuracy": "train_accuracy",
        "final_val_accuracy": "val_accuracy",
        "final_val_loss": "val_loss",
    }
    best_run_id = (
        tracker.tags.read(sweep.run_id)
        .filter(F.col("tag_key") == sweeps.WINNER_TAG)
        .select("run_id")
        .scalar()
    )
    final_metrics = pivot_last_values(
        tracker.metrics.read(sweep.run_id), *metric_aliases
    )
    runs_with_metrics = tracker.runs.read(sweep.run_id).join(
        final_metrics, "run_id", "left"
    )
    leaderboard = runs_with_metrics.select(
        param("trial").cast("int").alias("trial"),
        *hyperparameters(),
        *(
            param(name).cast("bigint").alias(name)
            for name in ("train_samples", "val_samples")
        ),
        F.when(is_successful(), "finished").otherwise("failed").alias("status"),
        *metric_aliases,
        F.col("run_id").eqNullSafe(best_run_id).alias("is_winner"),
    )
    return tracker.output.save(
        "leaderboard",
        leaderboard.withColumnsRenamed({"base_model": "backbone", **metric_aliases}),
    )


def fit_softmax_head(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    experiment: str = "softmax-head",
    backbone: str = "small",
    penalty: float = 0.005,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit the classifier layer to convergence on the train split's frozen features, and return its weights per class.

    The objective is the mean cross-entropy plus `penalty` times the sum of squared weights (L2 regularisation).
    `tolerance` is the convergence tolerance of the MLlib solver.
    """
    tracker = Tracker(Output(spark, output))
    frozen_backbone = load_backbone(spark, tables, backbone)
    images = read_images(spark, tables, "train")
    run = Run(
        compute_deterministic_id(
            images, "softmax", experiment, frozen_backbone.digest, penalty, tolerance
        ),
        experiment,
        "softmax",
    )
    dataset = Dataset(images, lambda df: df.withColumn("subset", F.lit(TRAINING)))
    if not tracker.runs.has(run.run_id):
        try:
            with tracker.attempt(run):
                mllib.fit_softmax(
                    tracker, run, dataset, frozen_backbone, penalty, tolerance
                )
        except EmptyDatasetError:
            return create_small_df(spark, [], mllib.LAYER_SCHEMA)
        tracker.log(run.run_id, [run])
    return tracker.read_table(run.run_id, "layer")


def forest_smoke_test(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    experiment: str = "smoke-test",
    backbone: str = "small",
    trees: int = 100,
    depth: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Smoke-test tracking and model storage end to end: train a random forest, save it, reload it and predict.

    A random 20% of the images is held out for testing. The job fails if the reloaded model's prediction differs from
    the original model's for any image.
    """
    tracker = Tracker(Output(spark, output))
    frozen_backbone = load_backbone(spark, tables, backbone)
    dataset = Dataset(
        read_images(spark, tables), partial(sampling.random_split, seed=seed)
    )
    run = Run(
        compute_deterministic_id(
            dataset.images,
            "forest",
            experiment,
            frozen_backbone.digest,
            trees,
            depth,
            seed,
        ),
        experiment,
        "forest",
    )
    if not tracker.runs.has(run.run_id):
        with tracker.attempt(run):
            mllib.fit_and_evaluate_forest(
                tracker, run, dataset, frozen_backbone, trees, depth, seed
            )
        tracker.log(run.run_id, [run])
    accuracy = (
        pivot_last_values(tracker.metrics.read(run.run_id), "accuracy")
        .select("accuracy")
        .scalar()
    )
    return (
        tracker.read_table(run.run_id, "verdicts")
        .drop("before_saving")
        .withColumn("accuracy", accuracy)
    )
