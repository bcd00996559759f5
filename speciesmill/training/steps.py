"""Pipeline steps shared by the training jobs, from stored images to a logged run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from speciesmill.errors import JobError
from speciesmill.functions.draws import Augmentation
from speciesmill.imaging.network import Network
from speciesmill.operators.pictures import filter_readable, get_decode_failures
from speciesmill.operators.runs import pivot_last_values
from speciesmill.operators.sampling import TEST, TRAINING, VALIDATION, stratified_split
from speciesmill.session import run_concurrently
from speciesmill.sources.catalog import Tables, repartition_if_small
from speciesmill.sources.models import BACKBONE_PREFIX
from speciesmill.training.diary import TrackedEpochLog
from speciesmill.training.examples import Examples, extract_features, scores_by_subset
from speciesmill.training.fit import FitState, Recipe, Settings, fit
from speciesmill.training.head import Score
from speciesmill.training.release import release_model
from speciesmill.training.tracking import Run, Tracker

# Maps each final metric of a run to its subset and Score attribute.
FINAL_METRICS = {
    "final_train_accuracy": (TRAINING, "accuracy"),
    "final_train_loss": (TRAINING, "loss"),
    "final_val_accuracy": (VALIDATION, "accuracy"),
    "final_val_loss": (VALIDATION, "loss"),
    "test_accuracy": (TEST, "accuracy"),
    "test_loss": (TEST, "loss"),
    "test_top_k_accuracy": (TEST, "top_five_accuracy"),
}


@dataclass(frozen=True)
class Dataset:
    """Input images for training, with their split and preprocessing options."""

    images: DataFrame
    """Stored objects with their `split` and `class_name`."""

    assign: Callable[[DataFrame], DataFrame]
    """Add the `subset` column to the readable images."""

    needs: Sequence[str] = (TRAINING,)
    augmentation: Augmentation | None = None
    classes: Sequence[str] | None = None
    """The model's classes. Defaults to the classes in the training subset."""

    keep_pixels: bool = False
    """Store the resized images even when augmentation is disabled."""

    @classmethod
    def stratified(cls, images: DataFrame, seed: int) -> Dataset:
        """Use all images regardless of `split`, holding out a random 20% of each class for validation."""
        return cls(images, lambda df: stratified_split(df, seed=seed))

    @classmethod
    def by_split(
        cls, images: DataFrame, classes: Sequence[str] | None = None
    ) -> Dataset:
        """Assign each image to a subset based on its split folder."""
        split = F.col("split")
        subset = (
            F.when(split == "train", TRAINING)
            .when(split == "val", VALIDATION)
            .otherwise(TEST)
        )
        return cls(images, lambda df: df.withColumn("subset", subset), classes=classes)

    def decoded(self, backbones: Sequence[Network]) -> DataFrame:
        images_df = repartition_if_small(
            self.images.select("object_key", "split", "class_name", "content")
        )
        return extract_features(
            images_df, backbones, self.keep_pixels or self.augmentation is not None
        )


def prepare_examples(
    tracker: Tracker, owner_id: str, dataset: Dataset, backbones: Sequence[Network]
) -> Examples:
    """Save extracted features and decode failures under a run or sweep, and split the readable images into subsets."""
    features_df = tracker.save_table(owner_id, "features", dataset.decoded(backbones))
    examples, _ = run_concurrently(
        tracker.spark,
        lambda: Examples.of(
            dataset.assign(filter_readable(features_df)),
            backbones,
            dataset.needs,
            dataset.classes,
        ),
        lambda: tracker.save_table(
            owner_id, "unreadable_images", get_decode_failures(features_df)
        ),
    )
    return examples


def log_backbone_params(run: Run, backbone: Network) -> None:
    base_model = backbone.uri.removeprefix(BACKBONE_PREFIX)
    run.params.update(
        base_model=base_model, image_size=backbone.image_size, scaling=backbone.scaling
    )


def log_training_params(run: Run, head_config: Recipe, settings: Settings) -> None:
    """Log the head's training hyperparameters to the run."""
    log_backbone_params(run, head_config.backbone)
    run.params.update(
        asdict(settings),
        learning_rate=head_config.learning_rate,
        dropout=",".join(map(str, head_config.dropout)),
        hidden_layers=",".join(map(str, head_config.hidden)),
        optimizer="Adam",
    )


def log_dataset_info(run: Run, examples: Examples) -> None:
    """Log the class count and subset sizes to the run."""
    run.params.update(
        num_classes=len(examples.classes),
        train_samples=examples.sizes[TRAINING],
        val_samples=examples.sizes[VALIDATION],
        test_samples=examples.sizes[TEST],
    )


def log_fit_summary(run: Run, fit_state: FitState, epoch_log: TrackedEpochLog) -> None:
    """Log the head's parameter count, selected epoch and, if applicable, best validation metrics to the run."""
    run.params.update(
        trained_params=fit_state.head.parameter_count, kept_epoch=fit_state.kept_epoch
    )
    if fit_state.recipe.merit:
        best_epoch = fit_state.history[fit_state.kept_epoch]
        run.measure(
            epoch_log.as_logged(
                {
                    "best_val_accuracy": best_epoch.val_accuracy,
                    "best_val_loss": best_epoch.val_loss,
                }
            )
        )


def get_final_metrics(subset_scores: Mapping[str, Score]) -> dict[str, float | None]:
    return {
        name: getattr(subset_scores[subset], attr)
        for name, (subset, attr) in FINAL_METRICS.items()
    }


def train(
    tracker: Tracker,
    run: Run,
    dataset: Dataset,
    head_config: Recipe,
    settings: Settings,
    percent: bool = False,
) -> None:
    """Train, save, evaluate and log one classifier, unless the run has already been logged.

    An interrupted run resumes after its last completed epoch. The final metrics and the `verdicts` table are computed
    with the model reloaded from its file. If `percent` is set, the other accuracies are logged as percentages.
    """
    if tracker.runs.has(run.run_id):
        return
    log_training_params(run, head_config, settings)
    epoch_log = TrackedEpochLog(tracker, run.run_id, [run], percent)
    with tracker.attempt(run):
        tracker.start(run.run_id, [run])
        examples = prepare_examples(
            tracker, run.run_id, dataset, [head_config.backbone]
        )
        log_dataset_info(run, examples)
        if head_config.start:
            initial_predictions_df = examples.verdicts(
                head_config.backbone,
                head_config.backbone.with_head(head_config.start, examples.classes),
            )
            tracker.save_table(run.run_id, "starting_verdicts", initial_predictions_df)
        [fit_state] = fit(
            examples, [head_config], settings, epoch_log, dataset.augmentation
        )
        if fit_state.error:
            raise JobError(fit_state.error)
        log_fit_summary(run, fit_state, epoch_log)
        tracker.save_model(run, fit_state.network())
        predictions_df = examples.verdicts(
            head_config.backbone, tracker.load_model(run.run_id)
        )
        run.measure(
            get_final_metrics(
                scores_by_subset(
                    tracker.save_table(run.run_id, "verdicts", predictions_df)
                )
            )
        )
    tracker.log(run.run_id, [run])


def load_final_metrics(tracker: Tracker, run_id: str) -> Row:
    """Return the run's logged FINAL_METRICS, with None for any missing metric."""
    return pivot_last_values(tracker.metrics.read(run_id), *FINAL_METRICS).first()


def register(
    tracker: Tracker,
    tables: Tables,
    run_id: str,
    base_model: str,
    results: Row,
    stage: str,
) -> Row:
    """Release a run's saved model, with tags and a description built from its results."""
    accuracies = {
        "train_accuracy": results.final_train_accuracy,
        "val_accuracy": results.final_val_accuracy,
        "test_accuracy": results.test_accuracy,
    }
    accuracy_tags = {
        name: f"{value:.4f}" for name, value in accuracies.items() if value is not None
    }
    today = datetime.now(timezone.utc).date().isoformat()
    tags = {**accuracy_tags, "base_model": base_model, "training_date": today}
    summary = ", ".join(f"{name} {value}" for name, value in accuracy_tags.items())
    description = f"Trained on {today} on the {base_model} backbone: {summary}."
    return release_model(
        tracker.output,
        tables,
        tracker.load_model(run_id),
        run_id,
        stage,
        tags,
        description,
    )
