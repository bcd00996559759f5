"""Distributed mini-batch training by parameter averaging (McDonald, Hall and Mann, 2010).

The training rows are hash-partitioned into shards that stay cached on the executors. In each epoch Spark reshuffles
every shard, a replica of the head is trained on each shard in mini-batches, and the replicas are averaged. Only
parameters and aggregates are collected to the driver. Several heads can share the same passes, as in a grid search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
from pyspark.errors import PythonException

from speciesmill.errors import JobError, require_positive
from speciesmill.functions.draws import SEED, Augmentation
from speciesmill.imaging.network import Layer, Network
from speciesmill.operators.sampling import BATCH_SIZE, EPOCHS, TRAINING, VALIDATION
from speciesmill.operators.schedules import LEARNING_RATE, PlateauRule, PlateauScheduler
from speciesmill.training.examples import Examples
from speciesmill.training.head import (
    Adam,
    Head,
    Score,
    flatten_layers,
    compute_score,
    compute_whitening_matrix,
)
from speciesmill.training.shards import Fold, LabelledBatch, Shards

NUM_SHARDS = 4
# Whitening accumulates a Gram matrix of the features in every shard and decomposes the covariance on the driver.
MAX_FEATURES = 4096

Member = TypeVar("Member")
Outcome = TypeVar("Outcome")

DescentState = tuple[list[Adam], list[Score], list[np.random.Generator]]
"""Each head's optimiser, running score and random generator while training on a shard."""


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters."""

    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    learning_rate: float = LEARNING_RATE
    seed: int = SEED
    shards: int = NUM_SHARDS
    """The number of head replicas trained in parallel, each on its own shard, and averaged every epoch.

    More shards mean fewer steps per epoch, so this is a hyperparameter and is never derived from the data or cluster
    size. About one shard per 100,000 training images keeps tasks short while leaving enough steps per epoch.
    """

    def __post_init__(self):
        require_positive(
            epochs=self.epochs, batch_size=self.batch_size, shards=self.shards
        )


class EpochMetrics(NamedTuple):
    """Training metrics from during an epoch, and validation metrics from after it (None without validation rows)."""

    learning_rate: float
    train_loss: float
    train_accuracy: float
    val_loss: float | None
    val_accuracy: float | None


def lowest_loss(epoch: EpochMetrics) -> float | None:
    return None if epoch.val_loss is None else -epoch.val_loss


def highest_accuracy(epoch: EpochMetrics) -> float | None:
    return epoch.val_accuracy


@dataclass(frozen=True)
class Recipe:
    """The training configuration for one head."""

    backbone: Network
    learning_rate: float
    hidden: tuple[int, ...] = ()
    dropout: tuple[float, ...] = (0.2,)
    plateau: PlateauRule | None = None
    merit: Callable[[EpochMetrics], float | None] | None = None
    """The metric to monitor. If set, keep the first epoch that maximises it instead of the last epoch."""

    patience: float = math.inf
    """Stop early after this many consecutive epochs without an improvement in `merit`."""

    start: tuple[Layer, ...] = ()
    """Trained layers to warm-start from, instead of initialising new ones with `hidden` units."""


@dataclass(eq=False)
class FitState:
    """A head's training progress and, after `fit`, its result."""

    recipe: Recipe
    classes: tuple[str, ...]
    schedule: PlateauScheduler
    head: Head | None = None
    state: np.ndarray | None = None
    """The optimiser's state, averaged over the shards."""

    history: list[EpochMetrics] = field(default_factory=list)
    kept_epoch: int = 0
    kept_parameters: np.ndarray | None = None
    error: str | None = None

    @property
    def parameters(self) -> np.ndarray:
        return self.state[0].astype(np.float64)

    @property
    def learning(self) -> bool:
        return (
            self.error is None
            and len(self.history) - 1 - self.kept_epoch < self.recipe.patience
        )

    def close_epoch(self, epoch: EpochMetrics) -> None:
        if not (
            math.isfinite(epoch.train_loss + (epoch.val_loss or 0.0))
            and np.isfinite(self.parameters).all()
        ):
            self.error = f"Training diverged in epoch {len(self.history)}."
            return
        metric = self.recipe.merit and self.recipe.merit(epoch)
        if (
            metric is None
            or not self.history
            or metric > self.recipe.merit(self.history[self.kept_epoch])
        ):
            self.kept_epoch, self.kept_parameters = len(self.history), self.parameters
        self.history.append(epoch)
        if self.recipe.plateau and epoch.val_loss is not None:
            self.schedule.observe(epoch.val_loss)

    def network(self) -> Network:
        """Build the classifier from the parameters saved at `kept_epoch`."""
        return self.recipe.backbone.with_head(
            self.head.layers(self.kept_parameters), self.classes
        )


class TrainingCheckpoint(Protocol):
    """Persists training progress so that `fit` can resume after an interruption."""

    def restore(self, learners: Sequence[FitState]) -> int:
        """Replay the checkpointed epochs onto the learners and return the number of epochs restored."""

    def record(self, epoch: int, learners: Sequence[FitState]) -> None:
        """Checkpoint the epoch that has just finished."""


def fit(
    examples: Examples,
    configs: Sequence[Recipe],
    settings: Settings,
    checkpoint: TrainingCheckpoint,
    augmentation: Augmentation | None = None,
) -> list[FitState]:
    """Train a head per config on the training subset. One that raises or diverges gets an `error`; the rest continue."""
    backbones = [config.backbone for config in configs]
    learners = [
        FitState(
            config,
            examples.classes,
            PlateauScheduler(config.plateau, config.learning_rate),
        )
        for config in configs
    ]

    def run_on_active(step: Callable[[list[FitState]], list]) -> dict:
        results, errors = run_with_failure_isolation(
            step, [learner for learner in learners if learner.learning]
        )
        for learner, error in errors.items():
            learner.error = error
        return results

    with (
        Shards(
            examples, TRAINING, backbones, settings.seed, augmentation, settings.shards
        ) as training,
        Shards(examples, VALIDATION, backbones, settings.seed) as validation,
    ):
        for learner, (head, parameters) in run_on_active(
            partial(_initialize_heads, training, settings.seed)
        ).items():
            learner.head, learner.state = head, Adam.first_state(parameters)
        for epoch in range(checkpoint.restore(learners), settings.epochs):
            if not (
                train_scores := run_on_active(
                    partial(_learn, training, epoch, settings)
                )
            ):
                break
            for learner, val_score in run_on_active(
                partial(_validate, validation)
            ).items():
                metrics = (
                    train_scores[learner].loss,
                    train_scores[learner].accuracy,
                    val_score.loss,
                    val_score.accuracy,
                )
                learner.close_epoch(EpochMetrics(learner.schedule.rate, *metrics))
            checkpoint.record(epoch, learners)
    return learners


def run_with_failure_isolation(
    step: Callable[[list[Member]], list[Outcome]], items: list[Member]
) -> tuple[dict[Member, Outcome], dict[Member, str]]:
    """Run `step` on all items, retrying each individually if it raises. Return the results and errors by item.

    Cluster failures are not attributable to any item, so they propagate.
    """
    try:
        return dict(zip(items, step(items) if items else [])), {}
    except (PythonException, JobError, ArithmeticError, ValueError) as error:
        if len(items) == 1:
            return {}, {
                items[0]: str(error)
                .partition("JVM stacktrace")[0]
                .strip()
                .splitlines()[-1]
            }
    results, errors = {}, {}
    for item in items:
        result, error = run_with_failure_isolation(step, [item])
        results, errors = results | result, errors | error
    return results, errors


def _initialize_heads(
    training: Shards, seed: int, learners: Sequence[FitState]
) -> list[tuple[Head, np.ndarray]]:
    """Return each learner's head and initial parameters."""
    configs = [learner.recipe for learner in learners]
    widths = {
        config.backbone.uri: config.backbone.width
        for config in configs
        if not config.start
    }
    class_sizes, stats_by_uri = (
        _compute_class_statistics(training, widths) if widths else (None, {})
    )

    def build_head(config: Recipe) -> tuple[Head, np.ndarray]:
        if config.start:
            layer_sizes = (
                config.backbone.width,
                *(len(layer.bias) for layer in config.start),
            )
            return Head(layer_sizes, config.dropout), flatten_layers(config.start)
        means, centre, whitening = stats_by_uri[config.backbone.uri]
        head = Head(
            (config.backbone.width, *config.hidden, len(training.classes)),
            config.dropout,
            centre,
            whitening,
        )
        return head, head.first_parameters(means, class_sizes, seed)

    return list(map(build_head, configs))


def _compute_class_statistics(
    training: Shards, widths: dict[str, int]
) -> tuple[np.ndarray, dict[str, tuple]]:
    """Compute the class sizes and each backbone's class means, overall mean and whitening matrix in one pass."""
    class_count = len(training.classes)
    for uri, width in widths.items():
        if width > MAX_FEATURES:
            raise JobError(
                f"{uri} gives {width:,} features, over the {MAX_FEATURES:,} of a head; let it end in a map."
            )

    def init_moments(shard: int) -> list[np.ndarray]:
        return [
            np.zeros(class_count),
            *(np.zeros((class_count + width, width)) for width in widths.values()),
        ]

    def add_moments(
        moments: list[np.ndarray], batch: LabelledBatch
    ) -> list[np.ndarray]:
        (sizes, *sums), (features, labels) = moments, batch
        sizes += np.bincount(labels, minlength=class_count)
        for backbone_sums, values in zip(sums, features.values()):
            np.add.at(backbone_sums, labels, values)
            backbone_sums[class_count:] += values.T @ values
        return moments

    sizes, *sums = training.total(
        Fold(init_moments, add_moments, list), list(widths), epoch=0
    )
    samples, stats_by_uri = sizes.sum(), {}
    for (uri, width), backbone_sums in zip(widths.items(), sums):
        class_sums, gram = np.split(backbone_sums.reshape(-1, width), [class_count])
        means = class_sums / sizes[:, None]
        centre = class_sums.sum(axis=0) / samples
        within_cov = (gram - means.T @ class_sums) / samples
        total_cov = gram / samples - np.outer(centre, centre)
        stats_by_uri[uri] = (
            means,
            centre,
            compute_whitening_matrix(within_cov, total_cov, samples),
        )
    return sizes, stats_by_uri


def _learn(
    training: Shards, epoch: int, settings: Settings, learners: Sequence[FitState]
) -> list[Score]:
    """Train the learners for one epoch and return their training scores."""
    heads = [(learner.recipe.backbone.uri, learner.head) for learner in learners]
    completed_steps = epoch * math.ceil(
        training.size / training.count / settings.batch_size
    )
    optimiser_args = [
        (learner.state, learner.schedule.rate, completed_steps) for learner in learners
    ]

    def init_shard_state(shard: int) -> DescentState:
        rngs = [
            np.random.default_rng([abs(settings.seed), epoch, shard]) for _ in heads
        ]
        return [Adam(*args) for args in optimiser_args], [Score()] * len(heads), rngs

    def train_on_batch(shard_state: DescentState, batch: LabelledBatch) -> DescentState:
        (optimisers, scores, rngs), (features, labels) = shard_state, batch
        for i, (uri, head) in enumerate(heads):
            batch_score = head.descend(
                optimisers[i], features[uri], labels, settings.batch_size, rngs[i]
            )
            scores[i] = scores[i].plus(batch_score)
        return shard_state

    def weight_by_samples(shard_state: DescentState) -> list[np.ndarray]:
        optimisers, scores, _ = shard_state
        weighted = (
            score.samples * optimiser.state.astype(np.float64)
            for score, optimiser in zip(scores, optimisers)
        )
        return [np.array(scores), *weighted]

    totals, *weighted_sums = training.total(
        Fold(init_shard_state, train_on_batch, weight_by_samples),
        [uri for uri, _ in heads],
        epoch,
    )
    scores = _as_scores(totals)
    for learner, score, weighted_sum in zip(learners, scores, weighted_sums):
        learner.state = (
            (weighted_sum / score.samples)
            .reshape(learner.state.shape)
            .astype(np.float32)
        )
    return scores


def _validate(validation: Shards, learners: Sequence[FitState]) -> list[Score]:
    models = [
        (learner.recipe.backbone.uri, learner.head, learner.parameters)
        for learner in learners
    ]

    def evaluate_batch(totals: np.ndarray, batch: LabelledBatch) -> np.ndarray:
        features, labels = batch
        totals += [
            compute_score(head.probabilities(parameters, features[uri]), labels)
            for uri, head, parameters in models
        ]
        return totals

    fold = Fold(
        lambda shard: np.array([Score()] * len(models)),
        evaluate_batch,
        lambda totals: [totals],
    )
    return _as_scores(*validation.total(fold, [uri for uri, _, _ in models]))


def _as_scores(totals: np.ndarray) -> list[Score]:
    return [Score(*row) for row in totals.reshape(-1, len(Score._fields)).tolist()]
