"""Running the trials of a grid search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PythonException

from speciesmill.imaging.network import Network
from speciesmill.operators.runs import FINAL_ACCURACY
from speciesmill.operators.sweeps import NEW_BEST_TAG, WINNER_TAG, Trial
from speciesmill.sources.models import BACKBONE_PREFIX
from speciesmill.training import steps
from speciesmill.training.diary import TrackedEpochLog
from speciesmill.training.examples import Examples
from speciesmill.training.fit import Recipe, Settings, fit, run_with_failure_isolation
from speciesmill.training.tracking import Run, Tracker


def search(
    tracker: Tracker,
    sweep: Run,
    dataset: steps.Dataset,
    trials: Sequence[Trial],
    backbones: Sequence[Network],
    settings: Settings,
) -> list[Run]:
    """Train all trials together, save the best trial's model, and return one run per trial, ready to be logged."""
    examples, errors = _prepare_valid_backbones(tracker, sweep, dataset, backbones)
    backbones_by_name = {
        backbone.uri.removeprefix(BACKBONE_PREFIX): backbone for backbone in backbones
    }
    runs, configs = {}, {}
    for trial in trials:
        run = runs[trial] = Run(
            f"{sweep.run_id}-{trial.trial:03d}",
            sweep.experiment,
            trial.name,
            sweep_id=sweep.run_id,
        )
        run.params.update(
            trial=trial.trial,
            base_model=trial.backbone,
            learning_rate=trial.learning_rate,
            dropout=trial.dropout,
        )
        steps.log_dataset_info(run, examples)
        if (backbone := backbones_by_name.get(trial.backbone)) is None:
            run.fail(f"There is no model file {BACKBONE_PREFIX}{trial.backbone}.")
        elif backbone in errors:
            run.fail(errors[backbone])
        else:
            configs[trial] = Recipe(
                backbone, trial.learning_rate, dropout=(trial.dropout,)
            )
            steps.log_training_params(run, configs[trial], settings)

    models = {}
    epoch_log = TrackedEpochLog(
        tracker, sweep.run_id, [runs[trial] for trial in configs]
    )
    tracker.start(sweep.run_id, epoch_log.runs)
    for trial, learner in zip(
        configs, fit(examples, list(configs.values()), settings, epoch_log)
    ):
        if learner.error:
            runs[trial].fail(learner.error)
        else:
            steps.log_fit_summary(runs[trial], learner, epoch_log)
            models[trial] = learner.network()

    trial_scores = examples.scores(
        [(configs[trial].backbone, model) for trial, model in models.items()]
    )
    best_trial, best_accuracy = None, 0.0
    for trial, scores in zip(models, trial_scores):
        metrics = steps.get_final_metrics(scores)
        runs[trial].measure(metrics)
        runs[trial].tags[NEW_BEST_TAG] = (
            metrics[FINAL_ACCURACY] or 0.0
        ) > best_accuracy
        if runs[trial].tags[NEW_BEST_TAG]:
            best_trial = trial
            best_accuracy = metrics[FINAL_ACCURACY]
    if best_trial:
        runs[best_trial].tags[WINNER_TAG] = True
        tracker.save_model(runs[best_trial], models[best_trial])
    return list(runs.values())


def _prepare_valid_backbones(
    tracker: Tracker, sweep: Run, dataset: steps.Dataset, backbones: Sequence[Network]
) -> tuple[Examples, dict[Network, str]]:
    """Return the examples with features from every working backbone, and the errors for those that fail."""

    def dry_run(candidates: list[Network]) -> list[None]:
        dataset.decoded(candidates).write.format("noop").mode("append").save()
        return [None] * len(candidates)

    try:
        return steps.prepare_examples(tracker, sweep.run_id, dataset, backbones), {}
    except PythonException:
        valid_backbones, errors = run_with_failure_isolation(dry_run, list(backbones))
        return (
            steps.prepare_examples(
                tracker, sweep.run_id, dataset, list(valid_backbones)
            ),
            errors,
        )
