"""Tests for training jobs: held-out accuracy against a nearest-mean baseline, run tracking and saved artifacts."""

import json
import re
from collections import Counter
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from speciesmill.errors import EmptyDatasetError, InvalidEnvironmentError, JobError
from speciesmill.plain_sql import load_statements
from speciesmill.plans import registry, scoring, tracking, training, workflow
from speciesmill.sources import sinks
from speciesmill.sources.catalog import read_table
from speciesmill.training import fit, steps
from speciesmill.training.fit import Settings
from tests import awkward
from tests.brute_force import nearest_mean_accuracy, network_output, predict_species
from tests.helpers import (
    assert_rows_equal,
    at,
    index_by,
    read_input_rows,
    rows,
    run_sql,
    write_tables,
    read_output_rows,
)
from tests.scenes import Scenario, first_fifth_keys, with_pixels

FAST_SETTINGS = Settings(epochs=2)


def accuracy(result, subset):
    return fmean(
        row["predicted_class"] == row["class_name"]
        for row in result.values()
        if row["subset"] == subset
    )


def get_single_value(values):
    [value] = set(values)
    return value


def baseline_accuracy(scenario, backbone, training_keys, held_out_keys):
    splits = (
        [image for image in scenario.readable_images if image["object_key"] in keys]
        for keys in (training_keys, held_out_keys)
    )
    return nearest_mean_accuracy(
        *(scenario.labelled_features(images, backbone) for images in splits)
    )


def get_subset_keys(result, subset):
    return {key for key, row in result.items() if row["subset"] == subset}


def expected_validation_sizes(scenario):
    class_sizes = Counter(image["class_name"] for image in scenario.readable_images)
    return Counter(
        {
            name: max(1, round(size / 5))
            for name, size in class_sizes.items()
            if size > 1
        }
    )


def get_run_params(run):
    return {entry["name"]: entry["val"] for entry in run["params"]}


def read_metric_values(spark, output, metric):
    step_values = sorted(
        (row["step"], row["metric_value"])
        for row in read_output_rows(spark, output, "run_metrics")
        if row["metric"] == metric
    )
    return [value for _, value in step_values]


def stages(spark, output):
    state = rows(registry.registry_state(spark, output))
    return {
        row["model_version"]: row["stage"]
        for row in state
        if row["model_name"] == awkward.CLASSIFIER
    }


def write_picture_store(folder, images: dict[str, bytes], awkward_tables):
    """Override bucket_objects with the given images and registry_events with no rows; return the table folders."""
    objects = [
        {
            "object_key": f"datasets/{key}",
            "size_bytes": 1,
            "modified_at": at(0),
            "content": content,
        }
        for key, content in images.items()
    ]
    return [
        write_tables(folder, bucket_objects=objects, registry_events=[]),
        awkward_tables,
    ]


def test_train_and_promote(spark, tables, output):
    scenario = Scenario(tables)
    result = index_by("object_key", training.train_and_promote(spark, tables, output))
    assert set(result) == {image["object_key"] for image in scenario.readable_images}
    assert Counter(
        result[key]["class_name"] for key in get_subset_keys(result, "validation")
    ) == expected_validation_sizes(scenario)
    assert get_single_value(
        row["val_accuracy"] for row in result.values()
    ) == pytest.approx(accuracy(result, "validation"))
    baseline = baseline_accuracy(
        scenario,
        "small",
        get_subset_keys(result, "training"),
        get_subset_keys(result, "validation"),
    )
    assert accuracy(result, "validation") >= baseline

    assert get_single_value(
        (row["model_version"], row["stage"]) for row in result.values()
    ) == (scenario.next_version, "Production")
    assert [
        version
        for version, stage in stages(spark, output).items()
        if stage == "Production"
    ] == [scenario.next_version]
    [saved_model] = [
        row
        for row in read_output_rows(spark, output, "model_files")
        if row["model_version"] == scenario.next_version
    ]
    served_predictions = index_by(
        "object_key", scoring.score_dataset(spark, [output, tables])
    )
    for image in scenario.readable_images:
        row = result[image["object_key"]]
        for prediction in (
            predict_species(image["rgb"], saved_model),
            served_predictions[image["object_key"]],
        ):
            assert (prediction["species_name"], prediction["confidence"]) == (
                row["predicted_class"],
                pytest.approx(row["confidence"]),
            )

    described_classes = [
        entry
        for entry in scenario.classifiers[max(scenario.classifiers)]["classes"]
        if entry["description"]
    ]
    assert described_classes and all(
        entry in saved_model["classes"] for entry in described_classes
    )

    [verified_run] = rows(tracking.verify_latest_runs(spark, output))
    assert verified_run["final_val_accuracy"] == pytest.approx(
        accuracy(result, "validation")
    )
    losses = read_metric_values(spark, output, "val_loss")
    assert len(losses) == 10 and losses[-1] < losses[0]
    tags_df = registry.version_tags(spark, output).filter(
        f"model_name = '{awkward.CLASSIFIER}'"
    )
    tag = {
        "tag_key": "val_accuracy",
        "tag_value": f"{accuracy(result, 'validation'):.4f}",
    }
    assert tag in index_by("model_version", tags_df)[scenario.next_version]["tags"]
    unreadable_df = spark.read.parquet(
        f"{output}/runs/{verified_run['run_id']}/unreadable_images.parquet"
    )
    assert unreadable_df.count() == len(scenario.images) - len(result)


def test_validation_images_and_row_order_do_not_affect_the_model(
    spark, awkward_tables, tmp_path
):
    first = index_by(
        "object_key",
        training.train_and_promote(spark, awkward_tables, settings=FAST_SETTINGS),
    )
    modified_objects = [
        (
            row | {"content": awkward.PICTURES[9]}
            if row["object_key"] in get_subset_keys(first, "validation")
            else row
        )
        for row in reversed(awkward.TABLES["bucket_objects"])
    ]
    for start in range(3):
        write_tables(tmp_path, bucket_objects=modified_objects[start::3])
    second = index_by(
        "object_key",
        training.train_and_promote(
            spark, [str(tmp_path), awkward_tables], settings=FAST_SETTINGS
        ),
    )
    assert get_subset_keys(second, "training") == get_subset_keys(first, "training")
    assert all(
        second[key]["confidence"] == first[key]["confidence"]
        for key in get_subset_keys(first, "training")
    )


def test_training_respects_per_class_limit(spark, awkward_tables):
    result = index_by(
        "object_key",
        training.train_and_promote(
            spark, awkward_tables, settings=FAST_SETTINGS, per_class=50
        ),
    )
    capped_keys = {
        row["object_key"]
        for row in run_sql(load_statements()["cap_per_class"], awkward_tables)
    }
    readable_keys = {
        image["object_key"] for image in Scenario(awkward_tables).readable_images
    }
    assert set(result) == capped_keys & readable_keys != readable_keys


def test_training_is_idempotent_when_interrupted_after_any_write(
    spark, tiny_tables, output, monkeypatch
):
    def publish_then_interrupt(*args, publish=sinks.publish):
        if publish(*args):
            raise KeyboardInterrupt
        return False

    monkeypatch.setattr(sinks, "publish", publish_then_interrupt)
    interruptions, result = 0, None
    while result is None:
        try:
            result = rows(
                training.train_and_promote(
                    spark, tiny_tables, output, settings=Settings(epochs=1)
                )
            )
        except KeyboardInterrupt:
            interruptions += 1
    monkeypatch.undo()

    version = Scenario(tiny_tables).next_version
    assert interruptions >= 5 and get_single_value(
        (row["model_version"], row["stage"]) for row in result
    ) == (version, "Production")
    assert (
        max(stages(spark, output)) == version
        and len(read_output_rows(spark, output, "training_runs")) == 1
    )
    event_count = len(read_output_rows(spark, output, "registry_events"))
    assert_rows_equal(
        rows(
            training.train_and_promote(
                spark, tiny_tables, output, settings=Settings(epochs=1)
            )
        ),
        result,
    )
    assert len(read_output_rows(spark, output, "registry_events")) == event_count

    training.train_and_promote(spark, tiny_tables, output, settings=FAST_SETTINGS)
    assert {(version, "Archived"), (version + 1, "Production")} <= stages(
        spark, output
    ).items()


def test_interrupted_run_resumes_from_last_completed_epoch(
    spark, tiny_tables, output, monkeypatch
):
    def run_training(folder):
        return rows(
            training.train_best_checkpoint(
                spark, tiny_tables, folder, settings=Settings(epochs=4)
            ).orderBy("epoch")
        )

    def learn_with_interrupt(shards, epoch, *args, learn=fit._learn):
        started_epochs.append(epoch)
        if started_epochs == [0, 1, 2]:
            raise KeyboardInterrupt
        return learn(shards, epoch, *args)

    started_epochs = []
    expected_history = run_training(None)
    monkeypatch.setattr(fit, "_learn", learn_with_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_training(output)
    [run] = rows(read_table(spark, output, "training_runs"))
    assert (
        run["status"],
        get_run_params(run)["epochs"],
        get_run_params(run)["shards"],
    ) == ("RUNNING", "4", "4")
    assert read_metric_values(spark, output, "val_loss") == [
        epoch["val_loss"] for epoch in expected_history[:2]
    ]
    assert Path(output, "runs", run["run_id"], "epoch=0", "model.parquet").exists()

    assert run_training(output) == expected_history and started_epochs == [
        0,
        1,
        2,
        2,
        3,
    ]
    assert [
        run["status"] for run in rows(read_table(spark, output, "training_runs"))
    ] == ["FINISHED"]


@pytest.mark.parametrize(
    "job",
    [
        training.train_and_promote,
        training.train_staged_model,
        training.train_best_checkpoint,
    ],
)
def test_training_reduces_loss_from_untrained_baseline(spark, tables, tmp_path, job):
    """The saved model has a looser threshold: it may be the first epoch's if no later epoch is more accurate."""

    def train_and_get_losses(settings):
        folder = str(tmp_path / str(settings.epochs))
        job(spark, tables, folder, settings=settings)
        return read_metric_values(spark, folder, "val_loss")[-1], get_single_value(
            read_metric_values(spark, folder, "final_train_loss")
        )

    baseline_val_loss, baseline_train_loss = train_and_get_losses(
        Settings(epochs=1, learning_rate=0.0)
    )
    val_loss, final_train_loss = train_and_get_losses(Settings(epochs=3, batch_size=4))
    assert (
        val_loss < 0.95 * baseline_val_loss and final_train_loss < baseline_train_loss
    )


def test_training_beats_baseline_with_many_shards(spark, tables, output):
    result = index_by(
        "object_key",
        training.train_and_promote(
            spark, tables, output, settings=Settings(3, 4, 0.01, shards=40)
        ),
    )
    baseline = baseline_accuracy(
        Scenario(tables),
        "small",
        get_subset_keys(result, "training"),
        get_subset_keys(result, "validation"),
    )
    first_loss, *_, last_loss = read_metric_values(spark, output, "val_loss")
    assert accuracy(result, "validation") >= baseline and last_loss < 0.95 * first_loss


def test_new_backbone_weights_trigger_retraining_and_preserve_saved_models(
    spark, awkward_tables, tmp_path, output
):
    images = {
        f"processed_images/train/{'ab'[n % 2]}/{n}.png": awkward.PICTURES[n]
        for n in range(8)
    }
    tables, (small_backbone, *other_models) = (
        write_picture_store(tmp_path / "store", images, awkward_tables),
        awkward.TABLES["model_files"],
    )
    updated_backbone = small_backbone | {
        "layers": [layer | {"bias": [1.0] * 9} for layer in small_backbone["layers"]]
    }
    for version, folders in enumerate(
        [
            tables,
            [write_tables(tmp_path / "new", model_files=[updated_backbone]), *tables],
        ],
        1,
    ):
        result = rows(
            training.train_and_promote(
                spark, folders, output, settings=Settings(epochs=1)
            )
        )
        assert get_single_value(row["model_version"] for row in result) == version

    current_uris, displaced_uris = (
        {
            row["model_uri"]
            for row in read_output_rows(spark, output, f"{prefix}model_files")
        }
        for prefix in ("", "displaced_")
    )
    assert displaced_uris == {"models/1", "models/2"}
    new_uris = {f"models/{awkward.CLASSIFIER}/{version}" for version in (1, 2)}
    assert (
        current_uris
        == {row["model_uri"] for row in (small_backbone, *other_models)}
        - displaced_uris
        | new_uris
    )


def test_rejects_too_many_features_before_whitening(
    spark, awkward_tables, output, monkeypatch
):
    monkeypatch.setattr(fit, "MAX_FEATURES", 8)
    with pytest.raises(JobError, match="9 features"):
        training.train_and_promote(spark, awkward_tables, output)
    assert [
        run["status"] for run in rows(read_table(spark, output, "training_runs"))
    ] == ["FAILED"]


def test_fine_tuning_improves_served_model_without_archiving_versions(
    spark, tables, output
):
    scenario = Scenario(tables)
    class_names = [entry["name"] for entry in scenario.served["classes"]]
    result = index_by(
        "object_key", training.fine_tune_served_model(spark, tables, output)
    )
    [tuned_model] = [
        row
        for row in read_output_rows(spark, output, "model_files")
        if row["model_version"] == scenario.next_version
    ]
    known_class_images = [
        image
        for image in scenario.readable_images
        if image["class_name"] in class_names
    ]
    assert set(result) == {image["object_key"] for image in known_class_images}
    for phase, model in (("before", scenario.served), ("after", tuned_model)):
        for image in known_class_images:
            row, true_class_probability = (
                result[image["object_key"]],
                network_output(image["rgb"], model)[
                    class_names.index(image["class_name"])
                ],
            )
            assert (
                row[f"predicted_{phase}"]
                == predict_species(image["rgb"], model)["species_name"]
            )
            assert row[f"probability_{phase}"] == pytest.approx(true_class_probability)

    train, test = (
        [row for row in result.values() if row["split"] == split]
        for split in ("train", "test")
    )
    train_loss, test_accuracy = {}, {}
    for phase in ("before", "after"):
        train_loss[phase] = fmean(
            -np.log(max(row[f"probability_{phase}"], 1e-7)) for row in train
        )
        test_accuracy[phase] = fmean(
            row[f"predicted_{phase}"] == row["class_name"] for row in test
        )
    assert (
        train_loss["after"] < 0.9 * train_loss["before"]
        and test_accuracy["after"] >= 0.95 * test_accuracy["before"]
    )
    assert all(
        old["weights"] != new["weights"]
        for old, new in zip(
            scenario.served["layers"], tuned_model["layers"], strict=True
        )
    )

    training.fine_tune_served_model(spark, [output, tables], output)
    initial_stages = {row["model_version"]: row["stage"] for row in scenario.versions}
    assert stages(spark, output) == initial_stages | {scenario.next_version: "Staging"}


def test_staged_model(spark, tables, output):
    scenario = Scenario(tables)
    result = index_by("object_key", training.train_staged_model(spark, tables, output))
    keys_by_split = {
        split: {
            image["object_key"]
            for image in scenario.readable_images
            if image["split"] == split
        }
        for split in ("train", "test")
    }
    assert get_subset_keys(result, "validation") == first_fifth_keys(
        scenario.readable_images
    )
    assert (
        set(result) - get_subset_keys(result, "validation")
        == get_subset_keys(result, "test")
        == keys_by_split["test"]
    )
    assert all(
        row["accuracy"] == pytest.approx(accuracy(result, row["subset"]))
        for row in result.values()
    )
    assert accuracy(result, "test") >= 0.9 * baseline_accuracy(
        scenario, "medium", keys_by_split["train"] - set(result), keys_by_split["test"]
    )

    assert accuracy(result, "validation") > 0.75
    initial_stages = {row["model_version"]: row["stage"] for row in scenario.versions}
    assert stages(spark, output) == initial_stages | {scenario.next_version: "Staging"}
    [saved_model] = [
        row
        for row in read_output_rows(spark, output, "model_files")
        if row["model_version"] == scenario.next_version
    ]
    assert [len(layer["bias"]) for layer in saved_model["layers"][-3:]] == [
        512,
        256,
        len(saved_model["classes"]),
    ]
    assert read_metric_values(spark, output, "final_val_loss") == [
        pytest.approx(min(read_metric_values(spark, output, "val_loss")), rel=1e-4)
    ]
    assert (
        read_metric_values(spark, output, "test_top_k_accuracy")
        >= read_metric_values(spark, output, "test_accuracy")
        > [0.0]
    )


def test_staged_model_stops_early_and_is_not_promoted_on_noise(
    spark, awkward_tables, output
):
    result = rows(
        training.train_staged_model(
            spark,
            awkward_tables,
            output,
            settings=Settings(epochs=40, learning_rate=0.02),
        )
    )
    assert get_single_value(row["stage"] for row in result) == "None"
    losses = read_metric_values(spark, output, "val_loss")
    assert len(losses) == losses.index(min(losses)) + 4 < 40
    assert read_metric_values(spark, output, "final_val_loss") == [
        pytest.approx(min(losses), rel=1e-4)
    ]
    assert read_metric_values(spark, output, "learning_rate")[-1] <= 0.01


def test_best_checkpoint(spark, tables, output):
    pattern = re.compile(
        r"datasets/numbered_images/(train|val)/(?:.*/)?([0-9]{1,9})/[^/]*\.(?i:png|jpe?g)"
    )
    row_matches = [
        (row, pattern.fullmatch(row["object_key"]))
        for row in with_pixels(read_input_rows(tables, "bucket_objects"))
    ]
    train, val = (
        [
            row | {"class_name": str(int(match[2]))}
            for row, match in row_matches
            if match and match[1] == split
        ]
        for split in ("train", "val")
    )

    history = rows(
        training.train_best_checkpoint(spark, tables, output).orderBy("epoch")
    )
    assert [row["epoch"] for row in history] == list(range(20)) and history[0][
        "learning_rate"
    ] == 0.001
    assert get_single_value(
        (row["train_samples"], row["val_samples"]) for row in history
    ) == (len(train), len(val))
    best_epoch = max(history, key=lambda row: row["val_accuracy"])
    assert [row for row in history if row["is_best"]] == [best_epoch]
    assert best_epoch["val_accuracy"] >= 90 * nearest_mean_accuracy(
        *(
            Scenario(tables).labelled_features(images, "large")
            for images in (train, val)
        )
    )
    assert read_metric_values(spark, output, "best_val_accuracy") + read_metric_values(
        spark, output, "best_val_loss"
    ) == [
        best_epoch["val_accuracy"],
        best_epoch["val_loss"],
    ]

    [saved_model] = rows(spark.read.parquet(f"{output}/runs/*/model.parquet"))
    val_accuracy = fmean(
        predict_species(image["rgb"], saved_model)["species_name"]
        == image["class_name"]
        for image in val
    )
    assert 100 * val_accuracy == pytest.approx(best_epoch["val_accuracy"])


def test_grid_search(spark, tables, output):
    scenario = Scenario(tables)
    trials = rows(training.grid_search_training(spark, tables, output).orderBy("trial"))
    grid = [
        (backbone, rate, dropout)
        for backbone in ("small", "medium", "large")
        for rate in (1e-3, 1e-4)
        for dropout in (0.2, 0.5)
    ]
    trial_params = [
        (row["trial"], (row["backbone"], row["learning_rate"], row["dropout"]))
        for row in trials
    ]
    assert trial_params == list(enumerate(grid, 1))
    val_count = expected_validation_sizes(scenario).total()
    assert get_single_value(
        (row["train_samples"], row["val_samples"], row["status"]) for row in trials
    ) == (
        len(scenario.readable_images) - val_count,
        val_count,
        "finished",
    )
    assert len({row["val_loss"] for row in trials}) == 12

    best_trial = max(trials, key=lambda row: row["val_accuracy"])
    assert [row for row in trials if row["is_winner"]] == [best_trial]
    all_samples = scenario.labelled_features(scenario.readable_images, "small")
    assert best_trial["val_accuracy"] >= nearest_mean_accuracy(all_samples, all_samples)

    [best_run] = rows(tracking.grid_winner(spark, output))
    assert (best_run["base_model"], best_run["val_accuracy"]) == (
        best_trial["backbone"],
        best_trial["val_accuracy"],
    )
    assert [path.parent.name for path in Path(output).glob("runs/*/model.parquet")] == [
        best_run["run_id"]
    ]
    assert json.loads(
        Path(output, "runs", best_run["run_id"], "class_names.json").read_text("utf-8")
    )["0"]
    best_model_tags = {
        row["run_id"]: row["tag_value"] == "True"
        for row in read_output_rows(spark, output, "run_tags")
        if row["tag_key"] == "best_model"
    }
    assert best_model_tags == {
        row["run_id"]: row["new_best"]
        for row in rows(tracking.grid_leaderboard(spark, output))
    }
    assert (
        get_single_value(
            row["succeeded_runs"] for row in rows(tracking.grid_coverage(spark, output))
        )
        == 1
    )


def test_grid_search_records_failed_trials_and_continues(spark, awkward_tables, output):
    param_grid = {
        "backbones": ("absent", "small"),
        "learning_rates": (0.01,),
        "dropouts": (1.0, 0.2),
    }
    trials = rows(
        training.grid_search_training(
            spark, awkward_tables, output, epochs=2, **param_grid
        ).orderBy("trial")
    )
    assert [
        (row["status"], row["val_loss"] is None, row["is_winner"]) for row in trials
    ] == [("failed", True, False)] * 3 + [("finished", False, True)]
    errors = [
        get_run_params(run).get("error", "")
        for run in sorted(
            read_output_rows(spark, output, "training_runs"),
            key=lambda run: run["run_id"],
        )
    ]
    assert "backbones/absent" in errors[0] and "diverged" in errors[2]


def test_backbone_error_fails_only_its_own_trials(
    spark, awkward_tables, tmp_path, output
):
    model_files = [
        row | {"scaling": "sepia"} if "large" in row["model_uri"] else row
        for row in awkward.TABLES["model_files"]
    ]
    tables = [write_tables(tmp_path, model_files=model_files), awkward_tables]
    trials = rows(
        training.grid_search_training(spark, tables, output, epochs=1).orderBy("trial")
    )
    assert [row["status"] for row in trials] == ["finished"] * 8 + ["failed"] * 4
    errors = [
        get_run_params(run)["error"]
        for run in read_output_rows(spark, output, "training_runs")
        if run["status"] == "FAILED"
    ]
    assert len(errors) == 4 and all("sepia" in error for error in errors)


def test_grid_search_has_no_winner_when_all_trials_fail(spark, awkward_tables):
    trials = rows(
        training.grid_search_training(spark, awkward_tables, backbones=("absent",))
    )
    assert len(trials) == 4 and get_single_value(
        (row["status"], row["is_winner"]) for row in trials
    ) == ("failed", False)


def test_softmax_head_converges_to_optimum(spark, scene, output):
    head_rows = rows(training.fit_softmax_head(spark, scene.tables, output))
    class_names = [row["class_name"] for row in head_rows]
    samples = scene.labelled_features(
        [image for image in scene.readable_images if image["split"] == "train"], "small"
    )
    assert {row["class_name"]: row["images"] for row in head_rows} == Counter(
        label for label, _ in samples
    )

    inputs = np.array([[*features, 1.0] for _, features in samples])
    one_hot_labels = np.array(
        [[name == label for name in class_names] for label, _ in samples]
    )
    penalty = np.array([0.005] * (inputs.shape[1] - 1) + [0.0])

    def evaluate(parameters):
        exp_logits = np.exp(inputs @ parameters.T)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return (
            -np.log(probabilities[one_hot_labels]).mean()
            + (penalty * parameters**2).sum(),
            probabilities,
        )

    parameters = np.array([[*row["weights"], row["bias"]] for row in head_rows])
    objective, p = evaluate(parameters)
    assert get_single_value(row["objective"] for row in head_rows) == pytest.approx(
        objective, rel=1e-9
    )
    assert read_metric_values(spark, output, "objective")[-1] == pytest.approx(
        objective
    )

    # Starting from the fitted parameters, Newton's method converges to the true optimum in a few iterations.
    for _ in range(6):
        gradient = (p - one_hot_labels).T @ inputs / len(
            inputs
        ) + 2 * penalty * parameters
        curvature = p[:, :, None] * (np.eye(len(class_names)) - p[:, None, :])
        hessian = np.einsum(
            "nab,nij->aibj",
            curvature,
            inputs[:, :, None] * inputs[:, None, :],
            optimize=True,
        )
        hessian = hessian.reshape(gradient.size, -1) / len(inputs) + np.diag(
            np.tile(2 * penalty + 1e-9, len(class_names))
        )
        parameters = parameters - np.linalg.solve(hessian, gradient.ravel()).reshape(
            parameters.shape
        )
        min_objective, p = evaluate(parameters)
    assert np.abs(gradient).max() < 1e-8 and objective - min_objective < 0.001


def test_random_forest(spark, tables, output):
    scenario = Scenario(tables)
    result = index_by("object_key", training.forest_smoke_test(spark, tables, output))
    assert (
        len(result) == len(scenario.readable_images)
        and len(get_subset_keys(result, "test")) == len(result) // 5
    )
    assert get_single_value(
        row["accuracy"] for row in result.values()
    ) == pytest.approx(accuracy(result, "test"))
    assert accuracy(result, "test") >= 0.9 * baseline_accuracy(
        scenario,
        "small",
        get_subset_keys(result, "training"),
        get_subset_keys(result, "test"),
    )
    [run] = read_output_rows(spark, output, "training_runs")
    assert (
        get_run_params(run)["trees"] == "100"
        and 0.5 < read_metric_values(spark, output, "weighted_f1")[0] <= 1
    )
    importances = json.loads(
        Path(output, "runs", run["run_id"], "feature_importances.json").read_text(
            "utf-8"
        )
    )
    assert sum(importances.values()) == pytest.approx(1)


def test_training_handles_single_image_dataset(spark, awkward_tables, tmp_path, output):
    tables = write_picture_store(
        tmp_path,
        {"processed_images/train/pike/1.png": awkward.PICTURES[0]},
        awkward_tables,
    )
    [row] = rows(
        training.train_and_promote(spark, tables, output, settings=FAST_SETTINGS)
    )
    assert list(row.values())[1:] == [
        "pike",
        "training",
        "pike",
        1.0,
        None,
        1,
        "Production",
    ]
    # The input also has an unregistered model file with version 1, which must not be served instead of the new model.
    assert [
        row["confidence"]
        for row in rows(scoring.score_dataset(spark, [output, *tables]))
    ] == [1.0]
    assert (
        rows(training.train_staged_model(spark, tables, settings=FAST_SETTINGS)) == []
    )
    [row] = rows(training.fit_softmax_head(spark, tables))
    assert row == {
        "class_name": "pike",
        "images": 1,
        "weights": [0.0] * 9,
        "bias": 0.0,
        "objective": 0.0,
    }
    [row] = rows(training.forest_smoke_test(spark, tables, trees=3))
    assert (row["predicted_class"], row["accuracy"]) == ("pike", None)


def test_training_fails_and_records_error_without_readable_images(
    spark, awkward_tables, tmp_path, output
):
    images = {
        "processed_images/train/pike/1.png": b"",
        "numbered_images/train/1/1.png": awkward.PICTURES[0],
    }
    tables = write_picture_store(tmp_path, images, awkward_tables)
    with pytest.raises(EmptyDatasetError, match="training"):
        training.train_and_promote(spark, tables, output)
    [run] = read_output_rows(spark, output, "training_runs")
    assert (
        run["status"] == "FAILED"
        and "no readable image" in get_run_params(run)["error"]
    )
    with pytest.raises(EmptyDatasetError, match="validation"):
        training.train_best_checkpoint(spark, tables)
    assert rows(training.fit_softmax_head(spark, tables)) == []


def test_rejects_invalid_settings():
    with pytest.raises(JobError, match="at least 1"):
        Settings(batch_size=0)


def test_workflow_resumes_from_failed_stage(spark, tables, output, monkeypatch):
    def simulate_outage(*args):
        raise OSError("outage made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(steps, "register", simulate_outage)
        workflow.training_workflow(spark, tables, output)
    monkeypatch.setattr(steps, "train", simulate_outage)
    [row] = rows(workflow.training_workflow(spark, tables, output))

    stage_log = sorted(
        read_output_rows(spark, output, "workflow_stages"),
        key=lambda entry: entry["ended_at"],
    )
    assert [entry["stage"] for entry in stage_log] == [
        "validate",
        "train",
        "register",
        "register",
        "verify",
        "report",
    ]
    assert [entry["error"] for entry in stage_log if entry["status"] == "failed"] == [
        "outage made up for the test"
    ]

    scenario = Scenario(tables)
    first_valid_id = min(
        entry["environment_id"]
        for entry in run_sql(load_statements()["environment_validation"], tables)
        if entry["passed"]
    )
    [config] = [
        entry
        for entry in run_sql(load_statements()["config_resolved"], tables)
        if entry["environment_id"] == first_valid_id
    ]
    val_count = expected_validation_sizes(scenario).total()
    val_accuracy = accuracy(
        index_by("object_key", spark.read.parquet(f"{output}/runs/*/verdicts.parquet")),
        "validation",
    )
    assert row == {
        **{
            name: config[name]
            for name in ("environment_id", "epochs", "batch_size", "learning_rate")
        },
        "num_classes": len({image["class_name"] for image in scenario.readable_images}),
        "train_samples": len(scenario.readable_images) - val_count,
        "val_samples": val_count,
        "val_accuracy": pytest.approx(val_accuracy),
        "quality": "excellent" if val_accuracy > 0.85 else "good",
        "model_version": scenario.next_version,
        "stage": "Production",
    }
    losses = read_metric_values(spark, output, "val_loss")
    assert len(losses) == config["epochs"] and losses[-1] < losses[0]
    assert (
        f"{val_accuracy:.4f}"
        in spark.read.parquet(f"{output}/runs/*/report.parquet").first().report
    )


def test_workflow_does_not_train_with_invalid_environment(
    spark, awkward_tables, tmp_path, output
):
    tables = [
        write_tables(
            tmp_path, environments=[{"environment_id": 1, "variables_json": "{}"}]
        ),
        awkward_tables,
    ]
    assert rows(workflow.training_workflow(spark, tables, output)) == []
    with pytest.raises(InvalidEnvironmentError, match="no environment 2"):
        workflow.training_workflow(spark, tables, output, environment_id=2)
    with pytest.raises(InvalidEnvironmentError, match=r"ZONE \(missing\)"):
        workflow.training_workflow(spark, tables, output, environment_id=1)
    assert [
        (row["stage"], row["status"])
        for row in read_output_rows(spark, output, "workflow_stages")
    ] == [("validate", "failed")]
    assert not Path(output, "runs").exists()
