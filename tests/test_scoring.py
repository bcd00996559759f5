"""Tests comparing the scoring jobs with plain Python reference implementations."""

import json
import math
import re
from dataclasses import replace
from datetime import timedelta
from hashlib import md5
from statistics import fmean

import pytest

from speciesmill.errors import JobError, ModelNotFoundError
from speciesmill.operators.scoring import split_traffic
from speciesmill.plans import scoring
from speciesmill.sources import models
from speciesmill.sources.catalog import read_table
from speciesmill.streaming import worker
from tests import awkward
from tests.brute_force import simulate_cache, network_output, predict_species
from tests.helpers import (
    assert_rows_equal,
    at,
    index_by,
    executed_plans,
    rows,
    using_settings,
    write_tables,
    read_output_rows,
    read_output_lines,
)


def digest(upload):
    return None if upload["content"] is None else md5(upload["content"]).hexdigest()


def test_score_dataset(spark, scene, output):
    def expected_row(image):
        prediction = predict_species(image["rgb"], scene.served)
        confidence_pct = math.floor(100 * prediction["confidence"] + 0.5)
        return {
            "object_key": image["object_key"],
            "model_version": scene.served["model_version"],
            "species_id": prediction["species_id"],
            "species_name": prediction["species_name"],
            "description": scene.served["classes"][prediction["species_id"]][
                "description"
            ]
            or "unavailable",
            "confidence": prediction["confidence"],
            "band": (
                "high"
                if confidence_pct >= 80
                else "medium" if confidence_pct >= 60 else "low"
            ),
            "matches_folder": prediction["species_name"] == image["class_name"],
        }

    expected = list(map(expected_row, scene.readable_images))
    assert_rows_equal(
        rows(scoring.score_dataset(spark, scene.tables, output)), expected
    )
    assert_rows_equal(read_output_rows(spark, output, "dataset_predictions"), expected)
    assert len(read_output_rows(spark, output, "unreadable_images")) == len(
        scene.images
    ) - len(expected)


def test_top_predictions(spark, scene):
    expected = []
    for upload in scene.readable_uploads:
        ranked = sorted(
            enumerate(network_output(upload["rgb"], scene.served)),
            key=lambda pair: -pair[1],
        )
        for rank, (species_id, probability) in enumerate(ranked[:3], 1):
            label = {
                "species_id": species_id,
                "species_name": scene.served["classes"][species_id]["name"],
            }
            expected.append(
                {
                    "upload_id": upload["upload_id"],
                    "rank": rank,
                    **label,
                    "probability": probability,
                }
            )
    assert_rows_equal(rows(scoring.top3_predictions(spark, scene.tables)), expected)


@pytest.mark.parametrize(
    ("version", "species"),
    [(5, [[0, 1, 2]]), (1, [[0, 1], [1, 0]])],
    ids=["ties", "two classes"],
)
def test_top_predictions_with_edge_case_models(
    spark, awkward_tables, tmp_path, version, species
):
    first_event = awkward.TABLES["registry_events"][0] | {"model_version": version}
    events = [
        first_event,
        first_event
        | {"event_id": 1, "event_type": "transition", "stage": "Production"},
    ]
    upload = awkward.TABLES["uploads"][0] | {"content": awkward.PICTURES[0]}
    tables = [
        write_tables(tmp_path, registry_events=events, uploads=[upload]),
        awkward_tables,
    ]
    assert [
        row["species_id"]
        for row in rows(scoring.top3_predictions(spark, tables).orderBy("rank"))
    ] in species


def test_class_probabilities(spark, scene, output):
    class_names = [entry["name"] for entry in scene.served["classes"]]
    probabilities_by_hash = {
        digest(upload): dict(
            zip(class_names, network_output(upload["rgb"], scene.served))
        )
        for upload in scene.readable_uploads
    }
    expected = [
        {"image_hash": image_hash, "species_name": name, "probability": probability}
        for image_hash, probabilities in probabilities_by_hash.items()
        for name, probability in probabilities.items()
    ]
    assert_rows_equal(
        rows(scoring.class_probabilities(spark, scene.tables, output)), expected
    )
    documents = list(map(json.loads, read_output_lines(output, "class_probabilities")))
    assert len(documents) == len(probabilities_by_hash)
    assert all(
        doc["probabilities"] == pytest.approx(probabilities_by_hash[doc["image_hash"]])
        for doc in documents
    )


@pytest.mark.parametrize("seconds", [3600, 0])
def test_online_scoring(spark, scene, output, seconds):
    ttl = timedelta(seconds=seconds)
    labels = simulate_cache(
        [
            (digest(row), row["received_at"], row["upload_id"])
            for row in scene.readable_uploads
        ],
        ttl,
    )
    error_response = {
        "http_status": 400,
        **dict.fromkeys(["species_id", "species_name", "confidence", "model_version"]),
        "cached": False,
    }
    expected = {
        row["upload_id"]: {
            "upload_id": row["upload_id"],
            "image_hash": digest(row),
            **error_response,
        }
        for row in scene.uploads
    }
    expiry_by_hash = {}
    for row in sorted(scene.readable_uploads, key=lambda row: row["received_at"]):
        hit, written_at = labels[row["upload_id"]]
        prediction = predict_species(row["rgb"], scene.served)
        expected[row["upload_id"]].update(
            prediction,
            http_status=200,
            model_version=scene.served["model_version"],
            cached=hit,
        )
        expiry_by_hash[digest(row)] = written_at + ttl

    assert_rows_equal(
        rows(
            scoring.online_scoring_cached(
                spark, scene.tables, output, cache_seconds=seconds
            )
        ),
        list(expected.values()),
    )
    cache_entries = read_output_rows(spark, output, "prediction_cache")
    assert sorted(
        (row["image_hash"], row["expires_at"]) for row in cache_entries
    ) == sorted(expiry_by_hash.items())


def test_evaluate_model_versions(spark, scene, output):
    images = [image for image in scene.readable_images if image["split"] == "test"]

    def expected_metrics(version, model):
        class_names = [entry["name"] for entry in model["classes"]]
        outputs = [network_output(image["rgb"], model) for image in images]
        label_probs = [
            dict(zip(class_names, probs)).get(image["class_name"])
            for image, probs in zip(images, outputs)
        ]
        return {
            "model_version": version,
            "images": len(images),
            "unknown_class_images": label_probs.count(None),
            "accuracy": fmean(
                predict_species(image["rgb"], model)["species_name"]
                == image["class_name"]
                for image in images
            ),
            "top5_accuracy": fmean(
                p is not None and sum(q > p for q in probs) < 5
                for p, probs in zip(label_probs, outputs)
            ),
            "loss": fmean(-math.log(max(p or 0, 1e-7)) for p in label_probs),
        }

    expected = [expected_metrics(*pair) for pair in scene.classifiers.items()]
    assert_rows_equal(
        rows(scoring.evaluate_model_versions(spark, scene.tables, output)), expected
    )
    assert len(read_output_rows(spark, output, "version_metrics")) == 3 * len(expected)


def test_served_class_report(spark, scene):
    test_images = (image for image in scene.readable_images if image["split"] == "test")
    pairs = [
        (
            image["class_name"],
            predict_species(image["rgb"], scene.served)["species_name"],
        )
        for image in test_images
    ]
    result = index_by("class_name", scoring.served_class_report(spark, scene.tables))
    assert set(result) == {name for pair in pairs for name in pair}
    for name, row in result.items():
        support, predicted = (names.count(name) for names in zip(*pairs))
        assert (row["support"], row["predicted"], row["correct"]) == (
            support,
            predicted,
            pairs.count((name, name)),
        )
        assert row["f1"] == pytest.approx(2 * row["correct"] / (support + predicted))
        assert row["macro_f1"] == pytest.approx(
            fmean(class_row["f1"] for class_row in result.values())
        )


def test_version_agreement(spark, scene):
    preds_by_version = {
        version: [predict_species(row["rgb"], model) for row in scene.readable_uploads]
        for version, model in scene.classifiers.items()
    }
    served_version = scene.served["model_version"]
    expected = []
    for version, preds in preds_by_version.items():
        matches = sum(
            pred["species_name"] == served["species_name"]
            for pred, served in zip(preds, preds_by_version[served_version])
        )
        counts = {
            "uploads": len(preds),
            "agreeing": matches,
            "agreement": matches / len(preds),
        }
        confidence = fmean(pred["confidence"] for pred in preds)
        expected.append(
            {
                "model_version": version,
                "served_version": served_version,
                **counts,
                "mean_confidence": confidence,
            }
        )
    assert_rows_equal(rows(scoring.version_agreement(spark, scene.tables)), expected)


def test_traffic_split(spark, scene, output):
    result = index_by(
        "client_id", scoring.ab_traffic_split(spark, scene.tables, output)
    )
    expected = []
    for client_id in {row["client_id"] for row in scene.readable_uploads} - {None}:
        arm = result[client_id]["arm"]
        model = {"A": scene.served, "B": scene.staged}[arm]
        confidences = [
            predict_species(row["rgb"], model)["confidence"]
            for row in scene.readable_uploads
            if row["client_id"] == client_id
        ]
        assignment = {
            "client_id": client_id,
            "uploads": len(confidences),
            "arm": arm,
            "model_version": model["model_version"],
        }
        expected.append(assignment | {"mean_confidence": fmean(confidences)})
    assert_rows_equal(list(result.values()), expected)

    clients_per_arm = {
        row["arm"]: row["clients"]
        for row in read_output_rows(spark, output, "arm_totals")
    }
    assert sum(clients_per_arm.values()) == len(result)
    assert abs(clients_per_arm["A"] - len(result) / 2) <= 2.5 * math.sqrt(len(result))


def test_both_arms_use_served_model_when_none_is_staged(
    spark, awkward_tables, tmp_path
):
    events = [
        event
        for event in awkward.TABLES["registry_events"]
        if event["stage"] != "Staging"
    ]
    result = rows(
        scoring.ab_traffic_split(
            spark, [write_tables(tmp_path, registry_events=events), awkward_tables]
        )
    )
    assert {(row["arm"], row["model_version"]) for row in result} == {
        (arm, awkward.SERVED_VERSION) for arm in "AB"
    }


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_dataset,
        scoring.top3_predictions,
        scoring.class_probabilities,
        scoring.online_scoring_cached,
        scoring.version_agreement,
        scoring.ab_traffic_split,
        worker.batch_scoring_stream,
        worker.batch_result_messages,
        worker.batch_request_workflow,
    ],
)
def test_job_requires_served_model_but_accepts_empty_input(
    spark, awkward_tables, tmp_path, job
):
    with pytest.raises(ModelNotFoundError):
        job(
            spark,
            [write_tables(tmp_path / "no-model", registry_events=[]), awkward_tables],
        )
    empty_tables = write_tables(
        tmp_path / "no-pictures", uploads=[], bucket_objects=[], request_messages=[]
    )
    assert rows(job(spark, [empty_tables, awkward_tables])) == []


@pytest.mark.parametrize(
    "job", [scoring.evaluate_model_versions, scoring.version_agreement]
)
def test_versions_exceeding_broadcast_limit_are_scored_in_groups(
    spark, awkward_tables, monkeypatch, job
):
    expected = rows(job(spark, awkward_tables))
    monkeypatch.setattr(models, "MAX_WEIGHTS", 600)
    assert_rows_equal(rows(job(spark, awkward_tables)), expected)
    monkeypatch.setattr(models, "MAX_WEIGHTS", 100)
    with pytest.raises(JobError, match="too many"):
        job(spark, awkward_tables)


def test_online_scoring_reuses_unexpired_cache_entries_and_is_idempotent(
    spark, awkward_tables, tmp_path, output
):
    def score_uploads(folder, *uploads):
        records = [
            {
                "upload_id": seconds,
                "received_at": at(seconds),
                "content": awkward.PICTURES[i],
            }
            for seconds, i in uploads
        ]
        tables = [write_tables(tmp_path / folder, uploads=records), awkward_tables]
        return index_by(
            "upload_id", scoring.online_scoring_cached(spark, tables, output)
        )

    first_run = score_uploads("first", (0, 0))
    later_uploads = [(60, 0), (61, 1), (3600, 0), (3601, 0)]
    second_run = score_uploads("second", *later_uploads)
    assert {upload_id: row["cached"] for upload_id, row in second_run.items()} == {
        60: True,
        61: False,
        3600: False,
        3601: True,
    }
    assert second_run[60] == first_run[0] | {"upload_id": 60, "cached": True}
    assert (
        score_uploads("second again", *later_uploads) == second_run
        and score_uploads("first again", (0, 0)) == first_run
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.online_scoring_cached,
        scoring.class_probabilities,
        scoring.ab_traffic_split,
    ],
)
def test_image_content_is_not_sorted_or_shuffled(spark, awkward_tables, tmp_path, job):
    num_files = 2 * spark.sparkContext.defaultParallelism
    for start in range(num_files):
        write_tables(tmp_path, uploads=awkward.TABLES["uploads"][start::num_files])
    with using_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    ), executed_plans(spark) as plans:
        rows(job(spark, [str(tmp_path), awkward_tables]))
    shuffle_sort_nodes = [
        node
        for plan in plans
        for node in re.findall(r"\) (?:Exchange|Sort)\w*.*\nInput .*", plan)
    ]
    assert shuffle_sort_nodes and not any(
        "content" in node for node in shuffle_sort_nodes
    )


def test_upload_is_scored_only_by_assigned_arm(spark, awkward_tables):
    model = models.load_served_model(spark, awkward_tables)
    uploads_df = read_table(spark, awkward_tables, "uploads")
    arm_a_df = split_traffic(uploads_df, model, model).filter("arm = 'A'")
    arm_a_uploads_df = uploads_df.filter(
        uploads_df.client_id.isin(list(index_by("client_id", arm_a_df)))
    )
    assert_rows_equal(
        rows(
            split_traffic(
                arm_a_uploads_df, model, replace(model, scaling="raises when used")
            )
        ),
        rows(arm_a_df),
    )
