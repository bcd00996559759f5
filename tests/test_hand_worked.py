"""Small cases with hand-computed expected results, focusing on boundaries, ties and non-finite values.

All rows, including the configuration values, are synthetic test data.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5
from math import e, log, nan, sqrt

import pytest

from speciesmill.cli import discover_jobs
from tests.awkward import CLASSIFIER, DAY
from tests.helpers import START, assert_rows_equal, at, rows, write_tables

IMAGES = "datasets/processed_images/"
NUMBERED = "datasets/numbered_images/"
FIRST_DAY = at(0).date()
EIGHTH_DAY = at(7 * DAY).date()
EPOCH = START.replace(1970, 1, 1)


def make_bucket_objects(*keys, prefix=IMAGES, content=b"abc"):
    return [
        {
            "object_key": prefix + key,
            "size_bytes": 10,
            "modified_at": at(0),
            "content": content,
        }
        for key in keys
    ]


def model(version, *classes):
    base_fields = {
        "model_uri": f"m{version}",
        "model_name": CLASSIFIER,
        "model_version": version,
    }
    return base_fields | {"layers": [], "classes": [{"name": name} for name in classes]}


def call(number, made=0, logged=None, **members):
    defaults = {
        "http_status": 200,
        "model_version": 1,
        "species_id": 0,
        "confidence": 0.5,
        "client_id": 1,
    }
    timestamps = {
        "predicted_at": at(made),
        "logged_at": at(made if logged is None else logged),
    }
    return {"prediction_id": number, **timestamps, **defaults, **members}


def points(run_id, metric, *values, logged_ms=0):
    base_fields = {"run_id": run_id, "metric": metric, "logged_ms": logged_ms}
    return [
        base_fields | {"step": step, "metric_value": value}
        for step, value in enumerate(values)
        if value is not None
    ]


def run(run_id, status="FINISHED", end_ms=None, experiment="m", **params):
    base_fields = {
        "run_id": run_id,
        "experiment": experiment,
        "status": status,
        "start_ms": 0,
        "end_ms": end_ms,
    }
    return base_fields | {
        "params": [{"name": name, "val": value} for name, value in params.items()]
    }


def events(*history, name="m"):
    """Build registry events from (second, version, type, *details) tuples.

    The details are the run ID for a register event, or the stage and optional archive_existing flag for a transition.
    """
    return [
        {
            "event_id": event_id,
            "event_at": at(second),
            "model_name": name,
            "model_version": version,
            "event_type": event_type,
        }
        | dict(
            zip(
                ["run_id" if event_type == "register" else "stage", "archive_existing"],
                details,
            )
        )
        for event_id, (second, version, event_type, *details) in enumerate(history)
    ]


def make_status_events(*history):
    return [
        {
            "event_id": event_id,
            "request_id": request_id,
            "status": status,
            "event_at": at(second),
            "worker": "w",
        }
        for event_id, (request_id, status, second) in enumerate(history)
    ]


def psi(day_share, baseline_share):
    return (day_share - baseline_share) * log(day_share / baseline_share)


BUCKET_TABLES = {
    "bucket_objects": make_bucket_objects(
        "train/b/1.png",
        "train/b/x/2.JPG",
        "val/b/3.jpeg",
        "train/B/4.png",
        "train/b/5.gif",
    )
}
SAMPLE_OUTPUT_TABLES = {
    "sample_outputs": [
        {
            "output_id": output_id,
            "run_id": "r",
            "phase": "test",
            "epoch": 0,
            "batch_no": batch,
            "label": label,
            "logits": logits,
        }
        for output_id, batch, label, logits in [
            (1, 0, 0, [0.0, 0.0]),
            (1, 0, 0, [0.0, 0.0]),
            (2, 0, 1, [5.0, 5.0]),
            (3, 1, 1, [1000.0, 1001.0]),
            (4, 1, 2, [0.0, 0.0]),
            (5, 2, 0, [nan, 0.0]),
        ]
    ]
}
UNIT_MARGIN_LOSS = log(1 + 1 / e)
REGISTRY = events(
    (0, 1, "register", "a"),
    (0, 2, "register", "gone"),
    (0, 3, "register", "b"),
    (0, 4, "register", None),
    (1, 2, "transition", "Production"),
    (1, 4, "transition", "Production"),
    (1, 1, "transition", "Production", True),
    (2, 3, "delete"),
)
STATUS_EVENTS = make_status_events(
    ("a", "completed", -5),
    ("a", "queued", 0),
    ("b", "queued", 59),
    ("a", "processing", 10),
    ("a", "completed", 60),
)
LATENCY_CALLS = [
    call(n, processing_time_ms=ms)
    for n, ms in [(1, 5.0), (1, 5.0), (2, 15.0), (3, 10005.0), (4, -1.0), (5, nan)]
]
DRIFT_TABLES = {
    "model_files": [model(1, "a", "b")],
    "prediction_log": [
        call(1),
        call(2, 7 * DAY - 1e-6, species_id=1, confidence=1.0),
        call(3, 7 * DAY, confidence=0.9),
    ],
}
LATENCY_BUCKET_BOUNDS = [
    "25",
    "50",
    "75",
    "100",
    "250",
    "500",
    "750",
    "1000",
    "2500",
    "5000",
    "7500",
    "10000",
]

CASES = {
    "integer_label_index": (
        {
            "bucket_objects": make_bucket_objects(
                "train/007/a.PNG",
                "val/x/7/b.jpg",
                "val/3.0/c.png",
                "test/1/d.png",
                prefix=NUMBERED,
            )
        },
        [
            (f"{NUMBERED}train/007/a.PNG", "train", 7),
            (f"{NUMBERED}val/x/7/b.jpg", "val", 7),
        ],
    ),
    "dataset_manifest": (
        BUCKET_TABLES,
        [
            (3, 1, 0, 4, 2, ["B", "b"])
            + (
                {split: f"{IMAGES}{split}/" for split in ("train", "val", "test")}
                | {"annotations": "datasets/annotations/"},
            )
        ],
    ),
    "split_class_counts": (
        BUCKET_TABLES,
        [("train", "b", 2, 20), ("train", "B", 1, 10), ("val", "b", 1, 10)]
        + [("train", None, 3, 30), ("val", None, 1, 10), (None, None, 4, 40)],
    ),
    "class_balance": (
        BUCKET_TABLES,
        [("b", 3, 0.75, 2.0, sqrt(2)), ("B", 1, 0.25, 2.0, sqrt(2))],
    ),
    "duplicate_content": (
        BUCKET_TABLES,
        [(md5(b"abc").hexdigest(), 4, 2, f"{IMAGES}train/B/4.png", 9)],
    ),
    "class_vocabulary_diff": (
        BUCKET_TABLES | {"model_files": [model(1, "c", "b"), model(2, "b")]},
        [
            (1, "c", 0, None, "model_only"),
            (1, "b", 1, 1, "same_index"),
            (1, "B", None, 0, "dataset_only"),
        ]
        + [(2, "b", 0, 1, "other_index"), (2, "B", None, 0, "dataset_only")],
    ),
    "directory_validation_split": (
        {
            "bucket_objects": make_bucket_objects(
                *(f"train/a/{n}.png" for n in (2, 3, 4, 5, 10)),
                "train/b/1.png",
                "val/a/0.png",
            )
        },
        [
            (f"{IMAGES}train/a/10.png", "a", 1, "validation"),
            (f"{IMAGES}train/b/1.png", "b", 1, "training"),
        ]
        + [(f"{IMAGES}train/a/{n}.png", "a", n, "training") for n in (2, 3, 4, 5)],
    ),
    "epoch_accuracy_loss": (
        SAMPLE_OUTPUT_TABLES,
        [("r", "test", 0, 3, 2, 200 / 3, (log(2) + UNIT_MARGIN_LOSS) / 2)],
    ),
    "heldout_metrics": (
        SAMPLE_OUTPUT_TABLES,
        [("r", "test", 0, 3, 2 / 3, 1.0, 1.0, (2 * log(2) + UNIT_MARGIN_LOSS) / 3)],
    ),
    "confusion_matrix": (
        SAMPLE_OUTPUT_TABLES,
        [("r", 0, 0, 1, 1.0), ("r", 1, 0, 1, 0.5), ("r", 1, 1, 1, 0.5)],
    ),
    "class_report": (
        SAMPLE_OUTPUT_TABLES,
        [
            ("r", 0, 1, 2, 1, 0.5, 1.0, 2 / 3, 2 / 3, 2 / 3),
            ("r", 1, 2, 1, 1, 1.0, 0.5, 2 / 3, 2 / 3, 2 / 3),
        ],
    ),
    "metric_curves": (
        {
            "run_metrics": points("r", "val_loss", 9.0, 2.0)
            + points("r", "val_loss", 1.0, logged_ms=1)
            + points("r", "val_loss", None, nan)
            + points("r", "train_accuracy", 80.0)
            + points("r", "other", 1.0, 1.0, 1.0)
        },
        [("r", 0, None, 80.0, 1.0, None), ("r", 1, None, None, None, None)],
    ),
    "best_epoch": (
        {
            "run_metrics": points("r", "val_accuracy", nan, 0.7, 0.7)
            + points("r", "val_loss", 3.0, 2.0, 1.0)
            + points("zero", "val_accuracy", 0.0)
        },
        [("r", 1, 0.7, 2.0)],
    ),
    "early_stopping": (
        {
            "run_metrics": points("r", "val_loss", 2.0, 1.0, 1.0, None, nan, 1.5, 0.1)
            + points("s", "val_loss", nan, nan)
        },
        [("r", True, 5, 1, 1.0, 1), ("s", False, 1, None, None, 0)],
    ),
    "lr_plateau_halving": (
        {
            "run_metrics": points("r", "val_loss", 1.0, 0.99995, nan, 2.0, 2.0),
            "training_runs": [run("r", learning_rate="3e-7")],
        },
        [
            ("r", 0, 3e-7, 3e-7, False),
            ("r", 1, 3e-7, 3e-7, False),
            ("r", 2, 3e-7, 1.5e-7, True),
        ]
        + [("r", 3, 1.5e-7, 1.5e-7, False), ("r", 4, 1.5e-7, 1e-7, True)],
    ),
    "training_dashboard": (
        {
            "training_runs": [
                run("a", end_ms=1500),
                run("b", end_ms=-1),
                run("c", "FAILED", 0),
                run("d", "RUNNING"),
            ],
            "run_metrics": [
                *points("a", "final_val_accuracy", 0.5),
                *points("b", "final_val_accuracy", 0.7),
            ]
            + points("c", "final_val_accuracy", 0.9),
        },
        [("m", 4, 2, 1, 1.5, 0.75, 0.7, 0.6)],
    ),
    "latest_versions": (
        {"registry_events": REGISTRY},
        [("m", "Production", 1, "a", 1), ("m", "Archived", 4, None, 2)],
    ),
    "version_lineage": (
        {
            "registry_events": REGISTRY,
            "training_runs": [run("a", base_model="small")],
            "run_metrics": points("a", "val_accuracy", 0.9, 0.8),
        },
        [("m", 1, "Production", "a", True, "m", "FINISHED", EPOCH, "small", 0.8)]
        + [
            ("m", 2, "Archived", "gone", False, *[None] * 5),
            ("m", 4, "Archived", None, False, *[None] * 5),
        ],
    ),
    "unregistered_runs": (
        {
            "registry_events": REGISTRY,
            "training_runs": [
                run("b"),
                run("c"),
                run("d", experiment="M"),
                run("e", "KILLED"),
            ],
        },
        [("c", "m", EPOCH, True), ("d", "M", EPOCH, False)],
    ),
    "upload_admission": (
        {
            "uploads": [
                {
                    "upload_id": upload_id,
                    "received_at": at(0),
                    "content_type": content_type,
                    "declared_bytes": size,
                }
                for upload_id, (content_type, size) in enumerate(
                    [
                        ("image/png", 10485760),
                        ("image/png", 10485761),
                        ("image/", -1),
                        ("Image/png", 1),
                        (None, None),
                    ]
                )
            ]
        },
        [
            (0, "ok", True),
            (1, "too_large", False),
            (2, "unknown_size", False),
            (3, "not_image", False),
            (4, "not_image", False),
        ],
    ),
    "request_chunks": (
        {
            "request_messages": [
                {"msg_partition": 0, "msg_offset": 1, "appended_at": at(0)}
                | {
                    "payload": json.dumps(
                        {
                            "request_id": "a",
                            "image_urls": ["quick"] * 32 + ["slow", "unknown"],
                        }
                    )
                }
            ]
            * 2,
            "web_images": [
                {"image_url": "quick", "elapsed_ms": 3},
                {"image_url": "slow", "elapsed_ms": 10001},
            ],
        },
        [(0, 1, 0, 32, 96, 96), (0, 1, 1, 2, 10000, 10096)],
    ),
    "request_backlog": (
        {"status_events": STATUS_EVENTS},
        [(at(0), 2, 0, 2), (at(60), 0, 1, 1)],
    ),
    "worker_throughput": (
        {"status_events": STATUS_EVENTS},
        [
            (at(-5).date(), "w", 0, 1, *[None] * 3),
            (FIRST_DAY, "w", 1, 1, 10.0, 50.0, 50.0),
        ],
    ),
    "serving_counters": (
        {
            "prediction_log": [
                call(n, offset_seconds, image_hash="h")
                for n, offset_seconds in enumerate([0, 3599.999999, 3600])
            ]
            + [
                call(8, 1, image_hash="h", http_status=400, processing_time_ms=4.0),
                call(9, http_status=399),
            ]
        },
        [(FIRST_DAY, 5, 1, 0.2, 1, 2, 1 / 3, 4.0)],
    ),
    "latency_percentiles": (
        {"prediction_log": LATENCY_CALLS},
        [(FIRST_DAY, 3, 15.0, 15 + 0.9 * 9990, 15 + 0.98 * 9990)],
    ),
    "latency_histogram": (
        {"prediction_log": LATENCY_CALLS},
        [
            (FIRST_DAY, "5", 1, 5.0),
            (FIRST_DAY, "10", 1, 5.0),
            (FIRST_DAY, "+Inf", 3, 10025.0),
        ]
        + [(FIRST_DAY, bound, 2, 20.0) for bound in LATENCY_BUCKET_BOUNDS],
    ),
    "prediction_counter": (
        {
            "model_files": [model(1, "a")],
            "prediction_log": [
                call(1, confidence=0.795),
                call(2, confidence=0.7949),
                call(3, confidence=nan),
            ],
        },
        [(name, band, 1) for name in ("a", None) for band in ("high", "medium")]
        + [("a", None, 2), (None, None, 2)],
    ),
    "confidence_by_class": (
        {
            "model_files": [model(1, "a"), model(2, "b", "a")],
            "prediction_log": [
                call(1, confidence=0.0),
                call(2, model_version=2, species_id=1, confidence=1.0),
            ]
            + [call(3, species_id=1), call(4, species_id=-1), call(5, confidence=1.01)],
        },
        [("a", 2, 0.5, 0.0, 1.0), ("Unknown", 2, 0.5, 0.5, 0.5)],
    ),
    "recent_predictions": (
        {
            "prediction_log": [
                call(0, 1),
                *map(call, range(1, 12)),
                call(11),
                call(12, 9, client_id=None),
            ]
        },
        [(1, 1, 0, at(1), "Unknown", 0.5)]
        + [(1, rank, 13 - rank, at(0), "Unknown", 0.5) for rank in range(2, 11)],
    ),
    "version_in_use": (
        {
            "registry_events": events(
                (0, 1, "register"), (5, 1, "transition", "Production"), name=CLASSIFIER
            ),
            "prediction_log": [
                call(1, 4.999999),
                call(2, 5),
                call(3, 6, http_status=500),
                call(4, model_version=2),
            ],
        },
        [(FIRST_DAY, 1, 3, 0.75, 1, 0.5, 1), (FIRST_DAY, 2, 1, 0.25, 0, 0.5, 1)],
    ),
    "late_arrivals": (
        {
            "prediction_log": [
                call(1, 700),
                call(2, 100, 701),
                call(3, 99.999999, 701),
                call(4, 0, 700),
            ]
        },
        [(at(0), 4, 1, 700.0)],
    ),
    "frequent_images_approx": (
        {
            "prediction_log": [
                call(n, image_hash="often" if n < 4 else str(n))
                for n in (0, *range(2000))
            ]
            + [call(-1)]
        },
        [("often", 4, 2000)],
    ),
    "class_drift": (
        DRIFT_TABLES,
        [
            (EIGHTH_DAY, name, 1, calls, term, psi(1, 0.5) + psi(0.0001, 0.5))
            for name, calls, term in [("a", 1, psi(1, 0.5)), ("b", 0, psi(0.0001, 0.5))]
        ],
    ),
    "confidence_drift": (
        DRIFT_TABLES,
        [(EIGHTH_DAY, 1, 0.9, 0.75, psi(1, 0.5) + psi(0.0001, 0.5))],
    ),
    "config_sync_check": (
        {
            "environments": [
                {
                    "environment_id": 1,
                    "variables_json": '{"A": "1", "B": "old", "D": "kept"}',
                    "secret_json": json.dumps(
                        {"entries": [{"key": key, "text_value": "1"} for key in "ABC"]}
                    ),
                }
            ]
        },
        [(1, "A", "in_sync"), (1, "B", "stale"), (1, "C", "missing")],
    ),
    "config_import": (
        {
            "environments": [
                {
                    "environment_id": 1,
                    "variables_json": '{"R": 0.0001, "L": 0.12345678901234567890, '
                    '"N": [1.50, {"1": "2"}], "E": "5", "E": null}',
                    "secret_json": '{"entries": [{"key": "A", "text_value": "1", "x": 1, "x": 2}, 7, null, '
                    r'"{\"key\": \"spelt\", \"text_value\": \"1\"}", {"key": "B", "text_value": 1e-4}]}',
                },
                {"environment_id": 2, "variables_json": "{1: 2}"},
                {"environment_id": 3, "variables_json": '{"A": 01}'},
            ]
        },
        [
            (1, "R", "0.0001", "Kept"),
            (1, "L", "0.12345678901234567890", "Kept"),
            (1, "N", '[1.50,{"1":"2"}]', "Kept"),
        ]
        + [
            (1, "E", "5", "Kept"),
            (1, "A", "1", "Created"),
            (1, "B", "1e-4", "Created"),
        ],
    ),
    "config_resolved": (
        {
            "environments": [
                {
                    "environment_id": 1,
                    "variables_json": '{"EPOCHS": "5", "EPOCHS": null, "BATCH_SIZE": 16}',
                }
            ]
        },
        [(1, 9, 224, 16, 5, 0.001, "http://localhost:5000")],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory, empty_tables):
    """Return a future for each selected case. The jobs are small, so running them concurrently is faster."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    input_dirs = {
        name: [
            write_tables(tmp_path_factory.mktemp(name), **CASES[name][0]),
            empty_tables,
        ]
        for name in names
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda job_name: rows(
                    discover_jobs()[job_name](spark, input_dirs[job_name])
                ),
                name,
            )
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(results, name):
    actual = results[name].result()
    assert actual
    assert_rows_equal(
        actual, [dict(zip(actual[0], values, strict=True)) for values in CASES[name][1]]
    )
