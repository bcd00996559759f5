"""Small test tables covering the edge cases the schemas allow: nulls, duplicates, ties, boundary values and hot keys.

All data is synthetic, including the credentials and the deliberately corrupt files and malformed JSON.
"""

import json
import math
from datetime import timedelta
from random import Random

import numpy as np

from speciesmill.operators.settings import DEFAULTS, REQUIRED_VARIABLES
from tests.brute_force import random_picture
from tests.helpers import at

random = Random(7)
DAY = 86400
CLASSIFIER = "species-classifier"
SERVED_VERSION, STAGED_VERSION = 2, 3

PIXELS = dict(random_picture(seed) for seed in range(60))
"""RGB pixels of each valid image, keyed by its encoded bytes."""

PICTURES = list(PIXELS)
INVALID_PICTURES = [
    b"",
    b"<html>gone</html>",
    PICTURES[1][:-20],
    b"\xff\xd8\xff\xe0 cut off",
]


def pick(*choices):
    return random.choice(choices)


def usual_or_rare(common_value, *rare_values):
    return common_value if random.random() < 0.8 else pick(*rare_values)


def skewed_choice(choices):
    """Return the first choice with probability 1/3, otherwise sample uniformly from all choices."""
    return choices[0] if random.random() < 1 / 3 else random.choice(choices)


def content():
    return usual_or_rare(skewed_choice(PICTURES), *PICTURES[:6], *INVALID_PICTURES)


def with_duplicates(records: list[dict]) -> list[dict]:
    all_records = (
        records + random.sample(records, len(records) // 10) + records[:1] * 20
    )
    return random.sample(all_records, len(all_records))


def bucket_objects():
    classes = [
        "pike",
        "Pike",
        "ölig_éel",
        "o'neil__two words",
        "\U0001f41f",
        "Ａ",
        "a.b",
        "",
        "datasets",
        ".DS_Store",
    ]
    name_templates = [
        "{}.PNG",
        "{}.Jpeg",
        "sub/{}.jpg",
        "/{}.png",
        "{}.txt",
        "{}/",
        "._{}.png",
        "_{}",
        "{} [50%]+é*?.png",
    ]
    name_templates += [
        "{}.png\n",
        "a\n{}.png",
        "{}.png/inner.png",
        "k=v/{}._COPYING_",
        "../{}~!.png",
        "写" * 120 + "{}.png",
        "{}:{{a}}.gz",
    ]
    keys = {
        "datasets/processed_images/test/alone/.png",
        "datasets/metadata.json",
        "incoming/annotations/a.json",
    }
    keys |= {
        "incoming/README.md",
        "incoming/metadata.json",
        "incoming/raw/x.png",
        "datasets/processed_images/train/x.png",
    }
    keys |= {
        "datasets/processed_images/val/pike/both",
        "datasets/processed_images/val/pike/both/ways.png",
    }
    for _ in range(700):
        name = usual_or_rare("{}.png", *name_templates).format(random.randrange(60))
        split = usual_or_rare(
            skewed_choice(["train", "val", "test"]), "train", "Train", "train_old"
        )
        keys.add(
            f"{usual_or_rare('datasets', 'incoming')}/processed_images/{split}/{skewed_choice(classes)}/{name}"
        )
    for index in range(120):
        folder = usual_or_rare(
            pick("7", "007", "12", "deep/3"),
            "3.0",
            "7b",
            "-1",
            "1234567890",
            "999999999",
            "٣",
            "5/sub",
            "",
        )
        split = pick("train", "train", "val", "test")
        extension = usual_or_rare("png", "JPG", "gif")
        keys.add(f"datasets/numbered_images/{split}/{folder}/{index}.{extension}")
    return [
        {
            "object_key": key,
            "size_bytes": random.randrange(10**12),
            "modified_at": at(len(key)),
            "content": content(),
        }
        for key in sorted(keys)
    ]


def model_files():
    rng = np.random.default_rng(0)

    def make_layer(num_inputs, num_outputs, activation, std=0.6):
        params = rng.normal(0, std, (num_outputs, num_inputs + 1)).astype(np.float32)
        return {
            "weights": params[:, 1:].tolist(),
            "bias": params[:, 0].tolist(),
            "activation": activation,
        }

    def make_model(uri, name, version, size, scaling, classes=(), std=0.6):
        layers = [make_layer(3 * size * size, 9, "relu")] + [
            make_layer(9, len(classes), "softmax", std)
        ] * bool(classes)
        class_records = [
            {"name": name, "description": pick(None, "", f"About {name}.")}
            for name in classes
        ]
        identifiers = {"model_uri": uri, "model_name": name, "model_version": version}
        return identifiers | {
            "image_size": size,
            "scaling": scaling,
            "layers": layers,
            "classes": class_records,
        }

    class_names = [
        "a.b",
        "pike",
        'say "eel"',
        "ölig_éel",
        "\U0001f41f",
        "Pike",
        "alone",
    ]
    return [
        make_model("backbones/small", "backbone-small", 1, 2, "signed"),
        make_model("backbones/medium", "backbone-medium", 1, 3, "unit"),
        make_model("backbones/large", "backbone-large", 1, 5, "standard"),
        make_model("models/1", CLASSIFIER, 1, 1, "unit", ["Pike", "pike"]),
        make_model("models/2", CLASSIFIER, SERVED_VERSION, 4, "signed", class_names),
        make_model(
            "models/3",
            CLASSIFIER,
            STAGED_VERSION,
            3,
            "standard",
            class_names[::-1],
            std=90,
        ),
        make_model("models/all-tied", CLASSIFIER, 5, 2, "unit", class_names[1:], std=0),
        make_model("models/other", "other", SERVED_VERSION, 2, "unit", ["x", "y", "z"]),
    ]


def uploads():
    return [
        {
            "upload_id": upload_id,
            "received_at": at(600 * random.randrange(40) - usual_or_rare(0, 1e-6)),
            "client_id": skewed_choice([7, None, *range(100, 130)]),
            "content_type": usual_or_rare(
                "image/png", None, "Image/png", " image/png", "image/", "text/html"
            ),
            "declared_bytes": pick(0, 5, None, -1, 10485760, 10485761),
            "content": usual_or_rare(content(), None, PICTURES[0]),
        }
        for upload_id in random.sample(range(10**6), 300)
    ]


def prediction_log():
    def make_prediction(prediction_id):
        offset_seconds = (
            random.randrange(10) * DAY
            + 300 * random.randrange(-30, 30)
            + usual_or_rare(0, -1e-6, 1e-6, 59.999999)
        )
        return {
            "prediction_id": prediction_id,
            "predicted_at": at(offset_seconds),
            "logged_at": at(
                offset_seconds + usual_or_rare(0, 300, 600, 900, -1200, 2 * DAY)
            ),
            "client_id": skewed_choice([7, None, *range(100, 110)]),
            "image_hash": skewed_choice(
                ["hot", None, "", "HOT", *map(str, range(12)), f"once-{prediction_id}"]
            ),
            "model_version": pick(1, 2, 2, 3, 4, 99, None),
            "http_status": usual_or_rare(200, 201, 399, 400, 500),
            "species_id": usual_or_rare(random.randrange(3), None, -1, 6, 7),
            "confidence": usual_or_rare(
                random.random(),
                None,
                math.nan,
                0.0,
                1.0,
                0.795,
                0.595,
                0.7949,
                0.3,
                -0.1,
                1.1,
            ),
            "processing_time_ms": usual_or_rare(
                skewed_choice([25.0, 900 * random.random()]),
                None,
                math.nan,
                math.inf,
                -1.0,
                0.0,
                2e4,
            ),
        }

    error_record = {
        "prediction_id": -1,
        "predicted_at": at(-3 * DAY),
        "logged_at": at(0),
        "http_status": 503,
    }
    return with_duplicates(
        [*map(make_prediction, random.sample(range(10**6), 2500)), error_record]
    )


URLS = [
    'https://pictures.example/é "1".png',
    "",
    *(f"https://pictures.example/{n}.png" for n in range(50)),
]
REQUEST_IDS = [
    "reused",
    "",
    "Reused",
    "123",
    'quote " é',
    *(f"request-{n}" for n in range(60)),
]


def web_images():
    return [
        {
            "image_url": url,
            "http_status": usual_or_rare(200, None, 399, 400, 404),
            "elapsed_ms": usual_or_rare(random.randrange(900), 10000, 10001),
            "content": usual_or_rare(content(), None, PICTURES[2]),
        }
        for url in URLS[1:-5]
    ] + [
        {
            "image_url": URLS[0],
            "http_status": 200,
            "elapsed_ms": 10000,
            "content": PICTURES[3],
        }
    ]


def request_messages():
    def make_payload():
        body = {
            "request_id": skewed_choice(REQUEST_IDS),
            "image_urls": [
                skewed_choice(URLS) for _ in range(pick(0, 1, 3, 32, 33, 70))
            ],
        }
        text = json.dumps(
            body
            | pick({}, {"num_images": "many", "timestamp": 5, "broken": {"a": [1]}}),
            indent=pick(None, 1),
        )
        invalid_overrides = [
            {"request_id": value} for value in (None, 5, True, ["a"], {"a": "b"})
        ]
        invalid_overrides += [
            {"image_urls": value}
            for value in (
                None,
                "[]",
                '["a"]',
                [1],
                ["a", None],
                [None],
                ["a", ["b"]],
                {},
            )
        ]
        malformed_payloads = [
            None,
            "",
            "null",
            "{}",
            '""',
            "[]",
            text[:-1],
            f"[{text}]",
            text + " x",
            text + text,
            f"{text},{text}",
        ]
        malformed_payloads += [
            text + "]",
            str(body),
            json.dumps(text),
            json.dumps({"REQUEST_ID": "a", "image_urls": []}),
        ]
        return pick(
            text,
            text,
            f" {text}\n",
            pick(
                *malformed_payloads,
                *(json.dumps(body | override) for override in invalid_overrides),
            ),
        )

    return with_duplicates(
        [
            {
                "msg_offset": n // 3,
                "msg_partition": n % 3,
                "appended_at": at(DAY // 2 * random.randrange(8)),
                "payload": make_payload(),
            }
            for n in range(500)
        ]
    )


def status_events():
    return with_duplicates(
        [
            {
                "event_id": event_id,
                "request_id": skewed_choice([*REQUEST_IDS[:-10], "never-sent"]),
                "worker": [None, "worker-1", "worker-2"][event_id % 3],
                "status": pick("queued", "processing", "completed", "completed"),
                "event_at": at(
                    DAY // 2 * random.randrange(9) + pick(0, 0, 1e-6, -1e-6, 2, 6, 64)
                ),
            }
            for event_id in random.sample(range(10**6), 400)
        ]
    )


RUN_IDS = [f"run-{n}" for n in range(150)]
EXPERIMENTS = [
    "busy",
    "Busy",
    "quiet",
    "é",
    "unregistered",
    *(f"small-{n}" for n in range(12)),
]


def training_runs():
    learning_rates = [
        "0.001",
        "1e-3",
        " .001 ",
        "1e-04",
        "0.0001",
        "+1E-4",
        "3e-07",
        "1e-8",
        "0",
        "-1",
        "auto",
        "1d",
        "NaN",
        "",
        None,
    ]
    param_values = {
        "base_model": ["small", "large", "Small", None],
        "learning_rate": learning_rates,
        "dropout": ["0.2", "0.50", "0,5"],
    }
    param_values["status"] = ["failed", "Failed", "ok", "ok", None]

    def make_run(run_id):
        start_ms = 1_741_482_000_999 + 1_800_000 * random.randrange(12)
        param_names = [*param_values, *random.sample(list(param_values), 2)][
            random.randrange(2) :
        ]
        return {
            "run_id": run_id,
            "experiment": skewed_choice(EXPERIMENTS),
            "environment_id": skewed_choice([0, None, 999, *range(60)]),
            "sweep_id": skewed_choice(["big", None, "", "a", "b", f"only-{run_id}"]),
            "status": usual_or_rare("FINISHED", "FAILED", "KILLED", "RUNNING"),
            "start_ms": start_ms,
            "end_ms": usual_or_rare(
                start_ms + random.randrange(10**6), None, start_ms, start_ms - 1
            ),
            "params": usual_or_rare(
                [
                    {"name": name, "val": skewed_choice(param_values[name])}
                    for name in param_names
                ],
                None,
                [],
                [None],
            ),
        }

    return list(map(make_run, RUN_IDS))


def run_metrics():
    metric_names = [
        "train_loss",
        "train_accuracy",
        "val_loss",
        "val_accuracy",
        "Val_Loss",
        "test_accuracy",
        "test_loss",
    ]
    metric_names += ["final_val_accuracy"] * 3 + [
        "final_val_loss",
        "final_train_loss",
        "final_train_accuracy",
    ]
    edge_values = [math.nan, math.inf, -math.inf, 0.0, -0.5, 0.65, 0.75, 0.85, 88.0]
    rows = {
        (
            pick(*RUN_IDS[5:-10], "unknown"),
            pick(*metric_names),
            random.randrange(6),
            pick(random.random(), pick(*edge_values)),
            pick(1, 2),
        )
        for _ in range(3500)
    }
    for run_id, initial_loss, num_steps in zip(
        RUN_IDS, (2.0, 0.004, 1.0), (1200, 300, 60)
    ):
        loss = initial_loss
        for step in range(num_steps):
            loss += pick(-0.00003, -0.00008, -0.0003, 0.0, 0.0001)
            rows.add(
                (
                    run_id,
                    "val_loss",
                    3 * step,
                    usual_or_rare(loss, loss + 1, loss - 1e-9, math.nan),
                    1,
                )
            )
    return [
        dict(zip(("run_id", "metric", "step", "metric_value", "logged_ms"), row))
        for row in sorted(rows, key=repr)
    ]


def sample_outputs():
    def make_output(output_id):
        logits = [
            float(pick(random.randrange(3), random.gauss(0, 9))) for _ in range(7)
        ]
        edge_case_logits = [
            None,
            [],
            *(
                [value, *logits[1:]]
                for value in (None, math.nan, math.inf, -math.inf, 3e38, -3e38, 1e4)
            ),
        ]
        return {
            "output_id": output_id,
            "run_id": skewed_choice(RUN_IDS[:12]),
            "phase": pick("train", "val", "test"),
            "epoch": usual_or_rare(0, 1, 2, 3),
            "batch_no": random.randrange(4),
            "label": usual_or_rare(random.randrange(5), None, -1, 6, 7),
            "logits": usual_or_rare(logits, *edge_case_logits),
        }

    return with_duplicates(list(map(make_output, range(900))))


def random_registry_events(num_events: int, model_names: list[str], num_versions: int):
    return [
        {
            "event_id": event_id,
            "event_at": at(random.randrange(num_events // 4)),
            "model_name": skewed_choice(model_names),
            "model_version": skewed_choice(range(1, num_versions + 1)),
            "event_type": usual_or_rare(
                pick("register", "transition", "transition", "set_tag"),
                "delete",
                "describe",
                "describe",
                "x",
            ),
            "run_id": skewed_choice([RUN_IDS[9], None, "unknown", *RUN_IDS[:70]]),
            "stage": usual_or_rare(
                pick("Production", "Production", "Staging"),
                "None",
                "Archived",
                "Canary",
                "production",
                None,
            ),
            "archive_existing": pick(True, False, False, None),
            "tag_key": pick("a", "A", "é", "", None),
            "text_value": pick("1", "2", "", None),
        }
        for event_id in random.sample(range(100, 10**6), num_events)
    ]


def registry_events():
    """Return a fixed event history for the classifier, plus random events.

    Version 2 is the served version: version 4 is also in Production but has no model file.
    """
    history = [
        (-DAY, version, "register", None, None) for version in (1, 2, 3, 4, 5, 8)
    ] + [
        (0, 1, "transition", "Production", True),
        (2 * DAY + 1e-6, 3, "transition", "Production", True),
        (2 * DAY + 1e-6, 2, "transition", "Production", True),
        (4 * DAY + 30, 2, "transition", "Staging", False),
        (5 * DAY, 2, "transition", "Production", False),
        (6 * DAY, 2, "transition", "Production", True),
        (7 * DAY, 4, "transition", "Production", None),
        (7 * DAY, 3, "transition", "Staging", True),
        (8 * DAY, 8, "delete", None, None),
    ]
    columns = ("model_version", "event_type", "stage", "archive_existing")
    fixed_events = [
        {
            "event_id": event_id,
            "event_at": at(seconds),
            "model_name": CLASSIFIER,
            "run_id": None,
            **dict(zip(columns, values)),
        }
        for event_id, (seconds, *values) in enumerate(history)
    ]
    clock_skew_event = fixed_events[0] | {
        "event_id": 99,
        "event_at": at(0) + timedelta(days=40_000),
        "model_name": "future",
    }
    return [
        *fixed_events,
        clock_skew_event,
        *random_registry_events(1600, [*EXPERIMENTS[:4], *EXPERIMENTS[5:11]], 14),
    ]


def environments():
    def make_variables_json():
        variables = {name: f"made-up-{name.lower()}" for name in REQUIRED_VARIABLES} | {
            "SSH_PUBLIC_KEY": "\U0001f511" * 100
        }
        edge_values = [
            None,
            "",
            " ",
            "placeholder",
            "Placeholder",
            "\U0001f511" * 99,
            "x" * 20,
            "x" * 21,
            7,
            True,
            [1, 2],
        ]
        numeric_edge_values = [
            " 10 ",
            "+8",
            "-1",
            "0",
            "1",
            "2",
            "100",
            "101",
            "128",
            "129",
            "2.5",
            "1e-3",
            "1234567890",
            "٣",
            "8\n",
            "",
            32,
        ]
        for name in random.sample(
            [*variables, "TRACKING_URI", "TRACKING_HOST", "zone"], pick(0, 0, 0, 1, 3)
        ):
            variables[name] = pick(*edge_values)
        for name in random.sample(list(DEFAULTS), pick(0, 1, 2)):
            variables[name] = pick(*numeric_edge_values)
        text = json.dumps(
            variables, ensure_ascii=pick(True, False), separators=(",", ":")
        )
        duplicate_key_payloads = [
            text[:-1] + ',"ZONE":"again","EPOCHS":"0","EPOCHS":"3"}',
            '{"ZONE":null,' + text[1:],
        ]
        return usual_or_rare(
            text,
            None,
            "",
            "{}",
            text[:-3],
            f"[{text}]",
            text + "}",
            *duplicate_key_payloads,
            *duplicate_key_payloads,
        )

    def make_secret_json():
        entries = [
            {
                "key": pick("ZONE", "NEW", "new", " ", "", None),
                "text_value": pick("a", "b", " ", "", None),
            }
            for _ in range(6)
        ]
        text = json.dumps(
            {"entries": [*entries, {"key": "ZONE"}, pick(None, 5, "text", [])]}
        )
        return usual_or_rare(
            text,
            None,
            "{}",
            text[:-2],
            '{"entries": null}',
            '{"entries": "none"}',
            f"[{text}]",
        )

    return [
        {
            "environment_id": env_id,
            "variables_json": make_variables_json(),
            "secret_json": make_secret_json(),
        }
        for env_id in range(250)
    ]


_TABLE_FACTORIES = (
    bucket_objects,
    model_files,
    uploads,
    prediction_log,
    web_images,
    request_messages,
    status_events,
    training_runs,
    run_metrics,
    sample_outputs,
    registry_events,
    environments,
)
TABLES = {factory.__name__: factory() for factory in _TABLE_FACTORIES}
