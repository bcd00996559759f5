"""Brute-force reference implementations of the library's computations, and PNG generators with known pixel values."""

import math
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def encode_png_chunk(chunk_type: bytes, data: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(samples: np.ndarray, filters, palette: np.ndarray | None = None) -> bytes:
    """Encode (height, width, 1 to 4 channels) samples as a PNG with the given per-row filters and two IDAT chunks."""
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.take_along_axis(
        neighbours, abs(left + up - upper_left - neighbours).argmin(axis=0)[None], 0
    )[0]
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = (
        bytes([filter_type, *((samples[y] - predictors[filter_type][y]) % 256).ravel()])
        for y, filter_type in enumerate(filters)
    )
    data = zlib.compress(b"".join(scanlines))
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    return b"".join(
        [
            PNG_SIGNATURE,
            encode_png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            b"" if palette is None else encode_png_chunk(b"PLTE", palette.tobytes()),
            encode_png_chunk(b"IDAT", data[:5]),
            encode_png_chunk(b"IDAT", data[5:]),
            encode_png_chunk(b"tEXt", b"Comment\0test"),
            encode_png_chunk(b"IEND"),
        ]
    )


def random_picture(seed: int, largest: int = 14) -> tuple[bytes, np.ndarray]:
    """Return a PNG with random size, colour type and row filters, along with its RGB pixels."""
    rng = np.random.default_rng(seed)
    height, width = rng.integers(1, largest + 1, 2)
    filters = rng.integers(0, 5, height)
    channels = seed % 5
    samples = rng.integers(0, 256, (height, width, channels or 1), np.uint8)
    if not channels:
        palette = rng.integers(0, 256, (256, 3), np.uint8)
        return png(samples, filters, palette), palette[samples[:, :, 0]]
    return png(samples, filters), (
        samples[:, :, :3] if channels >= 3 else samples[:, :, :1].repeat(3, axis=2)
    )


def network_input(rgb: np.ndarray, model: dict) -> list[float]:
    height = len(rgb)
    width = len(rgb[0])
    size = model["image_size"]
    values = []
    for y in range(size):
        for x in range(size):
            pixel = rgb[(2 * y + 1) * height // (2 * size)][
                (2 * x + 1) * width // (2 * size)
            ].tolist()
            for v, mean, std in zip(
                pixel, (0.485, 0.456, 0.406), (0.229, 0.224, 0.225)
            ):
                scaled = {
                    "unit": v / 255,
                    "signed": v / 127.5 - 1,
                    "standard": (v / 255 - mean) / std,
                }
                values.append(scaled[model["scaling"]])
    return values


def network_output(rgb: np.ndarray, model: dict) -> list[float]:
    activations = network_input(rgb, model)
    for layer in model["layers"]:
        scores = (np.asarray(layer["weights"]) @ activations + layer["bias"]).tolist()
        if layer["activation"] == "relu":
            activations = [max(score, 0.0) for score in scores]
        else:
            exp_scores = [math.exp(score - max(scores)) for score in scores]
            activations = [value / sum(exp_scores) for value in exp_scores]
    return activations


def predict_species(rgb: np.ndarray, model: dict) -> dict:
    probabilities = network_output(rgb, model)
    top_index = probabilities.index(max(probabilities))
    return {
        "species_id": top_index,
        "species_name": model["classes"][top_index]["name"],
        "confidence": probabilities[top_index],
    }


def simulate_cache(calls, ttl) -> dict:
    """Simulate a TTL cache over (hash, time, id) calls and return (hit, written_at) for each call ID."""
    cache, results = {}, {}
    for image_hash, called_at, call_id in sorted(set(calls)):
        hit = image_hash in cache and called_at - cache[image_hash] < ttl
        if not hit:
            cache[image_hash] = called_at
        results[call_id] = hit, cache[image_hash]
    return results


def replay_registry(events: list[dict]) -> tuple[list[dict], list[dict]]:
    """Replay registry events in order and return the existing model versions and all Production intervals."""
    versions = {}
    ever_registered = set()
    intervals = []
    open_intervals = {}

    def transition_stage(key, stage, event, reason):
        if versions[key]["stage"] == stage:
            return
        if key in open_intervals:
            open_intervals.pop(key).update(
                ended_at=event["event_at"], end_reason=reason
            )
        versions[key].update(stage=stage, stage_since=event["event_at"])
        if stage == "Production":
            identifiers = {
                "start_event_id": event["event_id"],
                "model_name": key[0],
                "model_version": key[1],
            }
            open_intervals[key] = identifiers | {
                "started_at": event["event_at"],
                "ended_at": None,
                "end_reason": None,
            }
            intervals.append(open_intervals[key])

    for event in sorted(
        events, key=lambda event: (event["event_at"], event["event_id"])
    ):
        key, event_type, stage = (
            (event["model_name"], event["model_version"]),
            event["event_type"],
            event["stage"],
        )
        if event_type == "register" and key not in ever_registered:
            ever_registered.add(key)
            version_fields = {
                "model_name": key[0],
                "model_version": key[1],
                "run_id": event["run_id"],
            }
            versions[key] = version_fields | {
                "registered_at": event["event_at"],
                "stage": "None",
                "stage_since": event["event_at"],
            }
        elif event_type == "delete" and key in versions:
            transition_stage(key, None, event, "deleted")
            del versions[key]
        elif (
            event_type == "transition"
            and key in versions
            and stage in ("None", "Staging", "Production", "Archived")
        ):
            transition_stage(key, stage, event, "transition")
            if event["archive_existing"] and stage in ("Staging", "Production"):
                for other_key, version in versions.items():
                    if (
                        other_key != key
                        and other_key[0] == key[0]
                        and version["stage"] == stage
                    ):
                        transition_stage(other_key, "Archived", event, "superseded")
    return list(versions.values()), intervals


def nearest_mean_accuracy(
    train_samples: list[tuple], holdout_samples: list[tuple]
) -> float:
    """Return the holdout accuracy of a nearest-centroid classifier. Samples are (class, features) pairs."""
    classes = sorted({label for label, _ in train_samples})
    centroids = np.array(
        [
            np.mean(
                [features for label, features in train_samples if label == class_name],
                axis=0,
            )
            for class_name in classes
        ]
    )
    return float(
        np.mean(
            [
                classes[((centroids - features) ** 2).sum(axis=1).argmin()] == label
                for label, features in holdout_samples
            ]
        )
    )
