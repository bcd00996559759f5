"""Load a tables folder into plain Python objects to compute expected results for the image jobs."""

import json
import re
from functools import cache

from speciesmill.imaging.codec import decode_rgb
from speciesmill.imaging.picture import UnreadableImageError
from tests import awkward, brute_force
from tests.helpers import read_input_rows

IMAGE_KEY = re.compile(
    r"datasets/processed_images/(train|val|test)/(?!datasets/|\.DS_Store/)([^/]+)/.*\.(?i:png|jpe?g)",
    re.S,
)


@cache
def pixels(content):
    """Return RGB pixels, or None if unreadable. Images from `tests.awkward` are looked up instead of decoded."""
    if content in awkward.PIXELS or content in awkward.INVALID_PICTURES:
        return awkward.PIXELS.get(content)
    try:
        return decode_rgb(content)
    except UnreadableImageError:
        return None


def with_pixels(records: list[dict]) -> list[dict]:
    return [
        row | {"rgb": pixels(row["content"])}
        for row in records
        if pixels(row["content"]) is not None
    ]


@cache
class Scenario:
    def __init__(self, tables: str):
        self.tables = tables
        objects = (
            (row, IMAGE_KEY.fullmatch(row["object_key"]))
            for row in read_input_rows(tables, "bucket_objects")
        )
        self.images = [
            row | {"split": match[1], "class_name": match[2]}
            for row, match in objects
            if match
        ]
        self.readable_images = with_pixels(self.images)
        self.uploads = read_input_rows(tables, "uploads")
        self.readable_uploads = with_pixels(self.uploads)
        self.web = {
            row["image_url"]: row for row in read_input_rows(tables, "web_images")
        }

        models = read_input_rows(tables, "model_files")
        self.backbones = {
            row["model_uri"]: row
            for row in models
            if row["model_uri"].startswith("backbones/")
        }
        self.classifiers = {
            row["model_version"]: row
            for row in models
            if row["model_name"] == awkward.CLASSIFIER
        }
        events = [
            row
            for row in read_input_rows(tables, "registry_events")
            if row["model_name"] == awkward.CLASSIFIER
        ]
        self.versions, _ = brute_force.replay_registry(events)
        self.next_version = 1 + max(
            row["model_version"] for row in events if row["event_type"] == "register"
        )
        self.served, self.staged = self._highest("Production"), self._highest("Staging")

    def _highest(self, stage: str) -> dict:
        stage_versions = {
            row["model_version"] for row in self.versions if row["stage"] == stage
        }
        return self.classifiers[max(stage_versions & set(self.classifiers))]

    def requests(self) -> list[tuple[dict, dict]]:
        """Return (message, body) for each valid message, deduplicated by partition and offset."""
        unique_requests = {}
        for message in read_input_rows(self.tables, "request_messages"):
            try:
                body = json.loads(message["payload"])
                field_values = [body["request_id"], *body["image_urls"]]
            except (TypeError, ValueError, KeyError):
                continue
            if isinstance(body["image_urls"], list) and all(
                isinstance(value, str) for value in field_values
            ):
                unique_requests[message["msg_partition"], message["msg_offset"]] = (
                    message,
                    body,
                )
        return list(unique_requests.values())

    def positions(self) -> list[dict]:
        return [
            message_key(message)
            | {"url_index": index, "request_id": body["request_id"], "image_url": url}
            for message, body in self.requests()
            for index, url in enumerate(body["image_urls"])
        ]

    def outcome(self, url: str) -> str:
        response = self.web.get(url)
        if response is None or response["http_status"] is None:
            return "no_answer"
        if response["elapsed_ms"] > 10000:
            return "timeout"
        if response["http_status"] >= 400:
            return "http_error"
        return "unreadable" if pixels(response["content"]) is None else "ok"

    def url_predictions(self) -> dict[str, dict]:
        successful_urls = (url for url in self.web if self.outcome(url) == "ok")
        return {
            url: brute_force.predict_species(
                pixels(self.web[url]["content"]), self.served
            )
            for url in successful_urls
        }

    def labelled_features(self, images: list[dict], backbone: str) -> list[tuple]:
        model = self.backbones[f"backbones/{backbone}"]
        return [
            (image["class_name"], brute_force.network_output(image["rgb"], model))
            for image in images
        ]


def message_key(message: dict) -> dict:
    return {
        "msg_partition": message["msg_partition"],
        "msg_offset": message["msg_offset"],
    }


def first_fifth_keys(images: list[dict]) -> set[str]:
    """Return the first 20% of each class's sorted object keys in the train split."""
    keys_by_class = {}
    for image in images:
        if image["split"] == "train":
            keys_by_class.setdefault(image["class_name"], []).append(
                image["object_key"]
            )
    return {
        key for keys in keys_by_class.values() for key in sorted(keys)[: len(keys) // 5]
    }
