"""Tests for batch request submission, image fetching and response generation."""

import io
import json
import time
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from speciesmill.errors import JobError
from speciesmill.operators import joins
from speciesmill.plans import requests
from speciesmill.sources import external
from speciesmill.sources.catalog import create_small_df
from speciesmill.streaming import worker
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    at,
    index_by,
    read_input_rows,
    rows,
    write_tables,
    read_output_rows,
)
from tests.scenes import Scenario, message_key


def expected_predictions(scene):
    predictions = scene.url_predictions()
    version = {"model_version": scene.served["model_version"]}
    return [
        row | predictions[row["image_url"]] | version
        for row in scene.positions()
        if row["image_url"] in predictions
    ]


def expected_responses(scene):
    predictions = scene.url_predictions()
    expected = []
    for message, body in scene.requests():
        results = [
            {"image_url": url, **predictions[url]}
            for url in body["image_urls"]
            if url in predictions
        ]
        total = len(body["image_urls"])
        counts = {
            "total_images": total,
            "successful": len(results),
            "failed": total - len(results),
        }
        approx_results = [
            result | {"confidence": pytest.approx(result["confidence"], rel=1e-9)}
            for result in results
        ]
        expected.append(
            message_key(message)
            | {"request_id": body["request_id"], **counts, "results": approx_results}
        )
    return expected


def test_submission(spark, scene, output):
    result = rows(requests.batch_submission(spark, scene.tables, output))
    for row in result:
        row["published"] = json.loads(row["published"])
        row["published"]["timestamp"] = datetime.fromisoformat(
            row["published"]["timestamp"]
        )

    expected = []
    for message, body in scene.requests():
        count = len(body["image_urls"])
        payload = {
            "request_id": body["request_id"],
            "image_urls": body["image_urls"],
            "timestamp": message["appended_at"],
        }
        response = {
            "request_id": body["request_id"],
            "status": "accepted",
            "num_images": count,
            "estimated_time_seconds": 2 * count,
        }
        expected.append(
            message_key(message)
            | response
            | {"published": payload | {"num_images": count}}
        )
    assert_rows_equal(result, expected)

    message_keys = {
        tuple(message_key(row).values())
        for row in read_input_rows(scene.tables, "request_messages")
    }
    assert len(read_output_rows(spark, output, "rejected_requests")) == len(
        message_keys
    ) - len(expected)


def test_worker_processes_requests_once_after_submission_rerun(
    spark, awkward_tables, output
):
    scene = Scenario(awkward_tables)
    for _ in range(2):
        requests.batch_submission(spark, awkward_tables, output)
    assert len(read_output_rows(spark, output, "request_messages")) == len(
        scene.requests()
    )
    assert_rows_equal(
        rows(worker.batch_scoring_stream(spark, [output, awkward_tables])),
        expected_predictions(scene),
    )


def test_fetch_outcomes(spark, scene):
    def expected_row(row):
        outcome = scene.outcome(row["image_url"])
        response = scene.web.get(row["image_url"], {})
        size = len(response["content"]) if outcome == "ok" else None
        return row | {
            "outcome": outcome,
            "http_status": response.get("http_status"),
            "content_bytes": size,
        }

    assert_rows_equal(
        rows(requests.fetch_outcomes(spark, scene.tables)),
        list(map(expected_row, scene.positions())),
    )


def test_worker_writes_predictions_responses_and_failures(spark, scene, output):
    predictions = expected_predictions(scene)
    assert_rows_equal(
        rows(worker.batch_scoring_stream(spark, scene.tables, output)), predictions
    )
    assert_rows_equal(
        rows(worker.batch_result_messages(spark, scene.tables, output)),
        expected_responses(scene),
    )

    assert all(
        row["processing_time_ms"] > 0 and row["created_at"]
        for row in read_output_rows(spark, output, "batch_predictions")
    )
    for response in (
        json.loads(row["payload"])
        for row in read_output_rows(spark, output, "result_messages")
    ):
        scoring_seconds = (
            response["processing_time_seconds"] - response["fetch_ms"] / 1000
        )
        assert scoring_seconds > 0 if response["successful"] else scoring_seconds >= 0
        assert response["total_images"] or response["processing_time_seconds"] == 0
    failed = read_output_rows(spark, output, "failed_urls")
    assert len(failed) == len(scene.positions()) - len(predictions)
    assert all(row["outcome"] == scene.outcome(row["image_url"]) for row in failed)
    assert (
        len(read_output_rows(spark, output, "invalid_messages"))
        == worker.dead_letter_stream(spark, scene.tables).count()
    )


def test_worker_uses_configured_external_connections(
    spark, awkward_tables, output, monkeypatch
):
    """HTTP, JDBC and Kafka are mocked. The first Kafka send fails, so a micro-batch is replayed."""
    url = awkward.URLS[0]
    image = awkward.PICTURES[3]
    inserted = []
    sent = []
    fake_download = partial(
        external.download,
        get=lambda target, timeout: (200, image) if target == url else (404, None),
    )
    monkeypatch.setattr(worker, "download", fake_download)
    monkeypatch.setattr(
        external.JdbcTable,
        "append",
        lambda table, batch_df: inserted.extend(rows(batch_df)),
    )
    monkeypatch.setattr(
        external.JdbcTable,
        "read",
        lambda table, session: create_small_df(
            session, inserted, worker.PREDICTION_SCHEMA
        ),
    )
    monkeypatch.setattr(external.KafkaTopic, "send", lambda topic, messages: 1 / 0)
    connections = worker.Connections(
        result_queue="kafka://a:1/results", database_url="jdbc:none", live_fetch=True
    )
    with pytest.raises(StreamingQueryException):
        worker.batch_scoring_stream(
            spark, awkward_tables, output, connections=connections
        )

    del inserted[::2]
    monkeypatch.setattr(
        external.KafkaTopic, "send", lambda topic, messages: sent.extend(rows(messages))
    )
    result = rows(
        worker.batch_scoring_stream(
            spark, awkward_tables, output, connections=connections
        )
    )
    scene = Scenario(awkward_tables)
    assert_rows_equal(
        result, [row for row in expected_predictions(scene) if row["image_url"] == url]
    )
    assert_rows_equal(
        [{name: row[name] for name in result[0]} for row in inserted], result
    )
    assert len(sent) == len(scene.requests())


def test_submissions_are_published_to_kafka_once(
    spark, awkward_tables, output, monkeypatch
):
    """The Kafka topic is mocked."""
    sent = []
    monkeypatch.setattr(
        external.KafkaTopic, "send", lambda topic, messages: sent.extend(rows(messages))
    )
    for _ in range(2):
        requests.batch_submission(
            spark, awkward_tables, output, request_queue="kafka://a:1/requests"
        )
    assert len(sent) == len(Scenario(awkward_tables).requests())


@pytest.mark.parametrize("limit", [2000, 1], ids=["in parts", "by shuffle"])
def test_worker_scores_only_requested_urls(
    spark, awkward_tables, tmp_path, output, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    unrequested = {
        "image_url": "never asked for",
        "http_status": 200,
        "elapsed_ms": 1,
        "content": awkward.PICTURES[0],
    }
    tables = write_tables(
        tmp_path, web_images=[*awkward.TABLES["web_images"], unrequested]
    )
    scene = Scenario(awkward_tables)
    assert_rows_equal(
        rows(worker.batch_scoring_stream(spark, [tables, awkward_tables], output)),
        expected_predictions(scene),
    )
    scored_urls = sorted(
        row["image_url"] for row in read_output_rows(spark, output, "url_verdicts")
    )
    assert scored_urls == sorted(
        {row["image_url"] for row in scene.positions()} & set(scene.web)
    )


def test_request_workflow_end_to_end(spark, awkward_tables, tmp_path, output):
    scene = Scenario(awkward_tables)
    queues = worker.Connections(str(tmp_path / "asked"), str(tmp_path / "answered"))
    actual = index_by(
        "request_id",
        worker.batch_request_workflow(
            spark, awkward_tables, output, connections=queues
        ),
    )
    submissions = sorted(
        zip(scene.requests(), expected_responses(scene)),
        key=lambda pair: (pair[0][0]["appended_at"], *message_key(pair[0][0]).values()),
    )
    expected = {}
    for (message, body), response in submissions:
        fetch_ms = sum(
            min(scene.web[url]["elapsed_ms"], 10_000)
            for url in body["image_urls"]
            if url in scene.web
        )
        expected[body["request_id"]] = {
            "request_id": body["request_id"],
            "status": "completed",
            "submissions": expected.get(body["request_id"], {}).get("submissions", 0)
            + 1,
            "submitted_at": message["appended_at"],
            **{
                name: response[name]
                for name in ("total_images", "successful", "failed", "results")
            },
            "fetch_ms": fetch_ms,
            "processing_time_seconds": pytest.approx(
                fetch_ms / 1000, abs=response["total_images"]
            ),
        }
    assert actual == expected

    assert (
        index_by(
            "request_id",
            worker.batch_request_workflow(
                spark, awkward_tables, output, connections=queues
            ),
        )
        == actual
    )
    status_counts = Counter(
        row["status"] for row in read_output_rows(spark, output, "request_steps")
    )
    assert status_counts == dict.fromkeys(
        ["queued", "processing", "completed"], len(submissions)
    )
    known_id = next(iter(actual))
    lookup = index_by(
        "request_id",
        requests.request_lookup(
            spark, queues.result_queue, request_ids=[known_id, "unheard of"]
        ),
    )
    assert (
        lookup[known_id] == actual[known_id]
        and lookup["unheard of"]["status"] == "processing"
    )


def test_http_get_does_not_truncate_large_responses(monkeypatch):
    """The HTTP response is mocked."""
    response = type("Answer", (io.BytesIO,), {"status": 200})(bytes(70_000_000))
    monkeypatch.setattr(
        external.urllib.request, "urlopen", lambda url, timeout: response
    )
    status, body = external.http_get("https://example.com/large.png", 60)
    assert (status, len(body)) == (200, 70_000_000)


def test_download_records_failures_and_continues(spark):
    def fake_get(url, timeout_seconds):
        """Simulate an HTTP GET without network access."""
        if url == "refused":
            raise ConnectionRefusedError(url)
        time.sleep(2 * timeout_seconds if url == "slow" else 0)
        return (404, None) if url == "gone" else (200, url.encode())

    urls = ["refused", "slow", "gone", *map(str, range(200))]
    urls_df = create_small_df(
        spark, [{"image_url": url} for url in urls], "image_url string"
    )
    responses = index_by("image_url", external.download(urls_df, 50, fake_get))
    assert set(responses) == set(urls)
    assert [responses[url]["http_status"] for url in ("refused", "gone", "7")] == [
        None,
        404,
        200,
    ]
    assert responses["7"]["content"] == b"7" and responses["slow"]["elapsed_ms"] > 50


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError, match="HTTP"):
        external.http_get("file:///etc/hostname", 1)


def test_kafka_records_map_to_messages_and_back(spark):
    record = {
        "offset": 5,
        "partition": 2,
        "timestamp": at(1),
        "value": '{"é": 1}'.encode(),
    }
    messages = external.from_kafka_records(
        create_small_df(
            spark,
            [record],
            "offset bigint, partition int, timestamp timestamp, value binary",
        )
    )
    assert rows(messages) == [
        {
            "msg_offset": 5,
            "msg_partition": 2,
            "appended_at": at(1),
            "payload": '{"é": 1}',
        }
    ]
    assert rows(external.to_kafka_records(messages)) == [
        {"key": "2-5", "value": '{"é": 1}'}
    ]


def test_kafka_topic_address_parsing():
    assert external.KafkaTopic.at("kafka://a:9092,b:9092/requests") == (
        "a:9092,b:9092",
        "requests",
    )
    for address in ("a:9092/requests", "kafka://a:9092", "kafka:///requests"):
        with pytest.raises(JobError):
            external.KafkaTopic.at(address)
