"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from speciesmill.cli import discover_jobs
from speciesmill.plain_sql import load_statements
from speciesmill.sources import sinks
from speciesmill.sources.sinks import Output
from speciesmill.streaming import records, serving, uploads, worker
from speciesmill.streaming.runner import StreamOptions
from tests import awkward
from tests.brute_force import predict_species, replay_registry
from tests.helpers import (
    assert_rows_equal,
    at,
    index_by,
    rows,
    run_sql,
    using_settings,
    write_tables,
    read_output_rows,
)
from tests.scenes import Scenario, pixels
from tests.test_requests import expected_responses, expected_predictions

STREAMED_TABLES = {
    "dead_letter_stream": ["request_messages"],
    "request_status_stream": ["request_messages", "status_events"],
    "request_turnaround_stream": ["request_messages", "status_events"],
    "predictions_per_minute_stream": ["prediction_log"],
    "sliding_health_stream": ["prediction_log"],
    "metric_ingest_stream": ["run_metrics"],
    "registry_state_stream": ["registry_events"],
}
ONE_FILE_PER_BATCH = StreamOptions(bytes_per_batch=1)


@pytest.fixture(autouse=True)
def few_partitions_and_early_compaction(spark, monkeypatch):
    monkeypatch.setattr(sinks.StreamTable, "MERGE_EVERY", 2)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def get_quarter(ordered_rows: list[dict], index: int) -> list[dict]:
    return ordered_rows[
        len(ordered_rows) * index // 4 : len(ordered_rows) * (index + 1) // 4
    ]


def run_with_crash_recovery(run_stream, folder, inputs: dict[str, list[dict]]):
    """Process the first quarter of the input, append the rest, crash after the next write, then restart."""
    write_tables(
        folder, **{name: get_quarter(table, 0) for name, table in inputs.items()}
    )
    run_stream()
    for quarter in (1, 2, 3):
        write_tables(
            folder,
            **{name: get_quarter(table, quarter) for name, table in inputs.items()}
        )

    def publish_then_crash(*args, publish=sinks.publish):
        publish(*args)
        raise RuntimeError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(sinks, "publish", publish_then_crash)
        run_stream()
    return rows(run_stream())


def out_of_order_rows(name: str) -> list[dict]:
    table = awkward.TABLES[name]
    return [row for start in (3, 1, 0, 2) for row in table[start::4]]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_sql_after_out_of_order_input_and_crash(
    spark, awkward_tables, tmp_path, output, name
):
    inputs = {table: out_of_order_rows(table) for table in STREAMED_TABLES[name]}
    result = run_with_crash_recovery(
        lambda: discover_jobs()[name](
            spark, str(tmp_path), output, pace=ONE_FILE_PER_BATCH
        ),
        tmp_path,
        inputs,
    )
    assert_rows_equal(result, run_sql(load_statements()[name], awkward_tables))
    if name == "metric_ingest_stream":
        assert len(read_output_rows(spark, output, "metric_history")) == len(
            inputs["run_metrics"]
        )


def test_worker_recovers_from_crash(spark, awkward_tables, tmp_path, output):
    tables = [str(tmp_path), awkward_tables]
    scenario = Scenario(awkward_tables)
    inputs = {"request_messages": out_of_order_rows("request_messages")}
    result = run_with_crash_recovery(
        lambda: worker.batch_scoring_stream(
            spark, tables, output, pace=ONE_FILE_PER_BATCH
        ),
        tmp_path,
        inputs,
    )
    assert_rows_equal(result, expected_predictions(scenario))
    assert_rows_equal(
        rows(worker.batch_result_messages(spark, tables, output)),
        expected_responses(scenario),
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_cache_retains_state_across_crash_and_late_events(
    spark, awkward_tables, tmp_path, output, in_order
):
    log = sorted(
        out_of_order_rows("prediction_log"),
        key=lambda call: call["predicted_at"] if in_order else 0,
    )
    result = run_with_crash_recovery(
        lambda: serving.cache_stream(
            spark, str(tmp_path), output, pace=ONE_FILE_PER_BATCH
        ),
        tmp_path,
        {"prediction_log": log},
    )
    assert_rows_equal(
        result, run_sql(load_statements()["cache_stream"], awkward_tables)
    )
    expected = run_sql(load_statements()["cache_outcomes"], awkward_tables)
    outcomes = sorted(
        read_output_rows(spark, output, "cache_outcomes"), key=lambda row: row["batch"]
    )
    latest_by_id = {
        row["prediction_id"]: {name: row[name] for name in expected[0]}
        for row in outcomes
    }
    assert_rows_equal(list(latest_by_id.values()), expected)


def sequential_responses(scenario, upload_rows):
    """Yield the expected response for each upload, processed sequentially in event-time order."""
    events = [
        event
        for event in awkward.TABLES["registry_events"]
        if event["model_name"] == awkward.CLASSIFIER
    ]
    cache = {}
    null_prediction = dict.fromkeys(
        ["model_version", "species_id", "species_name", "confidence", "scored_at"]
    )
    for upload in sorted(
        upload_rows, key=lambda upload: (upload["received_at"], upload["upload_id"])
    ):
        now, content = upload["received_at"], upload["content"]
        versions, _ = replay_registry(
            [event for event in events if event["event_at"] <= now]
        )
        served_versions = {
            row["model_version"] for row in versions if row["stage"] == "Production"
        } & set(scenario.classifiers)
        status = 503 if not served_versions else 400 if pixels(content) is None else 200
        cache_hit = (
            status == 200
            and content in cache
            and (now - cache[content]["scored_at"]).total_seconds() < 3600
        )
        if status == 200 and not cache_hit:
            prediction = predict_species(
                pixels(content), scenario.classifiers[max(served_versions)]
            )
            cache[content] = {
                "model_version": max(served_versions),
                **prediction,
                "scored_at": now,
            }
        prediction = cache[content] if status == 200 else null_prediction
        yield {
            "upload_id": upload["upload_id"],
            "http_status": status,
            "cached": cache_hit,
            **prediction,
        }


def test_upload_serving_handles_promotions_late_files_and_crash(
    spark, awkward_tables, tmp_path, output
):
    time_offsets = [timedelta(days=days, hours=-3) for days in (0, 2, 4, 5)]
    upload_rows = [
        row | {"received_at": row["received_at"] + time_offsets[row["upload_id"] % 4]}
        for row in out_of_order_rows("uploads")
    ]
    options = {"cache_folder": str(tmp_path / "cache"), "pace": ONE_FILE_PER_BATCH}
    scenario = Scenario(awkward_tables)
    result = run_with_crash_recovery(
        lambda: uploads.upload_serving_stream(
            spark, [str(tmp_path), awkward_tables], output, **options
        ),
        tmp_path,
        {"uploads": upload_rows},
    )
    assert_rows_equal(result, list(sequential_responses(scenario, upload_rows)))
    assert {(row["http_status"], row["model_version"]) for row in result} == {
        (503, None),
        (400, None),
        (200, 1),
        (200, 2),
    }

    last_miss = max(
        (row for row in result if row["scored_at"]), key=lambda row: row["scored_at"]
    )
    duplicate_uploads = [
        row | {"upload_id": 10**7}
        for row in upload_rows
        if row["upload_id"] == last_miss["upload_id"]
    ]
    tables = [
        write_tables(tmp_path / "next", uploads=duplicate_uploads),
        awkward_tables,
    ]
    assert rows(uploads.upload_serving_stream(spark, tables, **options)) == [
        last_miss | {"upload_id": 10**7, "cached": True}
    ]


def test_uploads_return_503_without_production_model(spark, empty_tables, tmp_path):
    assert rows(uploads.upload_serving_stream(spark, empty_tables)) == []
    tables = [write_tables(tmp_path, uploads=awkward.TABLES["uploads"]), empty_tables]
    responses = [
        tuple(row.values())[1:]
        for row in rows(uploads.upload_serving_stream(spark, tables))
    ]
    assert responses == [(503, False, *[None] * 5)] * len(awkward.TABLES["uploads"])


def test_registry_stream_reads_only_affected_buckets(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(sinks.StreamTable, "MERGE_EVERY", 16)

    def register_and_list_models(version, name):
        event = {
            "event_id": version,
            "event_at": at(0),
            "model_version": version,
            "event_type": "register",
        }
        tables = write_tables(tmp_path, registry_events=[event | {"model_name": name}])
        return set(
            index_by("model_name", records.registry_state_stream(spark, tables, output))
        )

    register_and_list_models(1, "a")
    [history_file] = Path(output).glob(
        "stage_events.parquet/batch=0/bucket=*/*.parquet"
    )
    history_file.write_bytes(b"spoilt for the test, so that reading it would fail")
    assert register_and_list_models(2, "b") == {"a", "b"}


def test_registry_stream_applies_late_events_and_deletes(spark, tmp_path, output):
    def apply_events(*events):
        columns = ("event_id", "model_name", "event_type", "stage")
        write_tables(
            tmp_path,
            registry_events=[
                {"event_at": at(e[0]), "model_version": 1, **dict(zip(columns, e))}
                for e in events
            ],
        )
        state = index_by(
            "model_name", records.registry_state_stream(spark, str(tmp_path), output)
        )
        return {name: row["production_version"] for name, row in state.items()}

    assert apply_events((5, "a", "transition", "Production"), (6, "b", "register")) == {
        "b": None
    }
    assert apply_events((7, "b", "delete")) == {}
    assert apply_events((1, "a", "register")) == {"a": 1}


def test_watermark_drops_only_events_beyond_max_delay(spark, tmp_path, output):
    for batch in ([(1, 0), (2, 3600)], [(3, 3610)], [(2, 3600), (4, 3300), (5, 30)]):
        calls = [
            {
                "prediction_id": prediction_id,
                "predicted_at": at(event_seconds),
                "logged_at": at(0),
                "http_status": 200,
            }
            for prediction_id, event_seconds in batch
        ]
        tables = write_tables(tmp_path, prediction_log=calls)
        result = serving.predictions_per_minute_stream(
            spark, tables, output, pace=StreamOptions(max_delay="10 minutes")
        )
    assert {row["minute_start"]: row["calls"] for row in rows(result)} == {
        at(0): 1,
        at(3300): 1,
        at(3600): 2,
    }


def test_follow_mode_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, output
):
    def wait_for_dead_letters(count):
        deadline = time.monotonic() + 120
        while (
            Output(spark, output)
            .journal("dead_letters", worker.DEAD_LETTER_SCHEMA)
            .read()
            .count()
            < count
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    def make_messages(offset):
        return [
            {
                "msg_offset": offset,
                "msg_partition": 0,
                "appended_at": at(0),
                "payload": "ping",
            }
        ]

    tables = write_tables(tmp_path / "tables", request_messages=make_messages(1))
    [backdated_file] = Path(
        write_tables(tmp_path / "later", request_messages=make_messages(2))
    ).glob("*/*.parquet")
    os.utime(backdated_file, (1e9, 1e9))
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            worker.dead_letter_stream,
            spark,
            tables,
            output,
            pace=StreamOptions(follow="100 milliseconds"),
        )
        try:
            wait_for_dead_letters(1)
            backdated_file.rename(
                Path(tables, "request_messages.parquet", backdated_file.name)
            )
            wait_for_dead_letters(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(index_by("msg_offset", stream_future.result())) == [1, 2]


def test_stream_preserves_session_config_and_stops_queries(spark, awkward_tables):
    original_conf = dict(spark.conf.getAll)
    worker.dead_letter_stream(spark, awkward_tables)
    assert dict(spark.conf.getAll) == original_conf and not spark.streams.active
