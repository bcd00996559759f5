"""Test order-dependent prediction log reports: exact results with and without skew handling, and shuffle volume."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from speciesmill.operators import monitoring
from tests.helpers import assert_rows_equal, at, frame, rows, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

NUM_CALLS = 60_000


def make_steady_log(spark):
    """Build a log of ten scored calls per second across 50 clients, each logged with a one-second delay."""
    row_id = F.col("id")
    return spark.range(NUM_CALLS, numPartitions=4).select(
        row_id.alias("prediction_id"),
        F.timestamp_millis(100 * row_id).alias("predicted_at"),
        F.timestamp_millis(100 * row_id + 1000).alias("logged_at"),
        (row_id % 50).alias("client_id"),
        F.lit(200).alias("http_status"),
        F.lit(0).alias("species_id"),
        F.lit(0.5).alias("confidence"),
    )


def make_edge_case_calls():
    """Build a synthetic log with duplicate rows, ID collisions, tied timestamps and nulls in any column."""
    rng = Random(3)
    calls = [
        {"client_id": 1, "http_status": 200, "species_id": 0, "confidence": 0.25},
        {},
    ]
    for i in range(1500):
        logged_seconds = 20 * rng.randrange(-200, 200)
        call = {
            "prediction_id": i % 1400,
            "predicted_at": at(
                logged_seconds
                - rng.choice([-20, 0, 0, 600, 620, 640, 640.000001, 660, 5000])
            ),
            "logged_at": at(logged_seconds),
            "client_id": rng.choice([1, 1, 1, 2, 2, 3]),
            "http_status": rng.choice([200] * 9 + [500]),
            "species_id": 0,
            "confidence": rng.choice([rng.random()] * 9 + [float("nan")]),
        }
        calls.append(
            {name: value for name, value in call.items() if rng.random() > 0.03}
        )
    return calls + calls[:200] + calls[:20]


def nulls_first(values):
    return [(value is not None, value) for value in values]


def test_rolling_confidence_is_independent_of_hot_keys(spark, monkeypatch):
    calls, expected = make_edge_case_calls(), []
    successful_calls = [
        call
        for call in calls
        if call.get("http_status") == 200 and "species_id" in call
    ]
    for client_id in (1, 2, 3):
        scored_calls = [
            call
            for call in successful_calls
            if call.get("client_id") == client_id
            and 0 <= call.get("confidence", -1) <= 1
        ]
        distinct_calls = {
            (call.get("predicted_at"), call.get("prediction_id"), call["confidence"])
            for call in scored_calls
        }
        window = []
        for call_no, (_, prediction_id, confidence) in enumerate(
            sorted(distinct_calls, key=nulls_first), 1
        ):
            window = [*window[-2:], confidence]
            mean = sum(window) / len(window)
            expected.append(
                {
                    "prediction_id": prediction_id,
                    "client_id": client_id,
                    "call_no": call_no,
                    "mean_confidence": mean,
                }
            )

    def run_with_hot_keys(*client_ids):
        monkeypatch.setattr(
            monitoring, "hot_keys", lambda *_: dict.fromkeys(client_ids, NUM_CALLS)
        )
        result_df = monitoring.rolling_confidence(
            frame(spark, "prediction_log", calls), calls=3
        )
        return sorted(
            rows(result_df), key=lambda row: (row["client_id"], row["call_no"])
        )

    actual = run_with_hot_keys()
    assert_rows_equal(actual, expected)
    assert actual == run_with_hot_keys(1) == run_with_hot_keys(1, 2, 3)


def test_rows_differing_only_in_confidence_are_not_deduplicated(spark):
    calls = [
        make_edge_case_calls()[0] | {"prediction_id": 1, "confidence": value}
        for value in (0.25, 0.75, 0.25, 0.75)
    ]
    result_df = monitoring.rolling_confidence(frame(spark, "prediction_log", calls))
    assert [tuple(row) for row in result_df.filter("call_no > 1").collect()] == [
        (1, 1, 2, 0.5)
    ]


def test_rolling_confidence_shuffles_only_for_row_numbering_and_averaging(spark):
    assert (
        count_shuffled_rows(
            spark, lambda: monitoring.rolling_confidence(make_steady_log(spark))
        )
        == 2 * NUM_CALLS
    )


def test_row_numbering_spreads_hot_client_across_partitions(spark):
    log_df = make_steady_log(spark).withColumn(
        "client_id", F.greatest("client_id", F.lit(30))
    )
    partition_counts_df = (
        monitoring._numbered_client_calls(log_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("call_no") > 0))
    )
    assert max(count for _, count in partition_counts_df.collect()) < NUM_CALLS / 5


@pytest.mark.parametrize(
    "busy", [slice(0), slice(0, None, 2), slice(None)], ids=["none", "some", "all"]
)
@pytest.mark.parametrize("wait", [0, 600])
def test_late_arrivals_is_independent_of_hot_keys(spark, monkeypatch, busy, wait):
    # A null logged_at sorts first, so such a call with a recent predicted_at would make nearly all others late.
    calls = [
        call
        for call in make_edge_case_calls()
        if "logged_at" in call or call.get("predicted_at", at(-4000)) < at(-3000)
    ]
    distinct_calls = {
        (call.get("logged_at"), call.get("predicted_at"), call.get("prediction_id"))
        for call in calls
    }
    calls_by_hour = defaultdict(list)
    for logged_at, predicted_at, _ in distinct_calls:
        prior_event_times = (
            event_time
            for log_time, event_time, _ in distinct_calls
            if event_time and logged_at and (not log_time or log_time < logged_at)
        )
        is_late = bool(predicted_at) and any(
            event_time > predicted_at + timedelta(seconds=wait)
            for event_time in prior_event_times
        )
        delays = (
            [(logged_at - predicted_at).total_seconds()]
            if logged_at and predicted_at
            else []
        )
        calls_by_hour[
            predicted_at and predicted_at.replace(minute=0, second=0, microsecond=0)
        ].append((is_late, delays))
    expected = [
        {
            "hour_start": hour,
            "calls": len(hour_calls),
            "late_calls": sum(is_late for is_late, _ in hour_calls),
            "max_delay_seconds": max(
                (delay for _, delays in hour_calls for delay in delays), default=None
            ),
        }
        for hour, hour_calls in calls_by_hour.items()
    ]

    monkeypatch.setattr(
        monitoring,
        "hot_keys",
        lambda df, key: dict(sorted(df.groupBy(key).count().collect())[busy]),
    )
    assert_rows_equal(
        rows(monitoring.late_arrivals(frame(spark, "prediction_log", calls), wait)),
        expected,
    )


def test_late_arrivals_shuffles_each_call_once(spark):
    assert (
        count_shuffled_rows(
            spark, lambda: monitoring.late_arrivals(make_steady_log(spark))
        )
        < 1.1 * NUM_CALLS
    )


def test_max_event_time_spreads_tied_log_times_across_partitions(spark):
    log_df = make_steady_log(spark).withColumn(
        "logged_at", F.greatest("logged_at", F.timestamp_seconds(F.lit(3600)))
    )
    partition_counts_df = (
        monitoring._with_max_event_time(log_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("newest"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < NUM_CALLS / 5
