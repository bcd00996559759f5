"""Tests that the skew-handling operators return exact results and distribute hot keys across tasks."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from speciesmill.operators import cache, joins
from speciesmill.operators.ordered import (
    SLICE,
    RangeSlices,
    top_n_per_group,
    row_position,
    running_max,
    running_min,
    running_sum,
)
from speciesmill.sources.catalog import create_small_df
from tests.brute_force import simulate_cache
from tests.helpers import assert_rows_equal, at, index_by, rows, using_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows have key 0, 20% have a null key, and a long ID range has null values."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 5 > 1, row_id % 41)
    value = F.when(~row_id.between(200, 2400), F.xxhash64(row_id) % 1000)
    return spark.range(3000, numPartitions=12).select(
        row_id, key.alias("key"), value.alias("value")
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("groups", [["key"], []])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_running_aggregates_match_window_functions(skewed, groups, direction):
    value = F.col("value")
    window = Window.partitionBy(*groups).orderBy(direction("id"))
    aggregates = {
        "n": row_position(),
        "sum": running_sum(value),
        "max": running_max(value),
        "min": running_min(value, before=True),
    }
    expected = {
        "n": F.row_number().over(window),
        "sum": F.sum(value).over(window),
        "max": F.max(value).over(window),
        "min": F.min(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    }
    assert_rows_equal(
        rows(
            RangeSlices.of(skewed, groups, [direction("id")])
            .with_running(**aggregates)
            .rows
        ),
        rows(skewed.withColumns(expected)),
    )


def test_range_slices_are_balanced_despite_hot_key(skewed):
    sizes = [
        row["count"]
        for row in rows(
            RangeSlices.of(skewed, ["key"], ["id"]).frame.groupBy(SLICE).count()
        )
    ]
    assert len(sizes) == 7 and max(sizes) < 1.3 * 3000 / 7


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_below_and_above_pushdown_limit(skewed, count):
    result = top_n_per_group(skewed, ["key"], [F.desc("id")], count, "place")
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_rows_equal(rows(result), rows(ranked_df.filter(F.col("place") <= count)))
    assert ("WindowGroupLimit" if count == 3 else SLICE) in get_executed_plan(result)


def test_skew_aware_join_splits_hot_key_between_aggregations(spark, skewed):
    small_data_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    counts_df = skewed.groupBy("key").count()
    with using_settings(spark, small_data_conf):
        baseline_df, skew_aware_df = (
            joined_df.groupBy("key").sum("id", "count")
            for joined_df in (
                skewed.join(counts_df, "key", "left"),
                joins.skew_aware_join(skewed, counts_df, ["key"]),
            )
        )
        assert "skew=true" in get_executed_plan(
            skew_aware_df
        ) and "skew=true" not in get_executed_plan(baseline_df)
        assert_rows_equal(rows(skew_aware_df), rows(baseline_df))


def test_broadcast_if_small_respects_size_limit(skewed, monkeypatch):
    def get_join_plan():
        return get_executed_plan(
            joins.skew_aware_join(
                skewed, joins.broadcast_if_small(skewed.groupBy("key").count()), ["key"]
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_hot_keys_detects_keys_large_enough_to_fill_a_partition(spark):
    keys_df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50).alias("key")
    )
    assert joins.hot_keys(keys_df, "key") == {-1: pytest.approx(100_000, rel=0.1)}
    assert joins.hot_keys(keys_df.filter("key >= 0"), "key") == {}


@pytest.mark.parametrize(
    "hot",
    [[], ["dense"], ["dense", "sparse", "ticks"]],
    ids=lambda hot: f"{len(hot)} hot",
)
@pytest.mark.parametrize(("lifetime", "bands"), [(3600, 1024), (3600, 3), (7, 11)])
def test_cache_hits_match_simulation_with_and_without_hot_keys(
    spark, hot, lifetime, bands
):
    rng = Random(bands)
    pre_epoch_offset = -1_741_000_000
    time_samplers = {
        "dense": lambda: rng.uniform(0, 30 * lifetime),
        "sparse": lambda: pre_epoch_offset + rng.uniform(0, 900 * lifetime),
        "ticks": lambda: rng.randrange(200) * lifetime / 4 + rng.choice([0, 0, -1e-6]),
    }
    hashes = rng.choices(list(time_samplers), [5, 1, 1], k=4000)
    calls = [
        (image_hash, at(time_samplers[image_hash]()), call_id)
        for call_id, image_hash in enumerate(hashes)
    ]
    records = [
        dict(zip(("image_hash", "made", "call"), call)) for call in calls + calls[:300]
    ]
    calls_df = create_small_df(
        spark, records, "image_hash string, made timestamp, call bigint"
    )

    result = index_by(
        "call",
        cache.label_cache_hits(
            calls_df, "call", "made", lifetime, dict.fromkeys(hot, (64 * bands) ** 2)
        ),
    )
    labels = {
        call_id: (row["hit"], row["written_at"]) for call_id, row in result.items()
    }
    assert labels == simulate_cache(calls, timedelta(seconds=lifetime))
