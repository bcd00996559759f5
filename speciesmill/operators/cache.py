"""Simulate the prediction cache by replaying calls.

An image's first call is a miss and writes an entry. Later calls are hits until the entry's TTL expires, after which
the next call is a miss again. Hits do not refresh the TTL, so the misses form a chain: each is the first call at
least one TTL after the previous miss.

For most images, a single task follows that chain. Hot keys, which have too many calls for one task, are first reduced
to candidate misses. Time is split into periods of one TTL, and each period into equal bands. The next miss is either
a call in the same band of the next period, or the first call in some band of some period. Each band can therefore
independently start a chain at its first call in every period and keep only the calls those chains reach. These
candidates include all true misses, and their number depends on the time range rather than on the call volume.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.arrow import get_change_mask
from speciesmill.functions.clock import HOUR, MICROS_PER_SECOND, add_seconds
from speciesmill.functions.numbers import floor_div
from speciesmill.operators.joins import broadcast_if_small, hot_keys, skew_aware_join
from speciesmill.session import map_batches

CACHE_TTL_SECONDS = HOUR


def label_cache_hits(
    calls: DataFrame,
    id_col: str,
    timestamp_col: str,
    ttl_seconds: int = CACHE_TTL_SECONDS,
    hot_key_counts: Mapping[str, float] | None = None,
) -> DataFrame:
    """Label each distinct call that has an `image_hash` with `hit` and its cache entry's `written_at` timestamp.

    Calls with equal timestamps are ordered by id. `hot_key_counts` maps hot image hashes to approximate call counts
    and is estimated from a sample by default. It affects only performance, not the result.
    """
    calls = calls.filter(F.col("image_hash").isNotNull()).select(
        "image_hash", id_col, timestamp_col
    )
    if ttl_seconds <= 0:
        return calls.distinct().withColumns(
            {"hit": F.lit(False), "written_at": F.col(timestamp_col)}
        )

    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    normalized = calls.select(
        "image_hash",
        F.col(id_col).alias("id"),
        F.unix_micros(timestamp_col).alias("at"),
    )
    hot_key_counts = (
        hot_keys(normalized, "image_hash") if hot_key_counts is None else hot_key_counts
    )
    is_hot = F.col("image_hash").isin(list(hot_key_counts))
    labelled = _label_regular_keys(normalized.filter(~is_hot), ttl_micros)
    if hot_key_counts:
        # More bands mean fewer calls per band but more candidate misses; this roughly balances the two.
        num_bands = math.ceil(math.sqrt(max(hot_key_counts.values())) / 64)
        labelled = labelled.unionByName(
            _label_hot_keys(normalized.filter(is_hot), ttl_micros, num_bands)
        )
    return labelled.select(
        "image_hash",
        F.col("id").alias(id_col),
        F.timestamp_micros("at").alias(timestamp_col),
        (~F.col("reached")).alias("hit"),
        F.timestamp_micros("last_reached").alias("written_at"),
    )


def get_calls_to_relabel(
    labelled_calls: DataFrame,
    new_calls: DataFrame,
    timestamp_col: str,
    ttl_seconds: int,
) -> DataFrame:
    """Return the previously labelled calls that must be relabelled together with `new_calls`.

    For each image, these are the miss whose entry is unexpired at the first new call, and all calls from that new call
    onward. If calls arrive in order, only unexpired entries remain, and the time filter lets the scan skip older files.
    """
    called_at = F.col(timestamp_col)
    first_new_at = F.col("_first")
    start_micros = new_calls.agg(F.min(F.unix_micros(called_at))).first()[0] or 0
    recent_calls = labelled_calls.filter(
        called_at
        >= F.timestamp_micros(F.lit(start_micros - ttl_seconds * MICROS_PER_SECOND))
    )
    first_new_calls = new_calls.groupBy("image_hash").agg(
        F.min(called_at).alias("_first")
    )
    is_unexpired_miss = ~F.col("hit") & (
        add_seconds(called_at, ttl_seconds) > first_new_at
    )
    return (
        skew_aware_join(recent_calls, first_new_calls, ["image_hash"], "inner")
        .filter((called_at >= first_new_at) | is_unexpired_miss)
        .drop("_first")
    )


def _label_regular_keys(calls: DataFrame, ttl_micros: int) -> DataFrame:
    sorted_calls = (
        calls.repartition("image_hash")
        .distinct()
        .sortWithinPartitions("image_hash", "at", "id")
    )
    return _mark_reachable_calls(
        sorted_calls.withColumns({"band": F.lit(0), "period": F.lit(0)}), ttl_micros
    )


def _label_hot_keys(calls: DataFrame, ttl_micros: int, num_bands: int) -> DataFrame:
    called_at = F.col("at")
    period = floor_div(called_at, ttl_micros)
    banded = (
        calls.groupBy("image_hash", "at")
        .agg(F.min("id").alias("id"))
        .withColumns(
            {
                "band": floor_div(
                    F.pmod(called_at, F.lit(ttl_micros)),
                    math.ceil(ttl_micros / num_bands),
                ),
                "period": period,
            }
        )
        .repartition("image_hash", "band")
        .sortWithinPartitions("image_hash", "band", "at")
    )
    candidate_misses = (
        _mark_reachable_calls(banded, ttl_micros)
        .filter("reached")
        .select(*calls.columns)
    )
    # Each cache entry spans up to two periods, and each period overlaps at most two entries.
    cache_entries = (
        _label_regular_keys(candidate_misses, ttl_micros)
        .filter("reached")
        .select(
            "image_hash",
            F.explode(F.array(period, period + 1)).alias("period"),
            F.col("id").alias("writer"),
            "last_reached",
        )
    )
    return (
        skew_aware_join(
            calls.withColumn("period", period),
            broadcast_if_small(cache_entries),
            ["image_hash", "period"],
            "inner",
        )
        .filter((called_at - F.col("last_reached")).between(0, ttl_micros - 1))
        .select(
            *calls.columns,
            (F.col("id") == F.col("writer")).alias("reached"),
            "last_reached",
        )
        .distinct()
    )


def _mark_reachable_calls(sorted_calls: DataFrame, ttl_micros: int) -> DataFrame:
    """Within each image and band, mark the calls `reached` by a chain starting at the first call of any period.

    `last_reached` is the timestamp of the latest marked call so far. Only chain tails are carried between batches.
    """

    def traverse_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain_tails = []
        for batch in filter(len, batches):
            calls = pa.Table.from_batches([*chain_tails, batch])
            num_carried = len(calls) - len(batch)
            timestamps = calls["at"].to_numpy()

            # Build a logical clock that caps gaps at one TTL and advances by one TTL when the image or band changes.
            is_new_group = get_change_mask(calls["image_hash"]) | get_change_mask(
                calls["band"]
            )
            gaps = np.where(
                is_new_group,
                ttl_micros,
                np.minimum(np.diff(timestamps, prepend=timestamps[0]), ttl_micros),
            )
            logical_times = np.cumsum(gaps)
            successor = np.searchsorted(logical_times, logical_times + ttl_micros)

            reached = (gaps == ttl_micros) | get_change_mask(calls["period"])
            reached[:num_carried] = True
            frontier = np.flatnonzero(reached)
            while frontier.size:
                frontier = successor[frontier]
                frontier = frontier[frontier < len(calls)]
                frontier = frontier[~reached[frontier]]
                reached[frontier] = True

            chain_tails = calls.filter(reached & (successor == len(calls))).to_batches()
            last_reached = timestamps[reached][np.cumsum(reached) - 1]
            marked = batch.select(["image_hash", "id", "at"]).append_column(
                "reached", pa.array(reached[num_carried:])
            )
            yield marked.append_column(
                "last_reached", pa.array(last_reached[num_carried:])
            )

    return map_batches(
        sorted_calls,
        traverse_chains,
        "image_hash string, id bigint, at bigint, reached boolean, last_reached bigint",
    )
