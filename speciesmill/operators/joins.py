"""Join helpers for skewed keys and for rows with large image payloads."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.session import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_ENTRY_OVERHEAD_BYTES = 64
_SHUFFLE_COST_IN_SCANS = 4


def skew_aware_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame to a lookup table with unique keys, in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating by the same keys, before or after, prevents that.
    Adding the keys' hash as a join key gives the join its own partitioning.
    """
    key_hash = F.xxhash64(*join_keys)
    joined = df.withColumn("_hash", key_hash).join(
        table.withColumn("_hash", key_hash), ["_hash", *join_keys], how
    )
    return joined.drop("_hash")


def _estimate_table_bytes(text: Column | str) -> Column:
    return F.coalesce(
        F.sum(F.octet_length(text).cast("bigint") + _ENTRY_OVERHEAD_BYTES), F.lit(0)
    )


def fits_broadcast(text: Column | str) -> Column:
    """Return an aggregate expression that checks whether a hash table of these strings is small enough to broadcast."""
    return _estimate_table_bytes(text) <= BROADCAST_LIMIT_BYTES


def map_broadcast_chunks(
    table: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Hash-partition a table by key into broadcastable chunks, apply `transform` to each and union the results.

    Chunks are processed sequentially, so images joined to them are scanned once per chunk instead of shuffled.
    If that many scans would cost more than one shuffle, `transform` gets the whole table with no broadcast hint.
    """
    checkpointed = checkpoint(table)
    num_chunks = max(
        1,
        math.ceil(
            checkpointed.agg(_estimate_table_bytes(F.to_json(F.struct("*")))).first()[0]
            / BROADCAST_LIMIT_BYTES
        ),
    )
    if num_chunks > _SHUFFLE_COST_IN_SCANS:
        return checkpoint(transform(checkpointed))
    chunks = (
        checkpointed.filter(F.pmod(F.xxhash64(key), F.lit(num_chunks)) == i)
        for i in range(num_chunks)
    )
    return reduce(
        DataFrame.union, (checkpoint(transform(F.broadcast(chunk))) for chunk in chunks)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and, if it is small enough, broadcast it to avoid a shuffle."""
    checkpointed = checkpoint(table)
    return (
        F.broadcast(checkpointed)
        if checkpointed.agg(fits_broadcast(F.to_json(F.struct("*")))).first()[0]
        else checkpointed
    )


def hot_keys(
    df: DataFrame, key: str, min_rows: int = 20_000, sample_fraction: float = 0.01
) -> dict:
    """Return estimated row counts for the keys that exceed both `min_rows` and half an average shuffle partition.

    The number of hot keys is at most twice the partition count. They are estimated from a sample, so use them only
    to choose an execution strategy, never to determine results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.select(key)
        .sample(sample_fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / sample_fraction).alias("rows"))
    )
    skew_threshold = counts.agg(F.sum("rows") / (2 * num_partitions)).scalar()
    return dict(
        counts.filter(
            F.col("rows") > F.greatest(skew_threshold, F.lit(min_rows))
        ).collect()
    )
