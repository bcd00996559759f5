"""Running aggregates and ranking that scale to skewed groups.

A window partitioned by class, client or model sends each whole group to one task. Here rows are range-partitioned
by group and sort keys into roughly equal partitions (slices), so a large group spans many of them. Each partition
computes local running aggregates, then merges them with the group's carry-over from preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speciesmill.session import checkpoint

SLICE = "_slice"
GROUP = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative running aggregate of `value` within a group. Setting `before` excludes the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    before: bool = False


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: acc + x)


def running_max(value: Column, before: bool = False) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, before)


def running_min(value: Column, before: bool = False) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, before)


def row_position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a group, as a bigint."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class RangeSlices:
    """A range-partitioned DataFrame with the group key struct in GROUP and the partition ID in SLICE."""

    frame: DataFrame
    order: Sequence[Column | str]
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
    ) -> RangeSlices:
        """Range-partition `df`, treating it as a single group if `group_cols` is empty.

        `order` should be unique within a group, since tied rows land in the same partition.
        """
        keyed_df = df.withColumn(
            GROUP, F.struct(*group_cols) if group_cols else F.lit(0)
        )
        partitioned_df = keyed_df.repartitionByRange(*group_cols, *order).withColumn(
            SLICE, F.spark_partition_id()
        )
        # Range boundaries are randomly sampled. Checkpoint so all consumers see the same ones, even on executor loss.
        checkpointed_df = checkpoint(partitioned_df)
        return cls(checkpointed_df, order, checkpointed_df.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE, GROUP)

    def apart(self, df: DataFrame) -> DataFrame:
        """Repartition a derived DataFrame into one partition per slice, using IDs to avoid hash collisions."""
        return df.repartitionById(self.count, SLICE) if self.count > 1 else df

    def with_running(self, **aggs: RunningAggregate) -> RangeSlices:
        """Add a column for each running aggregate. Chained calls can reference previously added columns."""
        slice_window = Window.partitionBy(SLICE, GROUP).orderBy(*self.order)
        local_cols = {
            name: agg.aggregate(agg.value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -agg.before)
            )
            for name, agg in aggs.items()
        }
        local_df = self.apart(self.frame).withColumns(local_cols)
        if self.count <= 1:
            return replace(self, frame=local_df)

        merged_cols = {}
        for name, agg in aggs.items():
            carry = F.col("_carried")[name]
            merged_cols[name] = F.coalesce(
                agg.combine(carry, F.col(name)), carry, F.col(name)
            )
        # Safe to broadcast: only a slice's first group can have a carry-over, so there are fewer rows than slices.
        joined_df = local_df.join(
            F.broadcast(self._carried(aggs)), [SLICE, GROUP], "left"
        )
        return replace(self, frame=joined_df.withColumns(merged_cols).drop("_carried"))

    def _carried(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        subtotals_df = self.frame.groupBy(SLICE, GROUP).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        prior_slices = (
            Window.partitionBy(GROUP)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.struct(
            *(
                agg.aggregate(F.col(name)).over(prior_slices).alias(name)
                for name, agg in aggs.items()
            )
        )
        has_carry = F.count(SLICE).over(prior_slices) > 0
        return subtotals_df.select(
            SLICE, GROUP, F.when(has_carry, carry).alias("_carried")
        ).dropna(subset="_carried")


def with_running(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, computed per group in the given order."""
    return RangeSlices.of(df, group_cols, order).with_running(**aggs).rows


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `rank_col`."""
    # Up to this threshold, Spark applies the per-group limit in each task before the shuffle.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
    else:
        ranked_df = with_running(df, group_cols, order, **{rank_col: row_position()})
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
