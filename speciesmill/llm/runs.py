"""Range-partition a table into runs of similar weight, identically on any cluster and without shuffling its text."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import require_positive
from speciesmill.llm.batches import make_chunk_udf
from speciesmill.operators.ordered import running_sum, with_running
from speciesmill.session import checkpoint

MAX_RUNS = 1_000_000
"""Caps the list of run starts, which is collected and broadcast, at 8 MB. Beyond the cap, runs grow instead."""


@dataclass(frozen=True)
class RunBoundaries:
    """The start positions of the runs in ascending order, and their total weight."""

    spark: SparkSession
    starts: np.ndarray
    weight: int

    @classmethod
    def of(
        cls, df: DataFrame, position: Column, weight: Column, run_weight: int
    ) -> RunBoundaries:
        """Compute run boundaries. `position` must be a non-null bigint; rows with equal positions share a run."""
        require_positive(run_weight=run_weight)
        weights = checkpoint(
            df.groupBy(position.alias("position")).agg(F.sum(weight).alias("weight"))
        )
        total_weight = weights.agg(F.sum("weight")).first()[0] or 0
        num_runs = min(max(1, math.ceil(total_weight / run_weight)), MAX_RUNS)
        cumulative = with_running(
            weights, [], ["position"], through=running_sum(F.col("weight"))
        )
        run_id = F.floor(
            (F.col("through") - F.col("weight"))
            / max(1, math.ceil(total_weight / num_runs))
        )
        starts = (
            cumulative.groupBy(run_id)
            .agg(F.min("position").alias("start"))
            .select("start")
            .toArrow()
        )
        return cls(df.sparkSession, np.sort(starts["start"].to_numpy()), total_weight)

    def number_at(self, position: Column) -> Column:
        """Return the zero-based index of the run that contains `position`."""
        starts = self.spark.sparkContext.broadcast(self.starts)

        def find_run_indices(positions: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(starts.value, positions.to_numpy(), side="right") - 1,
                pa.int32(),
            )

        return make_chunk_udf(self.spark, lambda: find_run_indices, "int")(position)
