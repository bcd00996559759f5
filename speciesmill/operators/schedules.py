"""Early stopping and learning rate schedules, replayed over each run's logged validation losses."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.arrow import get_change_mask
from speciesmill.errors import require_positive
from speciesmill.functions.numbers import try_parse_double
from speciesmill.operators.joins import skew_aware_join
from speciesmill.operators.ordered import SLICE, RangeSlices, row_position, running_min
from speciesmill.operators.runs import curves, param
from speciesmill.session import map_batches, new_scratch_path
from speciesmill.sources.catalog import create_small_df

LEARNING_RATE = 0.001
EARLY_STOPPING_PATIENCE = 3

_SLICE_KEY_SCHEMA = f"{SLICE} int, run_id string"
_STATE_SCHEMA = "rate double, best double, waited bigint"


@dataclass(frozen=True)
class PlateauRule:
    """Multiply the learning rate by `factor` after `patience` consecutive epochs without improvement.

    An improvement is a loss below `best * ratio - margin`. The rate never falls below `floor`, and reductions
    of `least_cut` or less are skipped.
    """

    patience: int
    factor: float
    margin: float = 0.0
    ratio: float = 1.0
    floor: float = 0.0
    least_cut: float = 0.0


# ReduceLROnPlateau as in Keras (halving, patience 2) and PyTorch (patience 3, reducing on the following epoch).
HALVING_RULE = PlateauRule(patience=2, factor=0.5, margin=0.0001, floor=1e-7)
TENTH_RULE = PlateauRule(patience=4, factor=0.1, ratio=0.9999, least_cut=1e-8)


@dataclass
class PlateauScheduler:
    """Learning rate scheduler state for a single run under a `PlateauRule`."""

    rule: PlateauRule
    rate: float
    best: float = math.inf
    waited: int = 0

    def is_progress(self, loss: float | None) -> bool:
        return (
            loss is not None
            and math.isfinite(loss)
            and loss < self.best * self.rule.ratio - self.rule.margin
        )

    def observe(self, loss: float | None) -> None:
        if self.is_progress(loss):
            self.best, self.waited = loss, 0
        else:
            self.wait(1)

    def wait(self, epochs: int) -> None:
        """Advance the scheduler by the given number of epochs without improvement."""
        reductions, self.waited = divmod(self.waited + epochs, self.rule.patience)
        for _ in range(reductions):
            reduced_rate = max(self.rate * self.rule.factor, self.rule.floor)
            if self.rate - reduced_rate <= self.rule.least_cut:
                break
            self.rate = reduced_rate


_InitialStates = dict[tuple[int, str], PlateauScheduler]
"""Scheduler state at the start of a slice, keyed by (slice id, run id)."""


def early_stopping(
    metrics: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return the step at which each run would have stopped early, and its best epoch up to that step.

    A run stops after `patience` consecutive validation losses without a new minimum.
    """
    require_positive(patience=patience)
    position = F.col("position")
    loss = F.col("val_loss")
    running_best = running_min(
        F.when(loss.isNotNull(), F.struct(loss, position, "step"))
    )
    slices = RangeSlices.of(curves(metrics, "val_loss"), ["run_id"], ["step"])
    history = (
        slices.with_running(position=row_position())
        .with_running(best=running_best)
        .rows
    )

    should_stop = position - F.coalesce("best.position", F.lit(0)) >= patience
    state = F.struct(position, "step", "best")
    final_state = F.coalesce("stop", "last")
    return (
        history.groupBy("run_id")
        .agg(
            F.min(F.when(should_stop, state)).alias("stop"), F.max(state).alias("last")
        )
        .select(
            "run_id",
            F.col("stop").isNotNull().alias("stopped"),
            final_state["step"].alias("stop_step"),
            final_state["best"]["step"].alias("best_step"),
            final_state["best"]["val_loss"].alias("best_val_loss"),
            (F.col("last.position") - final_state["position"]).alias("points_saved"),
        )
    )


def plateau_schedule(
    metrics: DataFrame, runs: DataFrame, rule: PlateauRule
) -> DataFrame:
    """Return the learning rate before and after applying the rule, for each run and step with a validation loss.

    Long runs are range-partitioned into slices that are replayed in parallel, each from its own initial state.
    """
    logged_rate = try_parse_double(param("learning_rate"))
    rates = runs.select(
        "run_id", F.when(logged_rate > 0, logged_rate).alias("first_rate")
    )
    losses = skew_aware_join(curves(metrics, "val_loss"), rates, ["run_id"]).fillna(
        {"first_rate": LEARNING_RATE}
    )
    slices = RangeSlices.of(losses, ["run_id"], ["step"])

    replayed = _replay_schedule(
        slices, slices.frame, _compute_initial_states(slices, rule), rule
    )
    rates = replayed.select(
        "run_id", "step", "learning_rate", F.col("rate").alias("next_learning_rate")
    )
    return rates.withColumn(
        "reduced", F.col("next_learning_rate") < F.col("learning_rate")
    )


def _compute_initial_states(slices: RangeSlices, rule: PlateauRule) -> _InitialStates:
    """Compute the scheduler state wherever a run crosses a slice boundary.

    Each state depends on the previous one, so states are propagated slice by slice, for all runs at once. If no loss
    in a slice is an improvement, the scheduler just advances by its row count. Otherwise a task replays that slice
    alone. Only one small row per slice is collected to the driver.
    """
    if slices.count <= 1:
        return {}
    summary = F.struct(
        "run_id",
        SLICE,
        "first_rate",
        F.count("*").alias("points"),
        F.min("val_loss").alias("lowest"),
    )
    segments = slices.frame.groupBy(SLICE, "run_id", "first_rate").agg(
        summary.alias("part")
    )
    bounds = sorted(
        segments.groupBy(SLICE)
        .agg(F.min("part").alias("first"), F.max("part").alias("last"))
        .collect()
    )
    pending = [
        (left.last, right[SLICE])
        for left, right in pairwise(bounds)
        if left.last.run_id == right.first.run_id
    ]

    initial_states, losses = {}, slices.frame
    while pending:
        to_replay, deferred = {}, []
        for segment, next_slice in pending:
            key = (segment[SLICE], segment.run_id)
            next_key = (next_slice, segment.run_id)
            if key in to_replay.values() or (
                deferred and (deferred[-1][1], deferred[-1][0].run_id) == key
            ):
                deferred.append((segment, next_slice))
            elif (
                scheduler := initial_states.get(key)
                or PlateauScheduler(rule, segment.first_rate)
            ).is_progress(segment.lowest):
                to_replay[key] = next_key
            else:
                initial_states[next_key] = replace(scheduler)
                initial_states[next_key].wait(segment.points)
        if deferred and losses is slices.frame:
            losses = _partition_by_slice(
                _filter_slices(
                    losses, [(segment[SLICE], segment.run_id) for segment, _ in pending]
                )
            )
        if to_replay:
            replayed = _replay_schedule(
                slices, _filter_slices(losses, list(to_replay)), initial_states, rule
            )
            final_state = F.max_by(F.struct("rate", "best", "waited"), "step")
            for *key, state in (
                replayed.groupBy(SLICE, "run_id").agg(final_state).collect()
            ):
                initial_states[to_replay[tuple(key)]] = PlateauScheduler(rule, *state)
        pending = deferred
    return initial_states


def _filter_slices(df: DataFrame, slice_keys: list[tuple[int, str]]) -> DataFrame:
    keys_df = create_small_df(
        df.sparkSession,
        [dict(zip((SLICE, "run_id"), key)) for key in slice_keys],
        _SLICE_KEY_SCHEMA,
    )
    pruned = df.filter(F.col(SLICE).isin([slice_id for slice_id, _ in slice_keys]))
    return pruned.join(F.broadcast(keys_df), [SLICE, "run_id"], "left_semi")


def _partition_by_slice(df: DataFrame) -> DataFrame:
    """Write the rows to Parquet partitioned by slice and read them back, to enable partition pruning."""
    path = new_scratch_path(df.sparkSession, "slices")
    df.write.partitionBy(SLICE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _replay_schedule(
    slices: RangeSlices, losses: DataFrame, entries: _InitialStates, rule: PlateauRule
) -> DataFrame:
    """Return the `learning_rate` before each step and the scheduler state after it, starting from `entries`."""
    state_rows = [
        {SLICE: slice_id, "run_id": run_id, **vars(scheduler)}
        for (slice_id, run_id), scheduler in entries.items()
    ]
    states_df = F.broadcast(
        create_small_df(
            losses.sparkSession, state_rows, f"{_SLICE_KEY_SCHEMA}, {_STATE_SCHEMA}"
        )
    )
    initialized = losses.join(states_df, [SLICE, "run_id"], "left").select(
        SLICE,
        "run_id",
        "step",
        F.coalesce("val_loss", F.lit(math.inf)).alias("loss"),
        F.coalesce("rate", "first_rate").alias("rate"),
        F.coalesce("best", F.lit(math.inf)).alias("best"),
        F.coalesce("waited", F.lit(0)).alias("waited"),
    )

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_run_id, last_state = None, None
        for batch in filter(len, batches):
            is_run_start = get_change_mask(batch["run_id"])
            initial_states = np.stack(
                [
                    batch[name].to_numpy()[is_run_start]
                    for name in ("rate", "best", "waited")
                ]
            )
            if batch["run_id"][0] == last_run_id:
                initial_states[:, 0] = last_state
            rates_before, *state = _observe_vectorized(
                rule, batch["loss"].to_numpy(), is_run_start, *initial_states
            )
            last_run_id = batch["run_id"][-1]
            last_state = [values[-1] for values in state]
            names = [SLICE, "run_id", "step", "learning_rate", "rate", "best", "waited"]
            yield pa.record_batch(
                [*batch.columns[:3], rates_before, *state], names=names
            )

    sorted_losses = slices.apart(initialized).sortWithinPartitions("run_id", "step")
    return map_batches(
        sorted_losses,
        replay_batches,
        f"{_SLICE_KEY_SCHEMA}, step bigint, learning_rate double, {_STATE_SCHEMA}",
    )


def _observe_vectorized(
    rule: PlateauRule,
    losses: np.ndarray,
    is_run_start: np.ndarray,
    initial_rates: np.ndarray,
    best_losses: np.ndarray,
    wait_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Apply `PlateauScheduler.observe` to many runs at once, given each run's initial rate, best loss and wait count.

    `is_run_start` marks the first loss of each run.
    """
    # Insert a sentinel before each run. Every search stops at it, so all improvements form a single chain.
    run_starts = np.flatnonzero(is_run_start)
    values = np.insert(losses, run_starts, best_losses)
    search_values = np.insert(losses, run_starts, -math.inf)
    is_loss = search_values > -math.inf
    indices = np.arange(len(values))
    next_idx = np.append(
        _next_index_below(search_values, values * rule.ratio - rule.margin), len(values)
    )
    is_reachable = np.arange(len(next_idx)) == 0
    for _ in range(len(values).bit_length()):
        is_reachable[next_idx[is_reachable]] = True
        next_idx = next_idx[next_idx]

    run_idx = np.cumsum(~is_loss) - 1
    best_idx = np.maximum.accumulate(indices * is_reachable[:-1])
    bad_epochs = (
        indices
        - best_idx
        + np.where(is_loss[best_idx], 0, wait_counts[run_idx].astype(np.int64))
    )
    reductions = np.cumsum((indices > best_idx) & (bad_epochs % rule.patience == 0))
    reductions -= reductions[~is_loss][run_idx]
    rates = initial_rates[run_idx]
    pending_idx = np.flatnonzero(reductions)
    while len(pending_idx):
        reduced_rates = np.maximum(rates[pending_idx] * rule.factor, rule.floor)
        should_reduce = rates[pending_idx] - reduced_rates > rule.least_cut
        rates[pending_idx[should_reduce]] = reduced_rates[should_reduce]
        reductions[pending_idx] -= 1
        pending_idx = pending_idx[should_reduce & (reductions[pending_idx] > 0)]
    return (
        rates[indices[is_loss] - 1],
        rates[is_loss],
        values[best_idx][is_loss],
        (bad_epochs % rule.patience)[is_loss],
    )


def _next_index_below(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each index `i`, return the first later index with a value below `thresholds[i]`, or `len(values)` if none.

    Uses binary lifting over a sparse table of range minima.
    """
    sparse_table = [np.append(values, -math.inf)]
    for level in range(len(values).bit_length()):
        shifted = sparse_table[-1].take(
            np.arange(len(values) + 1) + (1 << level), mode="clip"
        )
        sparse_table.append(np.minimum(sparse_table[-1], shifted))
    next_idx = np.arange(len(values)) + 1
    for level in reversed(range(len(sparse_table))):
        next_idx += (sparse_table[level][next_idx] >= thresholds) * (1 << level)
    return next_idx
