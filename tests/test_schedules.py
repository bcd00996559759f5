"""Tests comparing reduce-on-plateau schedules for runs spanning many range slices with a sequential reference."""

import math
from random import Random

import pytest

from speciesmill.operators import schedules
from speciesmill.operators.ordered import SLICE
from tests.helpers import frame, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

random = Random(5)
LOSS_CURVES = {
    "creeping": [1 - step * 3.1e-5 * (1 + step // 900) for step in range(3000)],
    "flattening": [1 / (1 + step) ** 2 for step in range(1500)],
    "negative": [
        random.choice([math.nan, -1 + step * 2e-5, -1.0]) for step in range(1000)
    ],
    **{
        f"short-{num_steps}": [random.random() for _ in range(num_steps)]
        for num_steps in range(1, 20)
    },
}


def reference_learning_rates(losses, rule):
    lr, best_loss, bad_steps = 1e200, math.inf, 0
    for loss in losses:
        best_loss, bad_steps = (
            (loss, 0)
            if loss < best_loss * rule.ratio - rule.margin
            else (best_loss, bad_steps + 1)
        )
        if bad_steps == rule.patience:
            bad_steps = 0
            reduced_lr = max(lr * rule.factor, rule.floor)
            lr = reduced_lr if lr - reduced_lr > rule.least_cut else lr
        yield lr


@pytest.mark.parametrize("rule", [schedules.HALVING_RULE, schedules.TENTH_RULE])
def test_long_runs_match_reference_with_one_slice_per_task(spark, monkeypatch, rule):
    rows_per_task = []

    def spy_map_batches(df, func, schema, map_batches=schedules.map_batches):
        rows_per_task.extend(
            row["count"] for row in df.groupBy(SLICE).count().collect()
        )
        return map_batches(df, func, schema)

    monkeypatch.setattr(schedules, "map_batches", spy_map_batches)
    metrics = [
        {
            "run_id": run_id,
            "metric": "val_loss",
            "step": step,
            "metric_value": loss,
            "logged_ms": 0,
        }
        for run_id, losses in LOSS_CURVES.items()
        for step, loss in enumerate(losses)
    ]
    runs = [
        {"run_id": run_id, "params": [{"name": "learning_rate", "val": "1e200"}]}
        for run_id in LOSS_CURVES
    ]
    result = schedules.plateau_schedule(
        frame(spark, "run_metrics", metrics), frame(spark, "training_runs", runs), rule
    )
    assert {
        (row["run_id"], row["step"]): row["next_learning_rate"] for row in rows(result)
    } == {
        (run_id, step): lr
        for run_id, losses in LOSS_CURVES.items()
        for step, lr in enumerate(reference_learning_rates(losses, rule))
    }
    assert max(rows_per_task) < 1.3 * len(metrics) / 7
