"""Per-epoch checkpointing and metric logging, so an interrupted run can resume from its last completed epoch."""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from speciesmill.sources import files
from speciesmill.training.fit import EpochMetrics, FitState
from speciesmill.training.tracking import Run, Tracker


@dataclass(frozen=True)
class TrackedEpochLog:
    """Epoch log for a single run or all trials of a sweep, with one run per head. `owner` is the run or sweep ID.

    Each epoch saves the optimiser states to `epoch=N/state.npz` in the owner's directory and logs metrics to
    `run_metrics`. A head with a model selection criterion also saves `epoch=N/model.parquet` at each new best epoch.
    """

    tracker: Tracker
    owner: str
    runs: Sequence[Run]
    percent: bool = False
    """Log accuracies as percentages."""

    def restore(self, fit_states: Sequence[FitState]) -> int:
        epoch, spark = 0, self.tracker.spark
        while files.exists(
            spark, path := self.tracker.path(self.owner, f"epoch={epoch}/state.npz")
        ):
            checkpoint = np.load(io.BytesIO(files.read_bytes(spark, path)))
            for run, fit_state in zip(self.runs, fit_states):
                if f"state-{run.run_id}" in checkpoint:
                    fit_state.state, metrics = (
                        checkpoint[f"state-{run.run_id}"],
                        checkpoint[f"figures-{run.run_id}"].tolist(),
                    )
                    fit_state.close_epoch(
                        EpochMetrics(
                            *(None if math.isnan(value) else value for value in metrics)
                        )
                    )
                elif fit_state.learning:
                    fit_state.error = str(
                        checkpoint.get(
                            f"error-{run.run_id}", f"It took no part in epoch {epoch}."
                        )
                    )
            self._report(epoch, fit_states)
            epoch += 1
        return epoch

    def record(self, epoch: int, fit_states: Sequence[FitState]) -> None:
        if not (finished := self._finished(epoch, fit_states)):
            return
        arrays = {
            f"error-{run.run_id}": fit_state.error
            for run, fit_state in zip(self.runs, fit_states)
            if fit_state.error
        }
        for run, fit_state in finished:
            arrays[f"state-{run.run_id}"] = fit_state.state
            arrays[f"figures-{run.run_id}"] = np.array(fit_state.history[epoch], float)
        np.savez(buffer := io.BytesIO(), **arrays)
        self.tracker.save_bytes(
            f"{self.owner}/epoch={epoch}", "state.npz", buffer.getvalue()
        )
        self._report(epoch, fit_states)

    def _finished(
        self, epoch: int, fit_states: Sequence[FitState]
    ) -> list[tuple[Run, FitState]]:
        return [
            (run, fit_state)
            for run, fit_state in zip(self.runs, fit_states)
            if len(fit_state.history) == epoch + 1
        ]

    def _report(self, epoch: int, fit_states: Sequence[FitState]) -> None:
        metrics_by_run = {}
        for run, fit_state in self._finished(epoch, fit_states):
            metrics = self.as_logged(fit_state.history[epoch]._asdict())
            metrics_by_run[run.run_id] = {
                (name, epoch): value for name, value in metrics.items()
            }
            if fit_state.recipe.merit and fit_state.kept_epoch == epoch:
                self.tracker.save_network(
                    f"{run.run_id}/epoch={epoch}", run, fit_state.network()
                )
        self.tracker.log_metrics(f"{self.owner}-epoch-{epoch}", metrics_by_run)

    def as_logged(self, metrics: dict[str, float | None]) -> dict[str, float]:
        non_null = {name: value for name, value in metrics.items() if value is not None}
        return {
            name: 100 * value if self.percent and "accuracy" in name else value
            for name, value in non_null.items()
        }
