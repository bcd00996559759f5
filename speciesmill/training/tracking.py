"""Run tracking: records in `training_runs`, `run_metrics` and `run_tags`, and artifacts under `runs/`."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speciesmill.imaging.network import Network
from speciesmill.sources import files
from speciesmill.sources.catalog import RUN_STARTS, read_parquet, write_small
from speciesmill.sources.models import to_model_record, load_networks
from speciesmill.sources.schemas import TABLE_SCHEMAS
from speciesmill.sources.sinks import Output, publish


def _now_ms() -> int:
    return time.time_ns() // 1_000_000


def compute_deterministic_id(objects_df: DataFrame, *settings: Any) -> str:
    """Return a deterministic ID by hashing the object listing and the settings.

    A restarted job therefore finds its previous output, while new data or settings create a new run.
    """
    fingerprint = objects_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("object_key", "size_bytes", "modified_at"))
    ).first()
    return hashlib.md5(
        repr((tuple(fingerprint), settings)).encode(), usedforsecurity=False
    ).hexdigest()


@dataclass
class Run:
    """In-memory state of a run, persisted by `Tracker.log`."""

    run_id: str
    experiment: str
    kind: str
    """Prefix of the run name."""

    environment_id: int | None = None
    sweep_id: str | None = None
    status: str = "FINISHED"
    start_ms: int = field(default_factory=_now_ms)
    params: dict[str, Any] = field(default_factory=dict)
    tags: dict[str, Any] = field(default_factory=dict)
    metrics: dict[tuple[str, int], float] = field(default_factory=dict)

    def measure(self, metrics: Mapping[str, float | None], step: int = 0) -> None:
        self.metrics.update(
            {
                (name, step): float(value)
                for name, value in metrics.items()
                if value is not None
            }
        )

    def fail(self, error: Exception | str) -> None:
        self.status = "FAILED"
        self.params.update(status="failed", error=error)

    def as_row(self) -> dict[str, Any]:
        started_at = datetime.fromtimestamp(self.start_ms / 1000, timezone.utc)
        return vars(self) | {
            "run_name": f"{self.kind}_{started_at:%Y%m%d_%H%M%S}",
            "end_ms": _now_ms(),
            "params": [
                {"name": name, "val": str(value)} for name, value in self.params.items()
            ],
        }


class Tracker:
    """A write-once tracking store in an output folder. Writes are idempotent."""

    def __init__(self, output: Output):
        self.output, self.spark = output, output.spark
        self.runs, self.metrics, self.tags = (
            output.journal(name, TABLE_SCHEMAS[name])
            for name in ("training_runs", "run_metrics", "run_tags")
        )
        self.starts = output.journal(RUN_STARTS, TABLE_SCHEMAS["training_runs"])

    def start(self, entry: str, runs: Sequence[Run]) -> None:
        """Record runs as RUNNING with their current parameters. They keep that status until `log` records their end."""
        for journal in (self.runs, self.metrics):
            files.make_folder(self.spark, journal.path)
        if (num_events := self._start_notes(entry)) % 2 == 0:
            running_rows = [
                run.as_row() | {"status": "RUNNING", "end_ms": None} for run in runs
            ]
            self.starts.append_records(running_rows, f"{entry}-{num_events}")

    def _start_notes(self, entry: str) -> int:
        """Count the attempt events for `entry`. Events alternate between an attempt's start and its failure."""
        return next(
            index for index in count() if not self.starts.has(f"{entry}-{index}")
        )

    def log(self, entry: str, runs: Sequence[Run]) -> None:
        """Log ended runs under one entry. Run rows are written last, so an ended run has all its metrics and tags."""
        self.log_metrics(entry, {run.run_id: run.metrics for run in runs})
        tags = [
            {"run_id": run.run_id, "tag_key": key, "tag_value": str(value)}
            for run in runs
            for key, value in run.tags.items()
        ]
        if tags:
            self.tags.append_records(tags, entry)
        self.runs.append_records([run.as_row() for run in runs], entry)

    def log_metrics(
        self, entry: str, metrics_by_run: Mapping[str, Mapping[tuple[str, int], float]]
    ) -> None:
        """Log metric values, keyed by run ID and then by (metric, step)."""
        rows = [
            {
                "run_id": run_id,
                "metric": name,
                "step": step,
                "metric_value": value,
                "logged_ms": _now_ms(),
            }
            for run_id, run_metrics in metrics_by_run.items()
            for (name, step), value in run_metrics.items()
        ]
        self.metrics.append_records(rows, entry)

    def logged_metrics(self, entry: str) -> DataFrame:
        """Return the final and per-epoch metrics logged under `entry`."""
        pattern = f"{files.escape_glob(self.metrics.path)}/entry={entry}*"
        return read_parquet(self.spark, self.metrics.schema, pattern)

    @contextmanager
    def attempt(self, run: Run) -> Iterator[None]:
        """Log any failure as a separate run, so a retry can reuse the original run ID."""
        try:
            yield
        except Exception as error:
            failed_run = replace(
                run,
                run_id=uuid.uuid4().hex,
                params={**run.params, "attempt_of": run.run_id},
            )
            failed_run.fail(error)
            self.log(failed_run.run_id, [failed_run])
            if (num_events := self._start_notes(run.run_id)) % 2 == 1:
                started_df = self.starts.read(f"{run.run_id}-{num_events - 1}")
                failed_df = started_df.withColumns(
                    {"status": F.lit("FAILED"), "end_ms": F.lit(_now_ms())}
                )
                self.starts.append(failed_df, f"{run.run_id}-{num_events}")
            raise

    def path(self, run_id: str, name: str) -> str:
        return f"{self.output.location}/runs/{run_id}/{name}"

    def save(self, run_id: str, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a run artifact (a file or folder) with `write_fn` and return its path."""
        publish(self.spark, f"{self.output.location}/runs/{run_id}", name, write_fn)
        return self.path(run_id, name)

    def save_table(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        return read_parquet(
            self.spark,
            df.schema,
            self.save(run_id, f"{name}.parquet", df.write.parquet),
        )

    def read_table(self, run_id: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(run_id, f"{name}.parquet"))

    def save_bytes(self, run_id: str, name: str, content: bytes) -> None:
        self.save(
            run_id, name, lambda path: files.write_bytes(self.spark, path, content)
        )

    def save_json(self, run_id: str, name: str, document: Any) -> None:
        self.save_bytes(
            run_id,
            f"{name}.json",
            json.dumps(document, ensure_ascii=False, indent=2).encode(),
        )

    def save_class_map(self, run_id: str, classes: Sequence[str]) -> None:
        self.save_json(run_id, "class_names", dict(enumerate(classes)))
        self.save_json(
            run_id, "class_indices", {name: index for index, name in enumerate(classes)}
        )

    def save_network(self, folder: str, run: Run, model: Network) -> None:
        """Save a classifier with the `model_files` schema. Its version is assigned only on registration."""
        model_record = to_model_record(
            replace(model, uri=f"runs/{folder}/model", name=run.experiment, version=0)
        )
        self.save(
            folder,
            "model.parquet",
            partial(
                write_small, self.spark, [model_record], TABLE_SCHEMAS["model_files"]
            ),
        )

    def save_model(self, run: Run, model: Network) -> None:
        """Save a run's final classifier and its class map."""
        self.save_network(run.run_id, run, model)
        self.save_class_map(run.run_id, model.classes)

    def load_model(self, run_id: str) -> Network:
        return load_networks(
            read_parquet(
                self.spark,
                TABLE_SCHEMAS["model_files"],
                self.path(run_id, "model.parquet"),
            )
        )[0]
