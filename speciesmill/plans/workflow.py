"""End-to-end training workflow for one environment: validate, train, register, verify, report."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import InvalidEnvironmentError, JobError
from speciesmill.operators import reports, settings
from speciesmill.operators.registry import PRODUCTION, current_versions
from speciesmill.operators.runs import param
from speciesmill.session import checkpoint
from speciesmill.sources.catalog import Tables, read_table, create_small_df
from speciesmill.sources.models import CLASSIFIER, load_backbone, load_backbones
from speciesmill.sources.pictures import read_images
from speciesmill.sources.sinks import Output
from speciesmill.training import steps
from speciesmill.training.fit import Recipe, Settings
from speciesmill.training.tracking import Run, Tracker, compute_deterministic_id

STAGE_RECORD_SCHEMA = "run_id string, environment_id bigint, stage string, status string, error string, ended_at timestamp"


def training_workflow(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    environment_id: int | None = None,
    experiment: str = CLASSIFIER,
    backbone: str = "small",
) -> DataFrame:
    """Validate an environment, train with its settings, promote the model, verify the records and write a report.

    Defaults to the valid environment with the lowest ID, and is a no-op if there is none. Each stage's status and
    any error are appended to `workflow_stages`. Rerunning with the same output directory resumes from the first
    unfinished stage. Returns one summary row built from the persisted records.
    """
    validated_df = settings.validate_environments(
        read_table(spark, tables, "environments")
    )
    predicate = (
        settings.passes_validation()
        if environment_id is None
        else F.col("environment_id") == environment_id
    )
    environment = validated_df.filter(predicate).orderBy("environment_id").first()
    if environment is None and environment_id is not None:
        raise InvalidEnvironmentError(f"There is no environment {environment_id}.")
    if environment is None:
        return create_small_df(spark, [], _Workflow.SUMMARY)

    workflow = _Workflow(
        tables, Output(spark, output), environment, experiment, backbone
    )
    for stage in (
        workflow.validate,
        workflow.train,
        workflow.register,
        workflow.verify,
        workflow.report,
    ):
        workflow.run_once(stage)
    return workflow.summary()


class _Workflow:
    """Workflow stages. They share results only through storage, so a restart can resume from any stage."""

    SUMMARY = (
        "environment_id bigint, epochs int, batch_size int, learning_rate double, num_classes int, "
        "train_samples bigint, val_samples bigint, val_accuracy double, quality string, model_version bigint, "
        "stage string"
    )

    def __init__(
        self,
        tables: Tables,
        output: Output,
        environment: Row,
        experiment: str,
        backbone: str,
    ):
        self.spark = output.spark
        self.tables = tables
        self.environment = environment
        self.backbone = backbone
        self.tracker = Tracker(output)
        self.stages = output.journal("workflow_stages", STAGE_RECORD_SCHEMA)
        self.dataset = steps.Dataset.stratified(
            read_images(self.spark, tables), Settings().seed
        )
        digests = [
            network.digest for network in load_backbones(self.spark, tables, [backbone])
        ]
        run_id = compute_deterministic_id(
            self.dataset.images, "workflow", experiment, digests, environment
        )
        self.run = Run(
            run_id, experiment, "training", environment_id=environment.environment_id
        )

    def run_once(self, stage: Callable[[], None]) -> None:
        entry_id = f"{self.run.run_id}-{stage.__name__}"
        if self.stages.has(entry_id):
            return
        try:
            stage()
        except Exception as error:
            self._record(
                stage.__name__,
                f"{entry_id}-{uuid.uuid4().hex}",
                status="failed",
                error=str(error),
            )
            raise
        self._record(stage.__name__, entry_id, status="finished")

    def validate(self) -> None:
        errors = [
            f"{finding.name} ({finding.rule})"
            for finding in self.environment.findings
            if finding.severity == "error"
        ]
        if errors:
            raise InvalidEnvironmentError(
                f"Environment {self.run.environment_id} has errors: {', '.join(errors)}."
            )

    def train(self) -> None:
        hyperparams = Settings(
            self.environment.epochs,
            self.environment.batch_size,
            self.environment.learning_rate,
        )
        head_config = Recipe(
            load_backbone(self.spark, self.tables, self.backbone),
            hyperparams.learning_rate,
        )
        steps.train(self.tracker, self.run, self.dataset, head_config, hyperparams)

    def register(self) -> None:
        metrics = steps.load_final_metrics(self.tracker, self.run.run_id)
        steps.register(
            self.tracker,
            self.tables,
            self.run.run_id,
            self.backbone,
            metrics,
            PRODUCTION,
        )

    def verify(self) -> None:
        verification_df = checkpoint(reports.verify_latest_runs(*self._records()))
        is_valid = (
            (F.col("status") == "FINISHED")
            & F.col("final_train_loss").isNotNull()
            & (F.col("model_stage") == PRODUCTION)
        )
        if verification_df.filter(is_valid).isEmpty():
            raise JobError(
                f"Run {self.run.run_id} is not on record as finished, with metrics and a version in Production."
            )
        self.tracker.save_table(self.run.run_id, "verification", verification_df)

    def report(self) -> None:
        env_schema = (
            "environment_id bigint, epochs int, batch_size int, learning_rate double"
        )
        report_df = reports.training_reports(
            *self._records(),
            create_small_df(self.spark, [self.environment.asDict()], env_schema),
        )
        self.tracker.save_table(self.run.run_id, "report", report_df)

    def summary(self) -> DataFrame:
        param_types = {
            "epochs": "int",
            "batch_size": "int",
            "learning_rate": "double",
            "num_classes": "int",
        }
        param_types |= {"train_samples": "bigint", "val_samples": "bigint"}
        report_df = self.tracker.read_table(self.run.run_id, "report")
        return report_df.join(self.tracker.runs.read(self.run.run_id), "run_id").select(
            "environment_id",
            *(
                param(name).cast(dtype).alias(name)
                for name, dtype in param_types.items()
            ),
            "val_accuracy",
            "quality",
            "model_version",
            F.col("model_stage").alias("stage"),
        )

    def _records(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the persisted run record, metrics and model versions for this run."""
        run_id = self.run.run_id
        events_df = read_table(
            self.spark, self.tracker.output.location, "registry_events"
        )
        versions_df = current_versions(
            events_df.filter(F.col("model_name") == self.run.experiment)
        )
        run_versions_df = versions_df.filter(F.col("run_id") == run_id)
        return (
            self.tracker.runs.read(run_id),
            self.tracker.metrics.read(run_id),
            run_versions_df,
        )

    def _record(self, stage: str, entry_id: str, **outcome: str) -> None:
        row = {
            **vars(self.run),
            "stage": stage,
            "ended_at": datetime.now(timezone.utc),
            **outcome,
        }
        self.stages.append(
            create_small_df(self.spark, [row], STAGE_RECORD_SCHEMA), entry_id
        )
