"""Test that results are unchanged when executors lose all shuffle files and cached blocks mid-job."""

import pytest

from speciesmill.cli import discover_jobs
from speciesmill.plain_sql import load_statements
from speciesmill.plans import training
from speciesmill.training.fit import Settings
from speciesmill.training.shards import Shards
from tests.helpers import rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def simulate_executor_loss(spark) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_training_recovers_from_cache_loss_after_every_pass(
    spark, awkward_tables, monkeypatch
):
    def run_training():
        return rows(
            training.train_best_checkpoint(
                spark, awkward_tables, settings=Settings(epochs=2)
            ).orderBy("epoch")
        )

    def total_with_executor_loss(*args, original_total=Shards.total, **kwargs):
        sums = original_total(*args, **kwargs)
        simulate_executor_loss(spark)
        return sums

    baseline = run_training()
    monkeypatch.setattr(Shards, "total", total_with_executor_loss)
    assert run_training() == baseline
