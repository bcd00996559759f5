"""Tests for the per-task input size of training jobs."""

from pathlib import Path

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

from speciesmill.plans import training
from speciesmill.session import map_batches, get_scratch_dir
from speciesmill.sources.files import temporary_folder
from speciesmill.training.fit import Settings
from speciesmill.training.shards import Shards
from tests.helpers import using_settings
from tests.scenes import Scenario


def test_fine_tuning_shards_use_one_byte_per_input_value(
    spark, awkward_tables, monkeypatch
):
    input_dfs = []

    def spy_enter(shards, original_enter=Shards.__enter__):
        input_dfs.append(shards.rows.drop("object_key", "class_name"))
        return original_enter(shards)

    monkeypatch.setattr(Shards, "__enter__", spy_enter)
    training.fine_tune_served_model(spark, awkward_tables, settings=Settings(epochs=1))
    assert [[dtype for _, dtype in df.dtypes] for df in input_dfs] == [
        ["binary"],
        ["binary"],
    ]
    sizes = (
        input_dfs[0].select(F.octet_length(*input_dfs[0].columns)).distinct().collect()
    )
    assert sizes == [(3 * Scenario(awkward_tables).served["image_size"] ** 2,)]


def limit_partition_bytes(monkeypatch, most_bytes):
    monkeypatch.setattr(
        "speciesmill.training.shards.PARTITION_BYTES", most_bytes, raising=False
    )


def test_large_shard_is_split_across_tasks(spark, tables, monkeypatch):
    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    def run_fine_tuning():
        max_task_rows = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

        def spy_map_batches(df, func, schema):
            def count_and_apply(batches):
                batches = list(batches)
                max_task_rows.add(sum(map(len, batches)))
                return func(iter(batches))

            return map_batches(df, count_and_apply, schema)

        monkeypatch.setattr("speciesmill.training.shards.map_batches", spy_map_batches)
        result = training.fine_tune_served_model(
            spark, tables, settings=Settings(epochs=2, shards=2)
        )
        return sorted(result.collect()), max_task_rows.value

    baseline_result, baseline_max_rows = run_fine_tuning()
    limit_partition_bytes(
        monkeypatch, 100 * 3 * Scenario(tables).served["image_size"] ** 2
    )
    chunked_result, chunked_max_rows = run_fine_tuning()
    assert baseline_max_rows > 350 and chunked_max_rows < 130
    assert chunked_result == baseline_result
    assert not list(Path(get_scratch_dir(spark).removeprefix("file:")).glob("legs-*"))


@pytest.mark.parametrize(
    ("job", "options", "most_bytes"),
    [
        (
            training.train_staged_model,
            {"settings": Settings(epochs=2, batch_size=4, shards=3)},
            1_200,
        ),
        (
            training.grid_search_training,
            {"epochs": 1, "batch_size": 4, "shards": 1},
            30_000,
        ),
        (
            training.fine_tune_served_model,
            {"settings": Settings(epochs=1, shards=33)},
            160,
        ),
    ],
    ids=["augmented", "many_heads", "empty_legs"],
)
def test_chunked_shards_produce_identical_results(
    spark, tiny_tables, monkeypatch, job, options, most_bytes
):
    chunk_counts = []

    def spy_enter(shards, original_enter=Shards.__enter__):
        chunk_counts.append(shards.legs)
        return original_enter(shards)

    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        baseline_result = sorted(job(spark, tiny_tables, **options).collect())
        limit_partition_bytes(monkeypatch, most_bytes)
        monkeypatch.setattr(Shards, "__enter__", spy_enter)
        assert sorted(job(spark, tiny_tables, **options).collect()) == baseline_result
    assert max(chunk_counts) > 1


def test_temporary_folder_is_removed_on_error_and_preserves_siblings(spark, tmp_path):
    (tmp_path / "legs").mkdir()
    with pytest.raises(InterruptedError), temporary_folder(
        spark, str(tmp_path), "legs"
    ) as folder:
        Path(folder, "rows").touch()
        raise InterruptedError
    assert list(tmp_path.iterdir()) == [tmp_path / "legs"]
