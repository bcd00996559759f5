"""Tests that sink writes are atomic, idempotent and non-destructive."""

import pytest
from pyspark.sql import functions as F

from speciesmill import session
from speciesmill.errors import JobError
from speciesmill.session import get_scratch_dir
from speciesmill.sources.catalog import read_table, create_small_df
from speciesmill.sources.sinks import Output, StreamTable
from tests.helpers import assert_rows_equal, rows, read_output_rows


def ids(df):
    return sorted(row["id"] for row in rows(df))


def test_journal_append_is_atomic_and_idempotent(spark, output):
    journal = Output(spark, output).journal("numbers", "id bigint")
    with pytest.raises(Exception, match="made up for the test"):
        journal.append(
            spark.range(99).filter(
                F.assert_true(F.col("id") < 90, "made up for the test").isNull()
            ),
            "a",
        )
    assert not journal.has("a") and ids(journal.read()) == []
    assert journal.append(spark.range(2), "a") and not journal.append(
        spark.range(9), "a"
    )
    assert journal.append(spark.range(5, 6), "b")
    assert ids(journal.read()) == ids(spark.read.parquet(journal.path)) == [0, 1, 5]


def test_previous_snapshot_remains_readable_after_save(spark, output):
    snapshot_df = Output(spark, output).save("numbers", spark.range(1))
    Output(spark, output).save(
        "numbers", snapshot_df.select((F.col("id") + 7).alias("id"))
    )
    assert ids(snapshot_df) == [0] and read_output_rows(spark, output, "numbers") == [
        {"id": 7}
    ]


def test_upserts_deletes_and_appends_across_compactions(spark, output, monkeypatch):
    monkeypatch.setattr(StreamTable, "MERGE_EVERY", 2)
    schema = "key string, value int"
    keyed = Output(spark, output).stream_table(
        "keyed", schema, ["key"], deleted=F.col("value").isNull()
    )
    unkeyed = Output(spark, output).stream_table("unkeyed", schema)
    batches = [
        {"a": 1, "b": 1, "c": 1},
        {"a": 2},
        {"b": None},
        {},
        {"c": None},
        {"b": 4},
        {"a": None},
        {},
        {"d": 5},
    ]
    all_changes = []
    for batch_id, batch in enumerate(batches):
        changes = [{"key": key, "value": value} for key, value in batch.items()]
        for table in (keyed, unkeyed, keyed, unkeyed):
            table.upsert(create_small_df(spark, changes, schema), batch_id)
        all_changes += changes
        latest_by_key = {row["key"]: row for row in all_changes}
        assert_rows_equal(
            rows(keyed.read()),
            [row for row in latest_by_key.values() if row["value"] is not None],
        )
        assert_rows_equal(rows(unkeyed.read()), all_changes)
    assert {path.split("/")[-2] for path in keyed.read().inputFiles()} == {
        "batch=7",
        "batch=8",
    }


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(JobError, match="no table uploads"):
        read_table(spark, str(tmp_path), "uploads")


def test_default_output_is_unique_path_under_scratch_dir(spark):
    first_path = Output(spark).location
    second_path = Output(spark).location
    assert first_path != second_path and first_path.startswith(get_scratch_dir(spark))


def test_scratch_dir_falls_back_to_warehouse_unless_unreachable_from_cluster(
    spark, monkeypatch
):
    checkpoint_dirs = [None]
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    with monkeypatch.context() as patch, pytest.raises(
        JobError, match="folder that all executors share"
    ):
        patch.setattr(spark.sparkContext, "master", "yarn")
        get_scratch_dir(spark)
    assert get_scratch_dir(spark).startswith(spark.conf.get("spark.sql.warehouse.dir"))
