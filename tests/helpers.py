"""Helpers for building small test tables and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speciesmill.sources.catalog import create_small_df, table_path
from speciesmill.sources.schemas import TABLE_SCHEMAS

# Simulate large inputs with a few rows: no broadcast joins, no partition coalescing, and many Arrow batches per task.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.shuffle.partitions": "7",
}

START = datetime(2025, 3, 3)


@contextmanager
def using_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the queries run in the block."""

    def get_recent_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(60)
        )
        return {
            recent.apply(i).executionId(): recent.apply(i).physicalPlanDescription()
            for i in range(recent.size())
        }

    plans = []
    last_execution_id = max(get_recent_plans(), default=-1)
    yield plans
    plans += (
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    )


def count_shuffled_rows(spark, job) -> int:
    """Count the shuffle records written for the DataFrame that `job` returns, including intermediate checkpoints."""

    def count_shuffle_writes(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_writes(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_writes(plan.plan())
        written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            count_shuffle_writes(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        result_df = job()
    result_df.collect()
    executed_dfs = [
        result_df,
        *(call.args[0] for call in checkpoint_spy.call_args_list),
    ]
    return sum(
        count_shuffle_writes(df._jdf.queryExecution().executedPlan())
        for df in executed_dfs
    )


def at(seconds: float) -> datetime:
    """Return START plus `seconds`. Like all test timestamps, the result is a naive UTC datetime."""
    return START + timedelta(seconds=seconds)


def frame(spark, table: str, records):
    """Create a DataFrame with an input table's schema. Omitted fields are null."""
    return create_small_df(spark, records, TABLE_SCHEMAS[table])


def write_tables(folder, **tables) -> str:
    """Append a Parquet file with the given rows to each named table under `folder`."""
    for name, records in tables.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(records), schema),
            path / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def to_records(table: pa.Table) -> list[dict]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(df) -> list[dict]:
    return to_records(df.toArrow())


def index_by(key: str, df) -> dict:
    """Collect rows into a dict indexed by the `key` column, which must be unique."""
    records = rows(df)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def read_input_rows(tables: str, name: str) -> list[dict]:
    return to_records(pq.read_table(f"{tables}/{name}.parquet"))


def read_output_rows(spark, output_dir: str, name: str) -> list[dict]:
    """Read a job's output table as an external consumer would."""
    return rows(spark.read.parquet(table_path(spark, output_dir, name)))


def read_output_lines(output_dir: str, name: str) -> list[str]:
    part_files = Path(output_dir, f"{name}.json", "snapshot=1").glob("part-*")
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


def run_sql(statement: str, tables: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                path.stem
            )
        return to_records(connection.sql(statement).to_arrow_table())


def assert_rows_equal(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with the same column order and a relative float tolerance of 1e-9."""

    def has_float(value) -> bool:
        return isinstance(value, float) or (
            isinstance(value, list) and any(isinstance(item, float) for item in value)
        )

    def sort_key(row):
        exact_values = [repr(value) for value in row.values() if not has_float(value)]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx = {
            name: pytest.approx(value, rel=1e-9, abs=1e-12)
            for name, value in expected_row.items()
            if has_float(value)
        }
        assert (
            list(row) == list(expected_row) and row == expected_row | approx
        ), f"\n  found {row}\n wanted {expected_row}"
