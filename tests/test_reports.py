"""Tests for reports, approximations and imports whose results or side outputs the reference SQL does not cover."""

import json

import numpy as np

from speciesmill.plain_sql import load_statements
from speciesmill.plans import environments, monitoring, tracking
from tests.helpers import (
    assert_rows_equal,
    index_by,
    read_input_rows,
    rows,
    run_sql,
    write_tables,
    read_output_rows,
)

STATEMENTS = load_statements()


def test_training_report(spark, scene, output):
    expected = run_sql(
        f"""
        WITH closing AS ({STATEMENTS["metric_ingest_stream"]})
        SELECT runs.run_id, epochs, batch_size, settings.learning_rate,
          (SELECT metric_value FROM closing WHERE run_id = runs.run_id AND metric = 'final_val_accuracy')
            AS val_accuracy,
          (SELECT metric_value FROM closing WHERE run_id = runs.run_id AND metric = 'test_accuracy') AS test_accuracy,
          model_version, stage AS model_stage
        FROM training_runs AS runs
        JOIN ({STATEMENTS["run_summary"]}) USING (run_id, experiment)
        JOIN ({STATEMENTS["environment_validation"]}) USING (environment_id)
        JOIN ({STATEMENTS["config_resolved"]}) AS settings USING (environment_id)
        LEFT JOIN ({STATEMENTS["registry_state"]}) AS versions
          ON versions.run_id = runs.run_id AND model_name = experiment
        WHERE succeeded AND passed
        QUALIFY row_number() OVER (PARTITION BY runs.run_id ORDER BY model_version DESC) = 1
        """,
        scene.tables,
    )
    grades = [
        ("poor", "improve"),
        ("acceptable", "retrain"),
        ("good", "stage"),
        ("excellent", "deploy"),
    ]
    for row in expected:
        val_acc = row["val_accuracy"]
        test_acc = row["test_accuracy"]
        row["quality"], row["recommendation"] = (
            ("unknown", "check")
            if val_acc is None
            else grades[(val_acc > 0.65) + (val_acc > 0.75) + (val_acc > 0.85)]
        )
        row["overfit"] = (
            None if None in (val_acc, test_acc) else abs(val_acc - test_acc) > 0.1
        )

    result = tracking.training_report(spark, scene.tables, output)
    assert expected
    assert_rows_equal(rows(result.drop("report")), expected)
    for row in read_output_rows(spark, output, "training_reports"):
        accuracies = [
            f"{row[name]:.4f}"
            for name in ("val_accuracy", "test_accuracy")
            if row[name] is not None
        ]
        settings_line = f"epochs {row['epochs']}, batch size {row['batch_size']}, learning rate {row['learning_rate']:.10g}\n"
        assert all(
            text in row["report"]
            for text in (
                row["run_id"],
                settings_line,
                row["quality"].upper(),
                *accuracies,
            )
        ), row
        assert ("overfitted" in row["report"]) == bool(row["overfit"])


def test_each_winner_is_tagged(spark, awkward_tables, output):
    winner_ids = {
        row["run_id"]
        for row in rows(tracking.grid_winner(spark, awkward_tables, output))
    } - {None}
    assert_rows_equal(
        read_output_rows(spark, output, "winner_tags"),
        [
            {"run_id": run_id, "tag_key": "winner", "tag_value": "True"}
            for run_id in winner_ids
        ],
    )


def read_deduplicated_calls(tables):
    return {
        call["prediction_id"]: call | {"day": call["predicted_at"].date()}
        for call in read_input_rows(tables, "prediction_log")
    }.values()


def test_approx_percentiles_are_within_rank_tolerance(spark, scene):
    latencies_by_group = {}
    for call in read_deduplicated_calls(scene.tables):
        if (
            call["processing_time_ms"] is not None
            and 0 <= call["processing_time_ms"] < np.inf
        ):
            latencies_by_group.setdefault(
                (call["day"], call["model_version"]), []
            ).append(call["processing_time_ms"])
    result = rows(monitoring.latency_percentiles_approx(spark, scene.tables))
    assert len(result) == len(latencies_by_group)
    for row in result:
        latencies = np.array(latencies_by_group[row["day"], row["model_version"]])
        assert row["calls"] == len(latencies)
        assert (
            latencies.min()
            <= row["p50_ms"]
            <= row["p95_ms"]
            <= row["p99_ms"]
            <= latencies.max()
        )
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert (latencies < row[name]).sum() <= (quantile + 0.002) * len(
                latencies
            ) + 1
            assert (latencies <= row[name]).sum() >= (quantile - 0.002) * len(
                latencies
            ) - 1


def test_approx_distinct_image_counts_are_within_tolerance(spark, scene):
    hashed_calls = [
        call
        for call in read_deduplicated_calls(scene.tables)
        if call["image_hash"] is not None
    ]
    result = index_by("day", monitoring.distinct_images_approx(spark, scene.tables))
    assert set(result) == {call["day"] for call in hashed_calls}
    for day, row in result.items():
        daily = [call["image_hash"] for call in hashed_calls if call["day"] == day]
        cumulative = {call["image_hash"] for call in hashed_calls if call["day"] <= day}
        assert row["calls"] == len(daily)
        for estimate, exact in (
            (row["distinct_images"], len(set(daily))),
            (row["distinct_so_far"], len(cumulative)),
        ):
            assert abs(estimate - exact) <= 0.02 * exact


def test_config_imports_upsert_incrementally(spark, tmp_path, output):
    def write_export(folder, **entries):
        text = json.dumps(
            {
                "entries": [
                    {"key": key, "text_value": value} for key, value in entries.items()
                ]
            }
        )
        return write_tables(
            tmp_path / folder,
            environments=[
                {"environment_id": 1, "secret_json": text},
                {"environment_id": 2, "secret_json": "{"},
            ],
        )

    def run_import(exports):
        result = rows(
            environments.config_import(spark, tables, output, exports=exports)
        )
        return {row["name"]: (row["value"], row["action"]) for row in result}

    tables = write_tables(
        tmp_path / "tables",
        environments=[{"environment_id": 1, "variables_json": '{"A": "1", "B": "1"}'}],
    )
    assert run_import(write_export("first", B="2", C="2")) == {
        "A": ("1", "Kept"),
        "B": ("2", "Updated"),
        "C": ("2", "Created"),
    }
    assert read_output_rows(spark, output, "import_counts") == [
        {"created": 1, "updated": 1, "errors": 1}
    ]
    assert read_output_rows(spark, output, "broken_documents") == [
        {"environment_id": 2, "document": "secret_json", "characters": 1}
    ]
    assert run_import(write_export("second", C="2")) == {
        "A": ("1", "Kept"),
        "B": ("2", "Kept"),
        "C": ("2", "Updated"),
    }


def test_validation_writes_findings_and_valid_settings(spark, awkward_tables, output):
    results = index_by(
        "environment_id",
        environments.environment_validation(spark, awkward_tables, output),
    )
    resolved = run_sql(STATEMENTS["config_resolved"], awkward_tables)
    assert_rows_equal(
        read_output_rows(spark, output, "findings"),
        run_sql(STATEMENTS["config_findings"], awkward_tables),
    )
    assert_rows_equal(
        read_output_rows(spark, output, "valid_settings"),
        [row for row in resolved if results[row["environment_id"]]["passed"]],
    )
