"""Tests for running corpus jobs from the CLI and recomputing their results after executor loss."""

import pytest

from speciesmill import cli
from speciesmill.llm.__main__ import JOBS
from tests.helpers import assert_rows_equal, read_input_rows, rows, read_output_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize("job", JOBS)
def test_result_can_be_recomputed_after_executor_loss(spark, tiny_tables, job):
    result_df = job(spark, tiny_tables)
    initial_rows = rows(result_df)
    simulate_executor_loss(spark)
    assert initial_rows
    assert_rows_equal(rows(result_df), initial_rows)


def test_cli_writes_job_result(spark, tiny_tables, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    arguments = ["document_fingerprints", "--tables", tiny_tables, "--output", output]
    assert cli.main(arguments, {job.__name__: job for job in JOBS}) == 0
    assert len(read_output_rows(spark, f"{output}/results", arguments[0])) == len(
        read_input_rows(tiny_tables, "documents")
    )
