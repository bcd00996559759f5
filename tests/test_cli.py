"""Tests for the command-line interface."""

import inspect

import pytest

from speciesmill import cli
from speciesmill.streaming.runner import StreamOptions
from speciesmill.streaming.worker import Connections
from speciesmill.training.fit import Settings
from tests.helpers import read_output_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(args)


def parse_job_kwargs(job_name, *options):
    return cli._build_job_kwargs(
        cli.discover_jobs()[job_name],
        vars(cli.build_parser().parse_args([job_name, "--tables", "in", *options])),
    )


def test_every_job_accepts_spark_and_tables():
    for name, job in cli.discover_jobs().items():
        assert inspect.getfullargspec(job).args in (
            ["spark", "tables"],
            ["spark", "tables", "output"],
        ), name
    assert "train_and_promote" in cli.build_parser().format_help()


def test_parses_options_into_settings_lists_and_flags():
    settings = parse_job_kwargs("train_best_checkpoint", "--learning-rate", "0.5")[
        "settings"
    ]
    assert settings == Settings(epochs=20, learning_rate=0.5)
    assert parse_job_kwargs("version_agreement", "--versions", "2", "3")[
        "versions"
    ] == [2, 3]
    kwargs = parse_job_kwargs(
        "batch_scoring_stream",
        "--output",
        "out",
        "--live-fetch",
        "--follow",
        "5 seconds",
    )
    assert (kwargs["output"], kwargs["pace"], kwargs["connections"]) == (
        "out",
        StreamOptions(follow="5 seconds"),
        Connections(live_fetch=True),
    )


def test_result_is_printed_and_saved(spark, run, tiny_tables, output, capsys):
    assert (
        run(
            "cap_per_class", "--tables", tiny_tables, "--output", output, "--limit", "2"
        )
        == 0
    )
    assert {
        row["position"]
        for row in read_output_rows(spark, f"{output}/results", "cap_per_class")
    } == {1, 2}
    assert "class_name" in capsys.readouterr().out


def test_job_error_prints_one_line_and_exits_nonzero(run, tiny_tables, capsys):
    assert run("register_from_run", "--tables", tiny_tables, "--run-id", "nobody") == 1
    assert (
        capsys.readouterr().err == "register_from_run failed: There is no run nobody.\n"
    )
    assert run("rolling_confidence", "--tables", tiny_tables, "--calls", "0") == 1
    assert (
        capsys.readouterr().err
        == "rolling_confidence failed: calls must be at least 1, not 0.\n"
    )
