"""Shared Spark session and input table fixtures."""

import os
from pathlib import Path

import pytest

from speciesmill.session import build_session
from tests import awkward
from tests.helpers import CLUSTER_LIKE_CONF, using_settings, write_tables
from tests.scenes import Scenario


@pytest.fixture(scope="session")
def spark():
    """Yield a session whose time zone has DST and a half-hour offset, to expose time zone dependent results."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    with using_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.TABLES, ())
    )


@pytest.fixture(params=["tables", "awkward_tables"])
def scene(request):
    """Run each test on the service's tables, then on the edge-case tables split across many tasks."""
    if request.param == "awkward_tables":
        request.getfixturevalue("like_a_cluster")
    return Scenario(request.getfixturevalue(request.param))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
