"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from tallywick.session import build_session
from tests import ahead, builders


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run a module's tests concurrently up front; each test then only reports its outcome."""
    ahead.run_module(request, tmp_path_factory)


def pytest_pyfunc_call(pyfuncitem):
    if ahead.OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[ahead.OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Fail on implicit Cartesian products.
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tallywick tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=2
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return builders.write_data_dir(
        tmp_path_factory.mktemp("odd"), builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")
