"""Shared fixtures: a Spark session, empty stores, and the datasets used to test queries."""

from __future__ import annotations

import pytest

from martwright.runtime import build_session
from martwright.sources.store import Store
from tests.support.datasets import (
    get_dataset_folder,
    generate_edge_case_tables,
    write_tables,
)


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.001,made-up-2",
        help="data sets to check the queries on: folders in TEST_DATA_DIR, made-up-<seed>, empty",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a source directory of synthetic edge-case data."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(1))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the source directory for each dataset listed in ``--data``."""
    name = request.param
    if name == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    if name.startswith("made-up-"):
        seed = int(name.removeprefix("made-up-"))
        return write_tables(
            tmp_path_factory.mktemp(name), **generate_edge_case_tables(seed)
        )
    return get_dataset_folder(name)
