"""Shared Spark session and dataset fixtures for the query tests."""

import os
from pathlib import Path

import pytest

from birthlake.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import DataSet


def data_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical() -> DataSet:
    """Realistic tables with a typical rate of data quality issues."""
    return DataSet(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def large() -> DataSet:
    """Tables with enough series and distinct values to evaluate models and sketches."""
    return DataSet(data_folder("sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> DataSet:
    """Small tables of edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return DataSet(data_dir)


@pytest.fixture(params=["typical", "awkward"])
def data(request) -> DataSet:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
