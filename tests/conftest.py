"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from railclock.plans.warehouse import Warehouse
from railclock.session import build_session
from railclock.sources.lake import Lake
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # One test runs a 135 MB document through the collector.
        "spark.driver.memory": "8g",
        # The tests run thousands of tiny jobs, so plan compilation dominates the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    with build_session("local[*]", settings) as session:
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the datasets at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory with a small version of every dataset, full of edge cases and invalid values."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write_datasets(folder, seed=7)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory with an empty table for every dataset."""
    folder = tmp_path_factory.mktemp("empty")
    awkward_data.write_tables(folder, {})
    return str(folder)


@pytest.fixture
def data_folder(tmp_path_factory):
    """Return a factory that creates a data directory from rows passed by dataset name."""

    def make_data_folder(**datasets: list[dict]) -> str:
        folder = tmp_path_factory.mktemp("data")
        awkward_data.write_tables(folder, datasets)
        return str(folder)

    return make_data_folder


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.under(spark, str(tmp_path / "warehouse"))
