"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lagwright.session import BLOCK_ROWS_SETTING, build_session
from lagwright.sources.scratch import CHECKPOINT_SETTING
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import settings

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, with about 15,000 training rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables covering the edge cases that the jobs must handle."""
    return write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by lowering the block size and disabling auto broadcast joins."""
    conf_overrides = {
        BLOCK_ROWS_SETTING: "250",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["sample", "odd_strained"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with default settings, then the edge-case tables with low limits."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("strained")
    return request.getfixturevalue("odd_dir")
