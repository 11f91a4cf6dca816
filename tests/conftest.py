import os

import pytest

from feedlake.session import build_session
from feedlake.streaming.sinks import StreamConfig
from tests.builders import FakeTopic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to catch jobs that depend on that setting."""
    session = build_session(
        "feedlake-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the parent of the sample data folders sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def run(tmp_path):
    """Return an ``availableNow`` stream config. Restarted queries resume from its checkpoint."""
    return StreamConfig(str(tmp_path / "checkpoint"), every=None)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")
