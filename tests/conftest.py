import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow one retry per task, so that a task can fail as it would on executor loss.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_values = []

    def set_conf(name: str, value) -> None:
        original_values.append((name, spark.conf.get(name)))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_values):
        spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to force the plans used for large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
