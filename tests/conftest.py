from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelmill.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import sample_dir, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[4]", settings)


@pytest.fixture
def cluster_plans(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic large-scale query plans.

    Also sets a session time zone with daylight saving time, which must not affect any result.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
