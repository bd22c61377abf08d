"""Shared SparkSession and data directory fixtures."""

import os
from pathlib import Path

import pytest

from offerlens.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from offerlens.session import start_session
from tests import awkward_campaign


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            # Allow one retry per task, since a cluster also retries failed tasks.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces the large-data code paths: slicing, salting, no broadcasts."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "60")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_campaign.write(output_dir)
    return str(output_dir)
