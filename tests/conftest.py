from __future__ import annotations

import os

import pytest

from tests import hostile_bank
from tests.helpers import SKEW_HANDLING_CONF, settings
from tillwatch.session import build_session
from tillwatch.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A small local SparkSession. Its time zone has a DST transition on 2024-03-10, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hostile")
    hostile_bank.write(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse")).create()


@pytest.fixture
def split_busy_keys(spark):
    with settings(spark, SKEW_HANDLING_CONF):
        yield
