"""Shared pytest fixtures."""

import os

import pytest

from feedloom.session import build_session
from feedloom.sources.scratch import scratch_scope
from feedloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("feedloom-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
