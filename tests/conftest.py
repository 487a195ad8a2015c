"""Shared fixtures for the Spark session and input data folders."""

from __future__ import annotations

import pytest

from shelfwise.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import assert_rows_equal, data_folder, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # The data spans a DST transition in this zone, which exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
    }
    session = build_session(
        "shelfwise-tests", master="local", memory_mb=6144, settings=settings
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return data_folder(request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """A copy of the input tables with hot keys, ids wider than 32 bits, negative ids and extra nulls."""
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    return write_empty_tables(data_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on tables given as lists of records and asserts the expected rows."""
    return lambda query, expected, **tables: assert_rows_equal(
        query(spark, write_tables(tmp_path, **tables)), expected
    )


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)
