"""Shared test fixtures."""

import os

import pytest

from linework.session import build_session, session_settings
from linework.storage.scratch import cleanup_scratch_dirs
from tests import odd_tables
from tests.support import LARGE_DATA_SETTINGS


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession with a time zone far from UTC to expose time zone bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.buffer.pageSize": "1m",
    }
    # maxFailures=2 in the master URL retries a failed task once, mimicking a cluster.
    session = build_session("linework-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch_dirs(session)


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths used for large datasets."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Create a data directory of small tables containing edge-case rows."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Create a data directory of empty tables."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), empty=True)
