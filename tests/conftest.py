"""Shared fixtures: the Spark session and the library test datasets."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest

from lendlake import build_session, defaults
from tests.support.branch import build_branch_tables
from tests.support.odd import generate_edge_case_tables
from tests.support.spark import CLUSTER_LIKE_CONFIG, settings
from tests.support.tables import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose unintended session time zone conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stopped_clock():
    """Freeze the current time at the as-of timestamp of the test data."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(defaults, "present", lambda: defaults.AS_OF)
        yield


@pytest.fixture
def cluster(spark):
    """Yield the session configured to process small inputs as it would cluster-scale data."""
    with settings(spark, CLUSTER_LIKE_CONFIG):
        yield spark


@pytest.fixture(scope="session")
def export(branch, odd, empty) -> Callable[[str], Path]:
    """Return a function that resolves an export path by name: a fixture export, or sample sf0.001, sf0.01 or sf0.1."""
    fixture_exports = {"branch": branch, "odd": odd, "empty": empty}
    return (
        lambda name: fixture_exports.get(name)
        or Path(os.environ["TEST_DATA_DIR"]) / name
    )


@pytest.fixture(scope="session")
def branch(tmp_path_factory) -> Path:
    """Write a library export small enough to compute expected results by hand."""
    return write_export(tmp_path_factory.mktemp("branch"), build_branch_tables())


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Path:
    """Write an edge-case export with nulls, ties, unknown IDs, duplicate messages and hot keys."""
    return write_export(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Write an export with no rows."""
    return write_export(tmp_path_factory.mktemp("empty"), {})
