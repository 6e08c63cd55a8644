"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tariffloom.session import build_session
from tests import odd_rows
from tests.builders import write_tables
from tests.sessions import MULTI_PARTITION_SETTINGS, changed_settings

_SPARK_SETTINGS = {
    # Use four cores and retry a failed task once.
    "spark.master": "local[4, 2]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "2",
    "spark.ui.showConsoleProgress": "false",
    # A time zone with a half-hour offset and daylight saving exposes code that assumes UTC.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Inputs are tiny, so checksum files and plan descriptions would dominate the run time.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests", _SPARK_SETTINGS | {"spark.sql.warehouse.dir": str(base_dir / "tables")}
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(base_dir))
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark):
    with changed_settings(spark, MULTI_PARTITION_SETTINGS):
        yield


@pytest.fixture
def out(tmp_path) -> str:
    """Return a per-test output directory."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write input tables that are empty except for the saved model's centroids."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"segment_centres": odd_rows.CENTROIDS}
    )
