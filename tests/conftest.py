"""Shared Spark session and warehouse fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from logweir.operators.chunking import CHUNK_ROWS_SETTING
from logweir.session import settings
from tests.support.warehouse import generate_edge_case_rows, write_warehouse


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("logweir tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the sample warehouse: a week of logs from about 45 services."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write a warehouse of a few thousand logs with service skew, many duplicates, ties and malformed data."""
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_chunks(spark):
    """Lower the chunk size so that a few dozen rows are chunked like a large input."""
    with settings(spark, {CHUNK_ROWS_SETTING: 25}):
        yield


@pytest.fixture
def unusual_session(spark):
    """Apply settings that must not affect results: small chunks, non-UTC time zone, ANSI and auto-broadcast off."""
    overrides = {
        CHUNK_ROWS_SETTING: 600,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    """Parametrize over the sample warehouse (default settings) and the edge-case warehouse (non-default settings)."""
    if request.param == "awkward":
        request.getfixturevalue("unusual_session")
    return request.getfixturevalue(f"{request.param}_tables")
