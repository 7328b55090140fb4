"""Shared fixtures: a session-scoped local SparkSession and a fresh lake for each test."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricing_lake.sources.lake import Lake
from tests.dirty_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # Reduce the overhead of many small jobs without affecting plans or results.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def shuffling(spark):
    """A session without auto-broadcast or AQE coalescing, so small data shuffles as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def data_dir():
    """Path to the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(data_dir, tmp_path_factory):
    """Path to a copy of the sample tables with extra edge-case rows and skewed keys."""
    output_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(Path(data_dir), output_dir)
    return str(output_dir)
