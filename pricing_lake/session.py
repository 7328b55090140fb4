"""Spark session setup tuned for wide listing rows. These settings do not affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Each default applies only if the cluster configuration does not already set it.
SQL_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, so Spark should split such generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Concurrent writers let a task write all partitions of a listing table without sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # When one side's partitions are this small, a shuffled hash join avoids sorting the other side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # AQE rebuilds the plan description on every replan, and the default mode lists every column.
    "spark.sql.ui.explainMode": "simple",
}


def create_spark_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Create a session from ``builder``, falling back to the ``spark-submit`` configuration."""
    spark = (
        (builder or SparkSession.builder)
        .appName("pricing-lake")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every column operation slows down building wide plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs run the same plans for every batch, so keep their compiled code cached.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .getOrCreate()
    )
    for setting, value in SQL_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark
