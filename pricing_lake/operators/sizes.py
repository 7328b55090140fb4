"""DataFrame size estimates from query plan statistics, without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricing_lake.sources.limits import get_broadcast_threshold


def is_small(df: DataFrame) -> bool:
    """Return whether the files or cache backing ``df`` fit the session's broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
