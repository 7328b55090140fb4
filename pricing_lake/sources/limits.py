"""Session settings that limit driver and per-task memory use when merging large tables."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark estimates a key column's size from its share of the compressed files, which can be under
# one byte per row. When broadcast, each key takes about 100 bytes.
MAX_ESTIMATED_BROADCAST_BYTES = 256 << 10

# Input splits are sized by compressed bytes, and listing rows expand up to 20x in a sort.
MAX_TASK_INPUT_BYTES = 16 << 20
# Approximate ratio of shuffle size to Parquet size.
SHUFFLE_EXPANSION_FACTOR = 3
MAX_SHUFFLE_PARTITIONS = 20_000
# Data counts as skewed if any partition exceeds this multiple of the mean row count.
MAX_SKEW = 2
# Enough concurrent writers for a task to write a table's partitions without sorting first.
MAX_CONCURRENT_WRITERS = 8
# Spark generates larger methods for full listing rows, and the JVM runs those several times slower.
MAX_METHOD_BYTES = 2000

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def prefer_adaptive_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily broadcast only join inputs estimated as tiny or measured as small by AQE."""
    threshold = get_broadcast_threshold(spark)
    overrides = {}
    if threshold > MAX_ESTIMATED_BROADCAST_BYTES:
        overrides[_BROADCAST_THRESHOLD_SETTING] = MAX_ESTIMATED_BROADCAST_BYTES
        if spark.conf.get(_ADAPTIVE_BROADCAST_THRESHOLD_SETTING, None) is None:
            overrides[_ADAPTIVE_BROADCAST_THRESHOLD_SETTING] = threshold
    return _override_settings(spark, overrides)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap generated method size for wide rows, unless a limit is already set."""
    is_set = spark.conf.get(_METHOD_LIMIT_SETTING, None) is not None
    return _override_settings(
        spark, {} if is_set else {_METHOD_LIMIT_SETTING: MAX_METHOD_BYTES}
    )


def get_session_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured shuffle partition count, regardless of data size."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Estimate a shuffle partition count that keeps tasks small, never below the session setting.

    Sizes come from the underlying files and caches, so no Spark job is triggered.
    """
    num_tasks = _estimate_num_tasks(
        SHUFFLE_EXPANSION_FACTOR * sum(map(_estimate_input_bytes, dfs))
    )
    return max(num_tasks, get_session_shuffle_partitions(dfs[0].sparkSession))


def repartition_micro_batch(batch_df: DataFrame, key: str) -> DataFrame:
    """Repartition a micro-batch by a low-skew ``key`` if its partitions are too large to sort.

    Spark partitions a micro-batch before passing it on, so changing settings has no effect on it.
    """
    num_tasks = _estimate_num_tasks(_estimate_input_bytes(batch_df))
    if num_tasks <= 1 or num_tasks <= batch_df.rdd.getNumPartitions():
        return batch_df
    return batch_df.repartition(num_tasks, key)


def repartition_for_ranking(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Repartition a large input before ranking by ``key`` to avoid sorting in the scan tasks.

    No setting splits a Parquet row group, and one in an input file may hold millions of rows.
    Without key skew, the ranking reuses this shuffle. Hot keys are spread by adding ``order_by``.
    Heavily duplicated rows, which no column can spread, are left to be reduced map-side.
    """
    input_bytes = _estimate_input_bytes(rows)
    if input_bytes <= MAX_TASK_INPUT_BYTES:
        return rows
    num_tasks = _estimate_num_tasks(SHUFFLE_EXPANSION_FACTOR * input_bytes)
    if _is_evenly_distributed(rows, key, num_tasks):
        return rows.repartition(*key)
    if _is_evenly_distributed(rows, [*key, *order_by], num_tasks):
        return rows.repartition(estimate_shuffle_partitions(rows), *key, *order_by)
    return rows


def limit_task_size(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes so larger inputs produce more tasks, not larger ones."""
    spark = dfs[0].sparkSession
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        name: MAX_TASK_INPUT_BYTES
        for name in _PARTITION_SIZE_SETTINGS
        if (size := spark.conf.get(name, None)) is None
        or as_bytes(size) > MAX_TASK_INPUT_BYTES
    }
    if spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is None:
        overrides[_CONCURRENT_WRITERS_SETTING] = MAX_CONCURRENT_WRITERS
    # AQE coalesces small shuffle partitions but does not split large ones.
    if spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) is None:
        num_partitions = estimate_shuffle_partitions(*dfs)
        if num_partitions > get_session_shuffle_partitions(spark):
            overrides[_INITIAL_PARTITIONS_SETTING] = num_partitions
    return _override_settings(spark, overrides)


def _estimate_input_bytes(rows: DataFrame) -> int:
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < unknown_size)


def _is_evenly_distributed(
    rows: DataFrame, columns: Sequence[str], num_tasks: int
) -> bool:
    partition_counts_df = rows.groupBy(
        F.pmod(F.hash(*columns), F.lit(num_tasks))
    ).count()
    max_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return not total_rows or max_rows * num_tasks <= MAX_SKEW * total_rows


def _estimate_num_tasks(num_bytes: int) -> int:
    return min(math.ceil(num_bytes / MAX_TASK_INPUT_BYTES), MAX_SHUFFLE_PARTITIONS)


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override session settings.

    Callers pass only the settings that must change, so overlapping contexts restore the session.
    """
    previous = {name: spark.conf.get(name, None) for name in values}
    changed = [name for name, value in values.items() if previous[name] != str(value)]
    for name in changed:
        spark.conf.set(name, str(values[name]))
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])
