"""Ranking and running aggregates over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricing_lake.operators.sizes import is_small
from pricing_lake.sources.limits import (
    MAX_SKEW,
    repartition_for_ranking,
    get_session_shuffle_partitions,
)
from pricing_lake.sources.scratch import materialize

Order = Sequence[Column | str]

# Number of hash buckets for counting keys, which bounds the number of counts at any input size.
KEY_BUCKETS = 10_000
# A key is hot if it has more rows than this, or more than an average shuffle partition.
HOT_KEY_ROW_THRESHOLD = 20_000


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies a row number limit before the shuffle (WindowGroupLimit), so a hot group
    shuffles at most ``limit`` rows from each input partition.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= limit
    )
    return ranked.withColumn(rank_column, F.col(rank_column).cast("bigint"))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row by ``order_by`` for each non-null key, with nulls sorting lowest."""
    non_null = df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    newest_first = [F.desc_nulls_last(name) for name in order_by]
    repartitioned = repartition_for_ranking(non_null, key, order_by)
    return top_per_group(repartitioned, key, newest_first, 1, "_rank").drop("_rank")


def with_row_number(
    df: DataFrame, column: str, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Number the rows of each group from 1. ``order_by`` must not produce ties."""
    with_ones = df.withColumn(column, F.lit(1))
    return _with_running_aggregate(
        with_ones,
        column,
        F.sum,
        lambda count, offset: count + F.zeroifnull(offset),
        group_by,
        order_by,
    )


def with_running_max(
    df: DataFrame, column: str, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Replace ``column`` with its running maximum within each group.

    Splitting groups across partitions takes several shuffles, so only hot groups are split. The
    rest use a regular window with a single shuffle.
    """
    if is_small(df):
        return _with_running_aggregate(
            df, column, F.max, F.greatest, group_by, order_by
        )
    df = materialize(df, "groups")
    running_frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_max = F.max(column).over(
        running_frame.partitionBy(*group_by).orderBy(*order_by)
    )
    is_hot = hot_key_filter(df, group_by)
    if is_hot is None:
        return df.withColumn(column, running_max)
    # Salt with a row hash so that rows with equal sort keys can go to different partitions.
    salted = materialize(
        df.filter(is_hot).withColumn("_spread", F.xxhash64(*df.columns)), "hot"
    )
    hot_result = _with_running_aggregate(
        salted, column, F.max, F.greatest, group_by, [*order_by, "_spread"]
    )
    return (
        df.filter(~is_hot)
        .withColumn(column, running_max)
        .unionByName(hot_result.drop("_spread"))
    )


def hot_key_filter(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows of hot keys, including null, or None if none are hot.

    The predicate also matches the few keys that share a hash bucket with a hot key.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    base_threshold = min(
        HOT_KEY_ROW_THRESHOLD,
        total_rows / get_session_shuffle_partitions(df.sparkSession),
    )
    threshold = max(base_threshold, MAX_SKEW * total_rows / KEY_BUCKETS)
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _with_running_aggregate(
    df: DataFrame,
    column: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    group_by: Sequence[str],
    order_by: Order,
) -> DataFrame:
    """Compute a running aggregate without requiring a whole group to fit in one task.

    Range partitioning distributes the sorted rows evenly, splitting hot groups. Each partition is
    aggregated independently, then combined with the group's aggregate over preceding partitions.
    Small DataFrames use a regular window instead.
    """
    running_frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if is_small(df):
        group_window = running_frame.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumn(column, aggregate(column).over(group_window))
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    join_key = F.struct("_slice", *group_by).alias("_piece")
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    local_window = running_frame.partitionBy("_slice", *group_by).orderBy(*order_by)
    prefix_window = preceding_frame.partitionBy(*group_by).orderBy("_slice")
    # At most one row per partition, since only its first group can start in an earlier partition.
    prefix_aggregates = (
        partitioned.groupBy("_slice", *group_by)
        .agg(aggregate(column).alias(column))
        .select(join_key, aggregate(column).over(prefix_window).alias("_before"))
        .filter("_before IS NOT NULL")
    )
    return (
        partitioned.withColumns(
            {column: aggregate(column).over(local_window), "_piece": join_key}
        )
        .join(F.broadcast(prefix_aggregates), "_piece", "left")
        .withColumn(column, combine(F.col(column), F.col("_before")))
        .drop("_slice", "_piece", "_before")
    )
