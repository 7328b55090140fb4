"""Split pairwise comparisons within arbitrarily large buckets into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.documents import join_group_aggregates
from pricing_lake.sources.scratch import TempWorkspace


def slice_buckets(
    members: DataFrame,
    size: int,
    workspace: TempWorkspace,
    details: DataFrame | None = None,
) -> DataFrame:
    """Group distinct ``(bucket, item)`` rows into slices of about ``size`` items or fewer.

    If ``details`` provides ``(item, detail)`` rows, slices contain details instead of items.
    """
    oversized_buckets = (
        members.groupBy("bucket")
        .agg(F.ceil(F.count("*") / size).alias("n_slices"))
        .filter("n_slices > 1")
    )
    sliced = join_group_aggregates(
        members, oversized_buckets, "bucket", workspace, "left"
    ).withColumn("slice", F.pmod(F.xxhash64("item"), F.coalesce("n_slices", F.lit(1))))
    if details is None:
        # Repartition, or all slices of a bucket would be aggregated in the same join partition.
        sliced = sliced.repartition("bucket", "slice")
    else:
        sliced = sliced.join(details, "item").withColumn("item", F.col("detail"))
    return sliced.groupBy("bucket", "slice").agg(F.collect_list("item").alias("items"))


def build_tiles(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Join slices on bucket into ``left`` and ``right`` lists, distributed evenly across tasks.

    If ``right`` is omitted, self-join ``left`` and emit each unordered pair of slices once,
    including each slice paired with itself.
    """
    right_renames = {"slice": "right_slice", "items": "right"}
    joined = left.withColumnsRenamed({"slice": "left_slice", "items": "left"}).join(
        (left if right is None else right).withColumnsRenamed(right_renames), "bucket"
    )
    if right is None:
        joined = joined.filter("left_slice <= right_slice")
    return joined.repartition("bucket", "left_slice", "right_slice").select(
        "left", "right"
    )
