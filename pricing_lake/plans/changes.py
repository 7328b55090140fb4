"""Reports on listing changes across table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricing_lake.functions.values import differing_columns_sql
from pricing_lake.operators.sizes import is_small
from pricing_lake.sources.commits import CHANGE
from pricing_lake.sources.limits import estimate_shuffle_partitions
from pricing_lake.sources.versioned_table import VersionedTable


def find_changed_listings(
    table: VersionedTable, old_version: int, new_version: int
) -> DataFrame:
    """Return the listings inserted or updated between two versions, with their changed columns.

    Null equals null and NaN equals NaN. Only rows written between the versions are compared.
    """
    changes = table.changes_between(old_version, new_version)
    after = (
        table.read(new_version)
        if changes is None
        else changes.filter(F.col(CHANGE) != "delete")
    )
    before = table.read(old_version)
    if is_small(after):
        before = before.join(after.select("id"), "id", "left_semi")
    else:
        # The join sorts full rows of both versions, so scale the partition count to their size.
        num_partitions = estimate_shuffle_partitions(before, after)
        before = before.repartition(num_partitions, "id")
        after = after.repartition(num_partitions, "id")
    common_columns = sorted(set(before.columns) & set(after.columns))
    changed_columns_sql = differing_columns_sql("old", "new", common_columns)
    return (
        after.alias("new")
        .join(before.alias("old"), F.expr("new.id = old.id"), "left")
        .selectExpr(
            "new.id",
            "nvl2(old.id, 'updated', 'inserted') AS change_type",
            f"nvl2(old.id, array_join({changed_columns_sql}, ','), NULL) AS changed_columns",
            "old.price AS old_price",
            "new.price AS new_price",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def count_partition_moves(table: VersionedTable, version: int) -> DataFrame:
    """Count listings by merge outcome and by their partition before and after the merge."""
    changes = table.changes_between(version - 1, version)
    if changes is None:
        raise ValueError(
            f"version {version} of {table.name} is a replacement, not a merge"
        )
    before = table.read(version - 1).selectExpr(
        "id", "host_is_superhost AS old_superhost"
    )
    after = changes.selectExpr("id", "host_is_superhost AS new_superhost", CHANGE)
    outcome = f"""
        CASE WHEN {CHANGE} IS NULL THEN 'untouched'
             WHEN {CHANGE} = 'insert' THEN 'inserted'
             WHEN {CHANGE} = 'delete' THEN 'deleted'
             WHEN old_superhost <=> new_superhost THEN 'updated'
             ELSE 'moved' END"""
    return (
        before.join(after, "id", "full")
        .groupBy(
            F.expr(f"{outcome} AS outcome"),
            "old_superhost",
            F.expr(f"nvl2({CHANGE}, new_superhost, old_superhost) AS new_superhost"),
        )
        .agg(F.count("*").alias("num_listings"))
    )


def build_price_history(
    listings: DataFrame, updates: DataFrame, batches: DataFrame
) -> DataFrame:
    """Build each listing's SCD Type 2 price history by bronze version; the current row is open-ended.

    Version 0 is the initial export, and each of ``batches`` adds a version. Updates are first
    deduplicated per listing and batch, so no window has more rows than there are versions.
    """
    version = F.row_number().over(Window.orderBy("batch_id")).cast("bigint")
    prices = (
        updates.filter("id IS NOT NULL")
        .groupBy("id", "batch_id")
        .agg(F.max_by("price", "update_id").alias("price"))
        .join(batches.select("batch_id", version.alias("version")), "batch_id")
        .select("id", "version", "price")
        .union(listings.selectExpr("id", "0L", "price"))
    )
    listing_window = Window.partitionBy("id").orderBy("version")
    is_first = F.lag("version").over(listing_window).isNull()
    is_new_price = is_first | ~F.col("price").eqNullSafe(
        F.lag("price").over(listing_window)
    )
    return (
        prices.withColumn("starts_run", is_new_price)
        .filter("starts_run")
        .select(
            "id",
            F.col("version").alias("from_version"),
            (F.lead("version").over(listing_window) - 1).alias("to_version"),
            "price",
        )
    )
