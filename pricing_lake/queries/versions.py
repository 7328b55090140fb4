"""Queries for table history, time travel, schemas and file metadata."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions.values import finite
from pricing_lake.plans import bronze, changes
from pricing_lake.plans.journal import parse_delivery_log
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import DOUBLE
from pricing_lake.sources import inspection
from pricing_lake.sources.commits import CommitMetadata
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable

# UTC timestamp of the initial export.
EXPORTED_AT = datetime(2021, 6, 7)


def bronze_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze commit history, newest first, with inserted and updated row counts."""
    return inspection.history(_build_bronze_per_delivery(spark, data_dir)).drop(
        "num_deleted", "progress"
    )


def bronze_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table as of the version before its latest commit."""
    table = _build_bronze_per_delivery(spark, data_dir)
    return table.read(table.commit_of().version - 1)


def bronze_as_of_timestamp(
    spark: SparkSession, data_dir: str, instant: str = "2021-07-05 15:10"
) -> DataFrame:
    """Return the bronze version, row count and sum of finite prices as of a UTC timestamp."""
    table = _build_bronze_per_delivery(spark, data_dir)
    version = table.version_at(instant)
    return table.read(version).agg(
        F.lit(instant).alias("as_of"),
        F.lit(version).cast("bigint").alias("version"),
        F.count("*").alias("num_records"),
        F.sum(finite("price")).alias("sum_price"),
    )


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, data file and byte counts for each bronze version and partition."""
    return inspection.file_inventory(_build_bronze_per_delivery(spark, data_dir))


def bronze_storage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all bronze data files and commit records with their sizes."""
    return inspection.list_files(_build_bronze_per_delivery(spark, data_dir))


def bronze_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the latest bronze version and for version 0."""
    table = _build_bronze_single_merge(spark, data_dir)
    latest_df = table.read().selectExpr(
        "'last_version' AS version", "count(*) AS num_records"
    )
    return latest_df.union(table.read(0).selectExpr("'0'", "count(*)"))


def bronze_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings and columns that changed between the first and latest bronze versions."""
    return changes.find_changed_listings(
        _build_bronze_single_merge(spark, data_dir), 0, 1
    )


def merge_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings a merge left untouched, updated, inserted or moved between partitions."""
    return changes.count_partition_moves(_build_bronze_single_merge(spark, data_dir), 1)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history as bronze version ranges with a constant price."""
    tables = InputTables(spark, data_dir)
    return changes.build_price_history(
        tables.listings, tables.listing_updates, tables.update_batches
    )


def silver_describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the silver schema, partitioning and location after adding the prediction column."""
    silver = Lake.scratch(spark).silver
    silver.create_if_absent(to_silver(InputTables(spark, data_dir).listings))
    silver.add_column("predicted_price", DOUBLE)
    return inspection.describe(silver)


def _build_bronze_per_delivery(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Build bronze from the export (version 0), then commit each delivery with its landing time."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.create_if_absent(tables.listings, CommitMetadata(EXPORTED_AT))
    bronze.merge_deliveries(
        lake, tables.listing_updates, parse_delivery_log(tables.update_batches)
    )
    return lake.bronze


def _build_bronze_single_merge(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Build bronze from the export (version 0), then merge all updates as version 1."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.create_if_absent(tables.listings)
    bronze.merge_updates(lake, tables.listing_updates)
    return lake.bronze
