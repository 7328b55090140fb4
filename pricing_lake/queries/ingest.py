"""Queries that load listings, validate them, and merge updates into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricing_lake.plans import bronze, jobs, quality
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import CHANGE_ORDER, LISTING_COLUMNS
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake

PREVIEW_ROWS = 5


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after loading the export. The second load, with different rows, is a no-op."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    bronze.load_bronze(lake, tables.listings)
    table_name = bronze.load_bronze(
        lake, tables.listing_updates.selectExpr(*LISTING_COLUMNS)
    )
    return spark.table(table_name)


def bronze_counts_by_superhost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and count the listings per partition, querying the table by name in SQL."""
    lake = Lake.scratch(spark)
    InputTables(spark, data_dir).listings.createOrReplaceTempView("raw_listings")
    table_name = bronze.load_bronze(lake, spark.table("raw_listings"))
    return spark.sql(
        f"SELECT host_is_superhost, count(*) AS num_listings FROM {table_name} GROUP BY ALL"
    )


def bronze_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after merging all updates in one commit, keeping each id's last arrival."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.create_if_absent(tables.listings)
    bronze.quarantine_null_ids(lake, tables.listing_updates)
    bronze.merge_updates(lake, tables.listing_updates)
    return lake.bronze.read()


def bronze_merge_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after merging each batch as is, rejecting batches with an ambiguous match."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.create_if_absent(tables.listings)
    bronze.merge_batches_strict(lake, tables.listing_updates)
    return lake.bronze.read()


def bronze_merge_newest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after per-batch merges where late rows never overwrite newer changes."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.create_if_absent(
        bronze.with_null_order_columns(tables.listings, CHANGE_ORDER)
    )
    bronze.merge_deliveries(lake, tables.listing_updates, keep_newest=True)
    return lake.bronze.read()


def merge_price_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after updating existing listings to their latest observed price."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.bronze.create_if_absent(tables.listings)
    bronze.merge_observed_prices(lake.bronze, tables.price_labels)
    return lake.bronze.read()


def ingest_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest job and return silver."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    jobs.ingest(lake, tables.path("listings"), tables.path("listing_updates"))
    return lake.silver.read()


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first silver rows, ordered by id so that the preview is deterministic."""
    return (
        to_silver(InputTables(spark, data_dir).listings)
        .orderBy("id")
        .limit(PREVIEW_ROWS)
    )


def update_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicates, ambiguous matches and stale rows per update batch."""
    tables = InputTables(spark, data_dir)
    return quality.validate_batches(tables.listings, tables.listing_updates)


def listing_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined listing and violated data quality rule."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    _, quarantine = quality.quarantine_invalid_listings(lake, tables.listings)
    return quarantine.read().selectExpr("id", "explode(rules) AS rule")
