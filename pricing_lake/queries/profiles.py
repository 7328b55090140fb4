"""Data profiling queries run before training: column statistics, drift and approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions.values import is_finite
from pricing_lake.operators import profiling, sketches
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import FEATURES, LISTING_COLUMNS
from pricing_lake.sources.inputs import InputTables

# Minimum share of all lookups for a listing to count as a hot key.
HOT_KEY_MIN_SHARE = 0.0025


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing column: missing and distinct counts, range and price correlation."""
    listings_df = InputTables(spark, data_dir).listings.drop("id")
    return profiling.profile_columns(listings_df, listings_df.columns, label="price")


def feature_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each update batch and the initial listings."""
    tables = InputTables(spark, data_dir)
    updates_df = to_silver(
        tables.listing_updates.drop("changed_at", "id", "price").distinct()
    )
    drift_df = profiling.compute_drift(
        to_silver(tables.listings), updates_df, FEATURES, batch="batch_id"
    )
    return drift_df.withColumnRenamed("column_name", "feature")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the 95th percentile per neighbourhood and room type."""
    priced_df = InputTables(spark, data_dir).listings.filter(is_finite("price"))
    group_cols = ("neighbourhood_cleansed", "room_type")
    count_expr = F.count("*").alias("num_listings")
    return sketches.approx_percentiles(
        priced_df, group_cols, "price", (25, 50, 75, 95), count_expr
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidates for one-hot encoding."""
    tables = InputTables(spark, data_dir)
    combined_df = tables.listings.union(
        tables.listing_updates.selectExpr(*LISTING_COLUMNS)
    )
    return sketches.approx_cardinalities(combined_df, LISTING_COLUMNS)


def approx_hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listings that account for the largest share of feature lookups."""
    requests_df = InputTables(spark, data_dir).score_requests
    hot_keys_df = sketches.frequent_keys(requests_df, "listing_id", HOT_KEY_MIN_SHARE)
    return hot_keys_df.withColumnsRenamed(
        {"count": "approx_lookups", "total": "total_lookups"}
    )
