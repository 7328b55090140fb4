"""Queries that publish feature tables and run feature lookups against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions import holdout
from pricing_lake.functions.values import is_finite
from pricing_lake.models.feature_store import FeatureStore, make_lookups
from pricing_lake.models.registry import PRODUCTION_BY_KEY, ModelCatalog, ModelRegistry
from pricing_lake.operators.keys import KeyViolationError, find_key_violations
from pricing_lake.plans import features, jobs
from pricing_lake.plans.bronze import current_listings
from pricing_lake.plans.features import AREA_FEATURES, LISTING_FEATURES
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import FEATURES, LISTING_COLUMNS
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake

_LABEL_COLUMNS = ("label_id", "listing_id", "price")


def feature_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current silver rows as a feature table and read it back by name."""
    tables = InputTables(spark, data_dir)
    store = FeatureStore(Lake.scratch(spark))
    silver = to_silver(current_listings(tables.listings, tables.listing_updates))
    return spark.table(features.publish_listing_features(store, silver))


def feature_table_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key violations that block publishing raw listings as a feature table."""
    tables = InputTables(spark, data_dir)
    store = FeatureStore(Lake.scratch(spark))
    raw_df = tables.listings.union(tables.listing_updates.selectExpr(*LISTING_COLUMNS))
    try:
        features.publish_listing_features(store, raw_df)
    except KeyViolationError as error:
        return error.violations
    return find_key_violations(raw_df.limit(0), ["id"])


def training_set_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set by looking up features for a DataFrame of only ids and prices."""
    listings = InputTables(spark, data_dir).listings
    store = _create_feature_store(listings)
    labels = listings.selectExpr("id AS listing_id", "price")
    return store.training_set(
        labels, features.build_listing_lookups(store), "price", ["listing_id"]
    )


def training_set_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price label to its listing's current features, keeping unmatched labels."""
    tables = InputTables(spark, data_dir)
    store = _create_feature_store(
        current_listings(tables.listings, tables.listing_updates)
    )
    labels = tables.price_labels.select(*_LABEL_COLUMNS).distinct()
    joined_df = store.look_up(
        labels, features.build_listing_lookups(store), found="found"
    )
    return joined_df.selectExpr(*_LABEL_COLUMNS, "found", *FEATURES)


def training_set_two_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price label to its listing features and neighbourhood features."""
    tables = InputTables(spark, data_dir)
    store = _create_feature_store(tables.listings)
    features.publish_area_features(store)
    area_key = "neighbourhood_cleansed"
    lookups = [
        *make_lookups(
            LISTING_FEATURES, [area_key, "room_type", "size_score"], "listing_id"
        ),
        *make_lookups(AREA_FEATURES, store.feature_names(AREA_FEATURES), area_key),
    ]
    labels = tables.price_labels.select(*_LABEL_COLUMNS).distinct()
    return store.training_set(labels, lookups, "price")


def training_set_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price label to its listing's features as of the observation time."""
    tables = InputTables(spark, data_dir)
    labels = tables.price_labels.select(
        "label_id", "listing_id", "observed_at", "price"
    ).distinct()
    return features.join_point_in_time_features(
        labels, tables.listings, tables.listing_updates
    )


def score_batch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up features by key for each request and return them with the prediction."""
    tables = InputTables(spark, data_dir)
    loaded_model = ModelCatalog.of(tables).load(PRODUCTION_BY_KEY)
    keys = tables.score_requests.select("request_id", "listing_id").distinct()
    return features.score_keys(
        _create_feature_store(tables.listings), loaded_model, keys
    )


def feature_store_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature store training job, then score every current listing by key."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    silver = to_silver(current_listings(tables.listings, tables.listing_updates))
    jobs.train_with_feature_store(lake, silver)
    store = FeatureStore(lake)
    split = F.when(is_finite("price"), holdout.split()).alias("split")
    keys = store.read_table(LISTING_FEATURES).select(
        F.col("id").alias("listing_id"), split
    )
    scored_df = features.score_keys(
        store, ModelRegistry(lake).load(PRODUCTION_BY_KEY), keys
    )
    return scored_df.selectExpr("listing_id", *FEATURES, "split", "prediction")


def lookup_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily feature lookup hits and misses against the feature table as of request time."""
    tables = InputTables(spark, data_dir)
    return features.compute_daily_lookup_coverage(
        tables.score_requests,
        tables.listings,
        tables.listing_updates,
        tables.update_batches,
    )


def _create_feature_store(listings: DataFrame) -> FeatureStore:
    """Create a feature store and publish the listings' silver rows as its listing features."""
    store = FeatureStore(Lake.scratch(listings.sparkSession))
    features.publish_listing_features(store, to_silver(listings))
    return store
