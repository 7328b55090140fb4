"""Queries that run a streaming job over all available input and return its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.models.registry import PRODUCTION, PRODUCTION_BY_KEY, ModelCatalog
from pricing_lake.plans.features import LISTING_FEATURES, publish_listing_features
from pricing_lake.plans.silver import to_silver
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake
from pricing_lake.streaming import monitoring, requests, upserts
from pricing_lake.streaming.runner import StreamSource


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into bronze and return it with each row's source update ID."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    source = StreamSource(tables.path("listing_updates"))
    upserts.stream_into_bronze(lake, tables.listings, source).awaitTermination()
    return lake.bronze.read()


def stream_silver_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed updates and return the prices and predictions in silver."""
    silver_df = _build_streaming_lake(spark, data_dir, with_gold=False).silver.read()
    return silver_df.select(
        "id", "host_is_superhost", "price", "size_score", "predicted_price"
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold from a stream of updates and return the table."""
    return _build_streaming_lake(spark, data_dir, with_gold=True).gold.read()


def stream_feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream updates into the feature table, keeping the latest per listing by event time."""
    tables = InputTables(spark, data_dir)
    store = FeatureStore(Lake.scratch(spark))
    source = StreamSource(tables.path("listing_updates"))
    upserts.stream_into_features(store, tables.listings, source).awaitTermination()
    return store.read_table(LISTING_FEATURES).drop("update_id")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one predicted price for each streamed request."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    loaded_model = ModelCatalog.of(tables).load(PRODUCTION_BY_KEY)
    publish_listing_features(FeatureStore(lake), to_silver(tables.listings))
    requests.stream_predictions(
        lake, StreamSource(tables.path("score_requests")), loaded_model
    ).awaitTermination()
    return requests.predictions_table(lake).read()


def stream_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed listing updates and their prices by day and neighbourhood."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    monitoring.stream_activity(
        lake, StreamSource(tables.path("listing_updates"))
    ).awaitTermination()
    return monitoring.activity_table(lake).read()


def stream_model_error_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's daily error metrics on a stream of observed prices."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    source = StreamSource(tables.path("price_labels"))
    monitoring.stream_model_errors(
        lake, source, to_silver(tables.listings), model
    ).awaitTermination()
    return monitoring.daily_model_errors(lake)


def _build_streaming_lake(spark: SparkSession, data_dir: str, with_gold: bool) -> Lake:
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    source = StreamSource(tables.path("listing_updates"))
    upserts.stream_into_silver(
        lake, tables.listings, source, model, with_gold
    ).awaitTermination()
    return lake
