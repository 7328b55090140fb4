"""Queries that explore actual and predicted prices across the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricing_lake.functions.values import is_finite
from pricing_lake.models.registry import PRODUCTION, ModelCatalog
from pricing_lake.plans import market
from pricing_lake.plans.bronze import current_listings
from pricing_lake.plans.gold import to_gold
from pricing_lake.plans.silver import to_silver
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake


def gold_neighbourhood_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by the ratio of actual to predicted price, lowest first."""
    return market.rank_neighbourhoods_by_price_gap(_build_priced_gold(spark, data_dir))


def gold_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices by neighbourhood, property type and room type, including a grand total."""
    return market.build_price_rollup(_build_priced_gold(spark, data_dir))


def gold_superhost_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of superhost prices to other hosts' prices for comparable listings."""
    return market.compute_superhost_premium(_build_priced_gold(spark, data_dir))


def top_underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten current listings furthest below their predicted price per neighbourhood."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    current_df = current_listings(tables.listings, tables.listing_updates)
    return market.find_most_underpriced(to_silver(current_df, model))


def _build_priced_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    priced_df = tables.listings.filter(is_finite("price"))
    lake.gold.create_or_replace(to_gold(to_silver(priced_df, model)))
    return lake.gold.read()
