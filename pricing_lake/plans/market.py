"""Market reports comparing actual and predicted prices.

The reports over gold expect it to be built from priced listings only, so that the sums and the
count cover the same listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.values import is_finite
from pricing_lake.operators.ordering import top_per_group, with_row_number

AREA = "neighbourhood_cleansed"

_TOTALS = ("num_listings", "sum_price", "sum_predicted_price")


def rank_neighbourhoods_by_price_gap(gold: DataFrame) -> DataFrame:
    """Rank neighbourhoods by the ratio of mean price to mean predicted price, lowest first."""
    means = gold.groupBy(AREA).agg(
        F.expr("sum(num_listings) AS num_listings"),
        F.expr("sum(sum_price) / sum(num_listings) AS mean_price"),
        F.expr("sum(sum_predicted_price) / sum(num_listings) AS mean_predicted_price"),
    )
    ratios = means.withColumn(
        "price_ratio", F.try_divide("mean_price", "mean_predicted_price")
    )
    return with_row_number(
        ratios, "gap_rank", [], [F.asc_nulls_last("price_ratio"), AREA]
    )


def build_price_rollup(gold: DataFrame) -> DataFrame:
    """Roll up totals by neighbourhood, property type and room type. Depth 0 is the grand total."""
    levels = (AREA, "property_type", "room_type")
    depth = F.expr(f"bigint({len(levels)} - bit_count(grouping_id())) AS depth")
    return (
        gold.rollup(*levels)
        .agg(depth, *(F.sum(name).alias(name) for name in _TOTALS))
        .selectExpr(
            "depth", *levels, *_TOTALS, "sum_price / num_listings AS mean_price"
        )
    )


def compute_superhost_premium(gold: DataFrame) -> DataFrame:
    """Compute superhost to non-superhost mean price ratios for listing groups that have both."""
    group_columns = (AREA, "room_type", "bedrooms")
    host_filters = {"superhost": "host_is_superhost", "other": "NOT host_is_superhost"}
    sums = [
        F.expr(f"sum({name}) FILTER (WHERE {condition}) AS {host_type}_{name}")
        for host_type, condition in host_filters.items()
        for name in _TOTALS
    ]

    def mean_ratio_sql(sum_column: str) -> str:
        return f"try_divide({', '.join(f'{k}_{sum_column} / {k}_num_listings' for k in host_filters)})"

    return (
        gold.filter("host_is_superhost IS NOT NULL")
        .groupBy(*group_columns)
        .agg(*sums)
        .filter("superhost_num_listings > 0 AND other_num_listings > 0")
        .selectExpr(
            *group_columns,
            "superhost_num_listings AS num_superhost",
            "other_num_listings AS num_other",
            f"{mean_ratio_sql('sum_price')} AS price_ratio",
            f"{mean_ratio_sql('sum_predicted_price')} AS predicted_ratio",
        )
    )


def find_most_underpriced(scored_listings: DataFrame, per_area: int = 10) -> DataFrame:
    """Return each neighbourhood's listings whose positive price is furthest below prediction."""
    price_gaps = scored_listings.filter(
        is_finite("price") & (F.col("price") > 0)
    ).selectExpr(
        AREA, "id", "price", "predicted_price", "predicted_price - price AS price_gap"
    )
    # Filter on the gap after ranking to avoid evaluating a lazy prediction twice.
    top_listings = top_per_group(
        price_gaps, [AREA], [F.desc("price_gap"), "id"], per_area, "gap_rank"
    )
    return top_listings.filter("price_gap > 0").select(
        AREA, "gap_rank", *price_gaps.columns[1:]
    )
