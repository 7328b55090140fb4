"""Tests that approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from pricing_lake.queries import preparation, profiles, registry
from pricing_lake.queries.shared_sql import INITIAL_SILVER, scoring_ctes, unpivot_sql
from pricing_lake.schemas import LISTING_COLUMNS
from tests.comparison import assert_same_rows, run_sql


def assert_near_rank(estimate, sorted_values, quantile, rank_error):
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    tolerance = rank_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_price_quantiles(spark, dirty_dir):
    groups = run_sql(
        dirty_dir,
        """SELECT neighbourhood_cleansed AS area, room_type, list(price ORDER BY price) AS prices
           FROM listings WHERE isfinite(price) GROUP BY ALL""",
    ).to_pylist()
    prices = {(group["area"], group["room_type"]): group["prices"] for group in groups}
    estimates = profiles.approx_price_quantiles(spark, dirty_dir).collect()
    sizes = {group: len(values) for group, values in prices.items()}
    assert {row[:2]: row.num_listings for row in estimates} == sizes
    for row in estimates:
        for percentile in (25, 50, 75, 95):
            assert_near_rank(
                row[f"p{percentile}"], prices[row[:2]], percentile / 100, 0.01
            )


def test_error_quantiles(spark, dirty_dir):
    groups = run_sql(
        dirty_dir,
        f"""WITH RECURSIVE {INITIAL_SILVER}, {scoring_ctes("scores", "initial_silver")}
            SELECT property_type, list_sort(list(abs(price - prediction))) AS errors
            FROM scores WHERE isfinite(price) GROUP BY ALL""",
    ).to_pylist()
    errors_by_type = {group["property_type"]: group["errors"] for group in groups}
    estimates = registry.approx_error_quantiles(spark, dirty_dir).collect()
    assert len(estimates) == len(errors_by_type)
    for row in estimates:
        errors = errors_by_type[row.property_type]
        assert (row.num_listings, row.mae) == (
            len(errors),
            pytest.approx(sum(errors) / len(errors)),
        )
        for percentile in (50, 90, 99):
            assert_near_rank(row[f"p{percentile}"], errors, percentile / 100, 0.005)


def test_column_cardinalities(spark, dirty_dir):
    exact = run_sql(
        dirty_dir,
        f"""WITH raw AS (FROM listings UNION ALL BY NAME FROM listing_updates)
            SELECT feature, count(number) + count(text) AS present,
                   count(DISTINCT number) + count(DISTINCT text) AS different
            FROM ({unpivot_sql("raw", LISTING_COLUMNS, "id")}) GROUP BY ALL""",
    ).to_pylist()
    estimates = profiles.approx_column_cardinality(spark, dirty_dir).collect()
    assert {row.column_name: row[1:] for row in estimates} == {
        row["feature"]: (
            row["present"],
            pytest.approx(row["different"], rel=0.05, abs=2),
        )
        for row in exact
    }


def test_hot_lookup_keys(spark, dirty_dir):
    exact = run_sql(
        dirty_dir,
        """SELECT listing_id, count(*) AS lookups, (sum(count(*)) OVER ())::BIGINT AS total
           FROM score_requests WHERE listing_id IS NOT NULL
           GROUP BY listing_id QUALIFY 400 * lookups >= total""",
    ).to_pylist()
    assert_same_rows(
        profiles.approx_hot_lookup_keys(spark, dirty_dir), map(dict.values, exact)
    )


def test_exact_train_validation_split_covers_every_listing(spark, dirty_dir):
    split = preparation.train_validation_split(spark, dirty_dir)
    listings = run_sql(dirty_dir, "SELECT id, price FROM listings").to_pylist()
    assert_same_rows(split.drop("split"), map(dict.values, listings))
    assert split.filter("split = 'validation'").count() == -(-len(listings) // 4)
