"""Test reports on small inputs against hand-calculated results."""

import pytest

from pricing_lake.operators.profiling import compute_drift
from pricing_lake.plans import market
from pricing_lake.plans.changes import build_price_history
from pricing_lake.plans.features import compute_daily_lookup_coverage
from tests.builders import NAN, day, make_df, listing, listings, update, updates
from tests.comparison import assert_same_rows


@pytest.fixture
def gold(spark):
    schema = """
        neighbourhood_cleansed string, property_type string, room_type string, bedrooms double,
        host_is_superhost boolean, num_listings bigint, sum_price double, sum_predicted_price double
    """
    return make_df(
        spark,
        schema,
        ("port", "flat", "room", 1.0, True, 1, 150.0, 100.0),
        ("port", "flat", "room", 1.0, False, 2, 200.0, 250.0),
        ("port", "boat", "room", 1.0, None, 1, 50.0, 150.0),
        (None, "flat", "room", 1.0, True, 2, 200.0, 100.0),
    )


@pytest.fixture
def batches(spark):
    rows = [(batch_id, day(batch_id)) for batch_id in (2, 4, 6)]
    return make_df(spark, "batch_id bigint, landed_at timestamp_ntz", *rows)


def test_price_gaps_weight_groups_by_listing_count(gold):
    expected = [("port", 4, 100.0, 125.0, 0.8, 1), (None, 2, 100.0, 50.0, 2.0, 2)]
    assert_same_rows(market.rank_neighbourhoods_by_price_gap(gold), expected)


def test_rollup_distinguishes_null_neighbourhood_from_grand_total(gold):
    assert_same_rows(
        market.build_price_rollup(gold)
        .filter("depth < 3")
        .drop("room_type", "sum_predicted_price"),
        [
            (0, None, None, 6, 600.0, 100.0),
            (1, None, None, 2, 200.0, 100.0),
            (1, "port", None, 4, 400.0, 100.0),
            (2, None, "flat", 2, 200.0, 100.0),
            (2, "port", "flat", 3, 350.0, 350 / 3),
            (2, "port", "boat", 1, 50.0, 50.0),
        ],
    )


def test_superhost_premium_requires_both_host_types(gold):
    assert_same_rows(
        market.compute_superhost_premium(gold), [("port", "room", 1.0, 1, 2, 1.5, 0.8)]
    )


def test_underpriced_listings_have_valid_price_below_prediction(spark):
    prices = [60.0, 40.0, 60.0, 0.0, NAN, None]
    rows = [("port", key, price, 100.0) for key, price in enumerate(prices)]
    rows.append(("hill", 9, 5.0, 5.0))
    schema = (
        "neighbourhood_cleansed string, id bigint, price double, predicted_price double"
    )
    expected = [("port", 1, 1, 40.0, 100.0, 60.0), ("port", 2, 0, 60.0, 100.0, 40.0)]
    assert_same_rows(
        market.find_most_underpriced(make_df(spark, schema, *rows), per_area=2),
        expected,
    )


def test_price_period_ends_only_when_price_changes(spark, batches):
    updates_df = updates(
        spark,
        update(1, 2, 1, price=7.0),
        update(2, 2, 1, price=100.0),
        update(3, 4, 1, price=None),
        update(4, 4, 2, price=NAN),
        update(5, 6, 2, price=NAN),
        update(6, 6, 1, price=100.0),
    )
    assert_same_rows(
        build_price_history(listings(spark, listing(1)), updates_df, batches),
        [(1, 0, 1, 100.0), (1, 2, 2, None), (1, 3, None, 100.0), (2, 2, None, NAN)],
    )


def test_lookup_coverage_counts_each_request_once(spark, batches):
    request_rows = [
        (1, 1, day(3)),
        (1, 1, day(3)),
        (2, 2, day(3)),
        (3, 9, day(3)),
        (4, None, day(3)),
    ]
    schema = "request_id bigint, listing_id bigint, requested_at timestamp_ntz"
    requests_df = make_df(spark, schema, *request_rows, (5, 2, day(4)))
    updates_df = updates(spark, update(1, 4, 2), update(2, 6, 2), update(3, 6, 1))
    assert_same_rows(
        compute_daily_lookup_coverage(
            requests_df, listings(spark, listing(1)), updates_df, batches
        ),
        [(day(3).date(), 4, 1, 1, 1, 1, 3), (day(4).date(), 1, 1, 0, 0, 0, 1)],
    )


def test_drift_uses_stddevs_for_numerics_and_unseen_row_counts_for_strings(spark):
    baseline_df = make_df(
        spark, "beds double, kind string", (1.0, "flat"), (5.0, ""), (NAN, "flat")
    )
    incoming_rows = [(7, 4.0, "boat"), (7, 8.0, None), (7, None, "flat")]
    incoming_df = make_df(
        spark, "batch bigint, beds double, kind string", *incoming_rows
    )
    expected = [(7, "beds", 3, 1, None, 6.0, 1.5), (7, "kind", 3, 1, 1, None, None)]
    assert_same_rows(
        compute_drift(baseline_df, incoming_df, ["beds", "kind"], "batch"), expected
    )
