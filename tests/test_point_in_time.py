"""Tests that point-in-time joins minimize shuffles and are correct with or without hot keys."""

import pytest

from pricing_lake.operators.lookup import as_of_lookup
from pricing_lake.plans.features import join_point_in_time_features
from tests.builders import (
    day,
    make_df,
    listing,
    listings,
    physical_plan,
    update,
    updates,
)
from tests.comparison import assert_same_rows

LABELS_SCHEMA = "label_id bigint, listing_id bigint, observed_at timestamp_ntz"


def lookup_latest_events(spark, requests, events):
    requests_df = make_df(spark, "n int, key int, at int", *requests)
    events_df = make_df(spark, "id int, time int", *events)
    return as_of_lookup(requests_df, events_df, {"key": "id"}, "at", ["time"], "event")


def test_as_of_lookup_shuffles_once_without_hot_keys(shuffling, capsys):
    result_df = lookup_latest_events(
        shuffling, [(n, n, 5) for n in range(100)], [(1, 4), (1, 6)]
    )
    assert physical_plan(result_df, capsys).count("Exchange") == 1
    assert_same_rows(
        result_df.filter("event IS NOT NULL").select("n", "event.time"), [(1, 4)]
    )


def test_as_of_lookup_spreads_hot_key_across_partitions(shuffling):
    requests = [*((n, 1, n) for n in range(200)), (200, 2, 9), (201, None, 9)]
    result_df = lookup_latest_events(
        shuffling, requests, [(1, 10), (1, 150), (2, 3), (None, 3)]
    )
    rows = result_df.selectExpr(
        "n", "event.time", "spark_partition_id() AS task"
    ).collect()
    expected_hot_key_rows = [
        (n, None if n < 10 else 10 if n < 150 else 150) for n in range(200)
    ]
    assert_same_rows(
        [row[:2] for row in rows], [*expected_hot_key_rows, (200, 3), (201, None)]
    )
    assert len({row.task for row in rows if row.n < 200}) > 2


@pytest.mark.parametrize("partitions", [1, 8])
def test_point_in_time_join_handles_edge_cases_without_window(
    shuffling, capsys, partitions
):
    # With a single partition, no key exceeds the average partition size, so none is hot.
    shuffling.conf.set("spark.sql.shuffle.partitions", partitions)
    listings_df = listings(shuffling, listing(1, room_type="first"), *[listing(2)] * 2)
    updates_df = updates(
        shuffling,
        update(1, 2, 1, room_type="tied"),
        *[update(2, 2, 1, room_type="copied")] * 3,
        update(3, 4, 1),
        update(4, 2, None, room_type="nameless"),
        update(5, 3, 7, room_type="new"),
    )
    observations = [
        (1, 1),
        (1, 2),
        (1, 5),
        (1, None),
        (2, 5),
        (None, 5),
        (7, 2),
        (7, 3),
    ]
    labels = [
        (n, key, day_num and day(day_num))
        for n, (key, day_num) in enumerate(observations)
    ]
    df = join_point_in_time_features(
        make_df(shuffling, LABELS_SCHEMA, *labels), listings_df, updates_df
    )
    assert_same_rows(
        df.select("label_id", "update_id", "found", "room_type"),
        [
            (0, None, True, "first"),
            (1, 2, True, "copied"),
            (2, 3, True, None),
            (3, None, True, "first"),
            *[(4, None, True, None)] * 2,
            (5, None, False, None),
            (6, None, False, None),
            (7, 5, True, "new"),
        ],
    )
    assert "Window" not in physical_plan(df, capsys)


def test_point_in_time_join_handles_empty_inputs(shuffling):
    empty_dfs = (
        make_df(shuffling, LABELS_SCHEMA),
        listings(shuffling),
        updates(shuffling),
    )
    assert join_point_in_time_features(*empty_dfs).isEmpty()
