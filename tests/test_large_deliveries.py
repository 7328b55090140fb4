"""Tests that large batches produce the same tables as small ones, in fewer passes over the data."""

from pyspark.sql import functions as F

from pricing_lake.operators.merge import upsert_unique
from pricing_lake.plans import gold
from pricing_lake.plans.journal import Delivery
from pricing_lake.plans.medallion import run_medallion, compute_step_totals
from pricing_lake.sources import snapshots
from pricing_lake.sources.commits import CHANGE
from tests.builders import (
    NAN,
    make_guest_count_model,
    listing,
    listings,
    update,
    updates,
)
from tests.comparison import assert_same_rows


def test_large_batches_do_not_trigger_table_rewrites(spark, lake, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_LATER_KEY_BYTES", 1)
    export_df = listings(
        spark, *(listing(n, accommodates=float(n)) for n in range(1, 6))
    )
    updates_df = updates(
        spark, update(1, 1, 1, price=5.0), update(2, 2, 1), update(3, 2, 6)
    )
    run_medallion(
        lake,
        export_df,
        updates_df,
        [Delivery(1), Delivery(2)],
        make_guest_count_model(),
    )
    for table in (lake.bronze, lake.silver, lake.gold):
        assert table.commit_of().segments[0].version == 0
    totals = {0: (5, 500.0, 550.0), 1: (5, 405.0, 550.0), 2: (6, 600.0, 600.0)}
    expected = [
        row
        for step, (count, price, predicted) in totals.items()
        for row in (
            ("bronze", step, count, price, None),
            ("silver", step, count, price, predicted),
            ("gold", step, 4 if step else 5, price, predicted),
        )
    ]
    assert_same_rows(compute_step_totals(lake), expected)


def test_large_refresh_finds_affected_groups_in_single_aggregation(
    spark, lake, monkeypatch
):
    def make_scored_df(*records):
        rows = (
            listing(key, accommodates=guests, price=price)
            for key, guests, price in records
        )
        return listings(spark, *rows).withColumn("predicted_price", F.lit(1.0))

    monkeypatch.setattr(gold, "MAX_FILTERING_CHANGES", 0)
    monkeypatch.delattr(gold, "_group_changes")
    unchanged_rows = [(key, 9.0, 1.0) for key in range(10, 20)]
    initial_df = make_scored_df(
        (1, 1.0, NAN), (2, 1.0, 20.0), (3, 3.0, 30.0), *unchanged_rows
    )
    lake.silver.create_if_absent(initial_df)
    gold.refresh_gold(lake)
    upsert_unique(lake.silver, make_scored_df((1, 9.0, 10.0)))
    upsert_unique(
        lake.silver,
        make_scored_df((1, None, 15.0), (3, 3.0, 0.0)),
        delete_when=F.col("id") == 3,
    )
    gold.refresh_gold(lake)
    changes_df = lake.gold.changes_between(0, 1).select(
        "accommodates", "sum_price", CHANGE
    )
    expected = [(1.0, 20.0, "update"), (None, 15.0, "insert"), (3.0, None, "delete")]
    assert_same_rows(changes_df, expected)
    assert_same_rows(lake.gold.read(), gold.to_gold(lake.silver.read()))
