"""Tests that a large, unsplittable input file is not sorted in its scan stage."""

import re

import pytest

from pricing_lake.plans import bronze, gold, silver
from pricing_lake.schemas import CHANGE_ORDER, LISTING_UPDATES
from pricing_lake.sources import limits
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable
from tests.builders import (
    day,
    append_parquet_file,
    make_guest_count_model,
    listing,
    listings,
    physical_plan,
    update,
)


@pytest.fixture
def lake(shuffling, monkeypatch):
    """Create a lake with the per-task input limit lowered to 32 KiB."""
    monkeypatch.setattr(limits, "MAX_TASK_INPUT_BYTES", 32 << 10)
    return Lake.scratch(shuffling)


@pytest.fixture
def one_file(lake, tmp_path):
    """Return a function that writes updates as a single Parquet row group and reads them back."""
    return lambda rows: lake.spark.read.parquet(
        append_parquet_file(tmp_path / "new", LISTING_UPDATES, *rows)
    )


@pytest.fixture
def sorting_scans(monkeypatch, capsys):
    """Record the stages, across all commits, that sort a file scan without shuffling first."""
    scan_sort_stages = []
    commit_series = VersionedTable.commit_series

    def commit_series_spy(table, base, changes, *args):
        stages = physical_plan(changes, capsys).split("Exchange")
        scan_sort_stages.extend(
            stage for stage in stages if re.search(r"(?s)Sort \[.*FileScan", stage)
        )
        return commit_series(table, base, changes, *args)

    monkeypatch.setattr(VersionedTable, "commit_series", commit_series_spy)
    return scan_sort_stages


def test_dedup_by_arrival_order_runs_after_shuffle(lake, one_file, sorting_scans):
    lake.bronze.create_if_absent(listings(lake.spark, listing(-1), listing(0)))
    updates_df = one_file(update(n, 1, n % 3000, price=float(n)) for n in range(6000))
    bronze.merge_updates(lake, updates_df)
    prices = dict(lake.bronze.read().select("id", "price").collect())
    assert prices == {-1: 100} | {key: 3000 + key for key in range(3000)}
    assert not sorting_scans


def test_skips_repartition_when_duplicates_would_cause_skew(one_file):
    updates_df = one_file(update(max(n, 6000), 1, max(n, 6000)) for n in range(12_000))
    assert (
        limits.repartition_for_ranking(updates_df, ["id"], ["update_id"]) is updates_df
    )


def test_hot_key_merge_gives_correct_row_counts_without_skew(
    lake, one_file, sorting_scans
):
    lake.bronze.create_if_absent(listings(lake.spark, listing(-1), listing(3000)))
    updates_df = one_file(
        update(n, 1, max(n, 3000), price=float(n)) for n in range(6000)
    )
    bronze.merge_updates(lake, updates_df)
    assert [lake.bronze.read(version).count() for version in (0, 1)] == [2, 3001]
    assert lake.bronze.read().filter("id = 3000").first().price == 3000
    assert not sorting_scans
    repartitioned_df = limits.repartition_for_ranking(updates_df, ["id"], ["update_id"])
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1500


def test_dedup_by_event_time_runs_after_shuffle(lake, one_file, sorting_scans):
    initial_df = listings(lake.spark, listing(-1), listing(0))
    lake.bronze.create_if_absent(
        bronze.with_null_order_columns(initial_df, CHANGE_ORDER)
    )
    batch_1 = (update(n, 1, n % 2000, changed_at=day(2)) for n in range(4000))
    batch_2 = (
        update(4000 + n, 2, n, changed_at=day(1 + n % 2 * 2)) for n in range(2000)
    )
    bronze.merge_deliveries(lake, one_file([*batch_1, *batch_2]), keep_newest=True)
    latest_update_ids = dict(lake.bronze.read().select("id", "update_id").collect())
    assert latest_update_ids == {-1: None} | {
        key: key + (4000 if key % 2 else 2000) for key in range(2000)
    }
    assert lake.bronze.versions() == [0, 1, 2] and not sorting_scans


def test_gold_is_rebuilt_after_large_unscored_merge(lake, one_file, sorting_scans):
    initial_df = listings(lake.spark, listing(-1), listing(0))
    lake.silver.create_if_absent(silver.to_silver(initial_df, make_guest_count_model()))
    gold.rebuild_gold(lake)
    updates_df = one_file(
        update(n, 1, n % 3000, price=float(n // 3000)) for n in range(6000)
    )
    silver.merge_into_silver(lake, silver.to_silver(bronze.last_arrivals(updates_df)))
    gold.rebuild_gold(lake)
    totals = lake.gold.read().select("sum_price", "sum_predicted_price", "num_listings")
    assert totals.collect() == [(3100, 50, 3001)]
    assert not sorting_scans
