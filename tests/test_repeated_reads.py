"""Jobs avoid redundant reads without changing the rows they write."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricing_lake.operators.merge import KnownMatches, upsert_unique
from pricing_lake.plans import bronze, gold, silver
from pricing_lake.plans.journal import Delivery
from pricing_lake.plans.medallion import run_medallion
from pricing_lake.plans.withdrawal import roll_back_batch
from pricing_lake.sources.scratch import get_checkpoint_dir
from pricing_lake.sources.versioned_table import VersionedTable
from tests.builders import make_guest_count_model, listing, listings, update, updates
from tests.comparison import assert_same_rows


@pytest.fixture
def key_reads(monkeypatch):
    """Count calls to ``keys_of`` per table."""
    reads = Counter()
    original_keys_of = VersionedTable.keys_of

    def spy_keys_of(table, commit):
        reads[table.name] += 1
        return original_keys_of(table, commit)

    monkeypatch.setattr(VersionedTable, "keys_of", spy_keys_of)
    return reads


@pytest.fixture
def planned_scans(monkeypatch):
    """Count the Parquet scans in the physical plan of each table's latest write."""
    scans, original_write = {}, VersionedTable._write

    def spy_write(table, changes, *args):
        leaves = changes._jdf.queryExecution().sparkPlan().collectLeaves()
        node_names = (leaves.apply(n).nodeName() for n in range(leaves.size()))
        scans[table.name] = sum(name.startswith("Scan parquet") for name in node_names)
        return original_write(table, changes, *args)

    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    return scans


def get_upsert_counts(table):
    segments = (commit.written for commit in table.commits()[1:])
    return [
        segment and (segment.num_inserted, segment.num_updated) for segment in segments
    ]


def test_pending_batches_share_one_key_read(spark, lake, key_reads):
    initial_df = listings(spark, *map(listing, (1, 1, *range(2, 20))))
    batch_1 = [update(1, 1, 2), update(2, 1, 30), update(2, 1, 30), update(3, 1, None)]
    batch_3 = [
        update(4, 3, 30, price=None),
        update(5, 3, 1, price=5.0),
        update(6, 3, 31),
    ]
    inputs = (
        initial_df,
        updates(spark, *batch_1, *batch_3),
        list(map(Delivery, (1, 2, 3))),
        make_guest_count_model(),
    )
    run_medallion(lake, *inputs, stop_after=("silver", 3))

    # For a duplicate id, every source row matches every target row.
    assert get_upsert_counts(lake.bronze) == [(1, 1), None, (1, 3)]
    assert get_upsert_counts(lake.silver) == [(1, 1), None, (1, 5)]
    changed_df = lake.bronze.read().filter("id = 1 OR id >= 30").select("id", "price")
    assert_same_rows(changed_df, [(1, 5.0), (1, 5.0), (30, None), (31, 100.0)])
    assert not list(Path(get_checkpoint_dir(spark)).glob("matches-*"))
    assert key_reads == {lake.bronze.name: 1}


def test_empty_delivery_scans_no_tables(spark, lake, planned_scans):
    run_medallion(
        lake,
        listings(spark, listing(1)),
        updates(spark),
        [Delivery(1)],
        make_guest_count_model(),
    )
    layers = (lake.bronze, lake.silver, lake.gold)
    assert [get_upsert_counts(table) for table in layers] == [[None]] * 3
    assert [planned_scans[table.name] for table in layers] == [0, 0, 0]


def test_upsert_ignores_matches_from_stale_version(spark, lake):
    lake.bronze.create_if_absent(listings(spark, listing(1)))
    lake.bronze.append(listings(spark, listing(2)))
    stale_matches = KnownMatches(0, listings(spark).select("id"))
    upsert_unique(lake.bronze, listings(spark, listing(2)), known=stale_matches)
    assert get_upsert_counts(lake.bronze) == [(1, 0), (0, 1)]


def test_silver_recomputes_matches_when_bronze_matches_do_not_apply(spark, lake):
    lake.bronze.create_if_absent(listings(spark, *map(listing, range(1, 6))))
    silver.refresh_silver(lake)
    for batch_id in (1, 2):
        bronze.merge_updates(lake, updates(spark, update(batch_id, batch_id, 7)))
    silver.refresh_silver(lake)

    lake.silver.append(
        listings(spark, listing(8), listing(9)).withColumn("size_score", F.lit(1))
    )
    for key in (8, 9):
        bronze.merge_updates(lake, updates(spark, update(key, key, key)))
        silver.refresh_silver(lake)
    assert get_upsert_counts(lake.silver) == [(1, 0), (2, 0), (0, 1), (0, 1)]


def build_layers(lake, *update_files):
    """Build all layers from an initial load with id 1 duplicated, merging update files in order."""
    lake.bronze.create_if_absent(
        listings(lake.spark, *map(listing, (1, *range(1, 20))))
    )
    for records in update_files:
        bronze.merge_deliveries(lake, updates(lake.spark, *records))
    silver.refresh_silver(lake, make_guest_count_model())
    gold.refresh_gold(lake)


def test_rollback_does_not_reread_journal_or_keys(lake, key_reads, planned_scans):
    first_batch = [
        update(1, 1, 1, price=None),
        *[update(2, 1, 2, price=2.0)] * 2,
        update(3, 1, None),
    ]
    bad_batch = [
        update(10 + n, 2, key, price=0.0)
        for n, key in enumerate((1, 2, 3, 4, 30, None))
    ]
    build_layers(lake, [*first_batch, *bad_batch, update(20, 3, 4, price=4.0)])
    key_reads.clear()
    roll_back_batch(lake, 2, make_guest_count_model())

    restored_df = lake.silver.read().filter("id < 5 OR id = 30").select("id", "price")
    assert_same_rows(
        restored_df, [(1, None), (1, None), (2, 2.0), (3, 100.0), (4, 4.0)]
    )
    assert lake.silver.commit_of().num_rows == 20
    assert planned_scans[lake.bronze.name] == 1
    assert not key_reads


def test_rollback_also_reverts_late_arriving_rows_of_the_batch(lake):
    late_updates = [update(2, 1, 3, price=0.0), update(3, 1, 30)]
    build_layers(lake, [update(1, 1, 2, price=0.0)], late_updates)
    roll_back_batch(lake, 1, make_guest_count_model())
    expected = [(key, 100.0) for key in (1, *range(1, 20))]
    assert_same_rows(lake.silver.read().select("id", "price"), expected)
