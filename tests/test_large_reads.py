"""Tests that snapshot read parallelism scales with the total key size of the superseded rows."""

import pytest
from pyspark.sql import functions as F

from pricing_lake.operators.merge import upsert_batches
from pricing_lake.sources import snapshots
from pricing_lake.sources.commits import TableLayout, CommitMetadata
from pricing_lake.sources.lake import Lake
from tests.builders import day


@pytest.fixture(autouse=True)
def few_keys_count_as_many(monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_KEY_BYTES", 100)
    monkeypatch.setattr(snapshots, "MAX_TASK_KEY_BYTES", 1000, raising=False)


@pytest.fixture(scope="module")
def merged(spark):
    """Create a lake with one shuffle partition and upsert two 200-row batches into a 1,000-row table."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    lake = Lake.scratch(session)
    table = lake.table("things", TableLayout(key=("id",)))
    table.create_if_absent(
        session.range(1000).selectExpr("id", "0L AS batch"), CommitMetadata(day(1))
    )
    changes_df = session.range(400).selectExpr(
        "id", "id % 2 + 1 AS batch", "id AS turn"
    )
    upsert_batches(
        table,
        changes_df,
        "batch",
        {1: CommitMetadata(day(3)), 2: CommitMetadata(day(5))},
        ["turn"],
    )
    return lake


def assert_first_batch_in_small_tasks(df):
    rows = df.select("id", "batch", F.spark_partition_id().alias("task")).collect()
    expected = [(key, int(key < 400 and key % 2 == 0)) for key in range(1000)]
    assert sorted(row[:2] for row in rows) == expected
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 300


def test_time_travel_by_timestamp_uses_small_partitions(merged):
    table = merged.table("things")
    assert_first_batch_in_small_tasks(table.read(table.version_at(day(4))))


def test_full_history_read_uses_small_partitions(merged):
    table = merged.table("things")
    lifespans = table.lifespans_of(table.commit_of())
    assert_first_batch_in_small_tasks(lifespans.filter(snapshots.is_live_in(1)))


def test_time_travel_by_version_uses_small_partitions_in_api_and_sql(merged):
    table = merged.table("things")
    assert_first_batch_in_small_tasks(table.read(1))
    assert_first_batch_in_small_tasks(merged.spark.table(merged.publish(table, 1)))
