"""Tests that broadcast sizes and per-task input stay bounded as tables grow."""

import pytest
from pyspark.sql import functions as F

from pricing_lake.operators import lookup, merge
from pricing_lake.sources import limits, snapshots
from pricing_lake.sources.commits import TableLayout
from pricing_lake.sources.scratch import materialize
from tests.builders import physical_plan


def test_lookup_does_not_broadcast_small_files_with_many_rows(spark, capsys):
    lookup_df = materialize(spark.range(300_000).selectExpr("id", "1 AS mark"), "marks")
    joined_df = lookup.lookup_join(
        spark.range(-1, 2).toDF("key"), lookup_df, {"key": "id"}
    )
    assert sorted(joined_df.collect()) == [(-1, None), (0, 1), (1, 1)]
    assert (
        "SortMergeJoin" in physical_plan(joined_df, capsys).partition("Initial Plan")[0]
    )


def test_read_with_many_upserted_keys_avoids_broadcast_and_sort(
    spark, lake, monkeypatch, capsys
):
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_KEY_BYTES", 100)
    table = lake.table("things", TableLayout(key=("id",)))
    table.create_if_absent(spark.range(100).selectExpr("id", "0 AS x"))
    merge.upsert(table, spark.range(10).selectExpr("id", "1 AS x"))
    for df in (table.read(), spark.table(lake.publish(table))):
        plan = physical_plan(df, capsys)
        assert "Broadcast" not in plan and "Sort" not in plan
        assert sorted(df.collect()) == [(key, int(key < 10)) for key in range(100)]


def test_broadcast_threshold_is_restored_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), limits.prefer_adaptive_broadcasts(spark):
        with limits.prefer_adaptive_broadcasts(spark):
            pass
        assert (
            limits.get_broadcast_threshold(spark)
            == limits.MAX_ESTIMATED_BROADCAST_BYTES
        )
        raise OSError("the storage went away")
    assert spark.conf.getAll == original_conf


@pytest.fixture(scope="module")
def wide(spark):
    """Materialize a DataFrame that exceeds the broadcast threshold unless pruned to its key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    value_exprs = (f"double(xxhash64(id, {n})) AS x{n}" for n in range(30))
    return materialize(
        session.range(0, 2000, 1, 1).selectExpr("id", *value_exprs), "wide"
    )


def test_apply_latest_changes_does_not_broadcast_keys_of_large_change_set(wide, capsys):
    merged_df = merge.apply_latest_changes(
        wide, wide.filter("id < 1500"), ["id"], ["x0"]
    )
    assert "Broadcast" not in physical_plan(merged_df, capsys)
    assert sorted(merged_df.collect()) == sorted(wide.collect())


def test_lookup_does_not_broadcast_large_table_pruned_to_join_key(
    wide, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "MAX_FILTER_KEYS", 10)
    keys_df = wide.sparkSession.range(1990, 2010).toDF("key")
    joined_df = lookup.lookup_join(
        keys_df, wide.selectExpr("*", "true AS found"), {"key": "id"}
    )
    result_df = joined_df.select("key", "found")
    assert dict(result_df.collect()) == {
        key: key < 2000 or None for key in range(1990, 2010)
    }
    assert "BroadcastHashJoin [key" not in physical_plan(result_df, capsys)


def test_commit_limits_input_size_per_task(spark, lake, monkeypatch):
    monkeypatch.setattr(limits, "MAX_TASK_INPUT_BYTES", 64 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    original_conf = session.conf.getAll
    df = (
        session.range(200_000)
        .repartition("id")
        .withColumn("task", F.spark_partition_id())
    )
    table = lake.table("things")
    assert table.create_if_absent(df).num_rows == 200_000
    assert (
        max(size for _, size in table.read().groupBy("task").count().collect()) < 30_000
    )
    assert session.conf.getAll == original_conf
