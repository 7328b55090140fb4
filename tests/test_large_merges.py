"""Tests that large merges and change reports scale beyond the session's shuffle partition count."""

import pytest
from pyspark.sql import functions as F

from pricing_lake.operators import merge
from pricing_lake.operators.merge import upsert_unique
from pricing_lake.operators.ordering import latest_per_key
from pricing_lake.plans.changes import find_changed_listings
from pricing_lake.schemas import LISTING_UPDATES
from pricing_lake.sources import limits
from pricing_lake.sources.commits import TableLayout
from pricing_lake.sources.lake import Lake
from pricing_lake.streaming import upserts
from pricing_lake.streaming.runner import StreamSource, start_stream
from tests.builders import (
    append_parquet_file,
    make_guest_count_model,
    listing,
    listings,
    physical_plan,
    update,
)


@pytest.fixture
def narrow(spark, monkeypatch):
    """Create a lake whose session has one shuffle partition, with size limits lowered to kilobytes."""
    monkeypatch.setattr(limits, "MAX_TASK_INPUT_BYTES", 32 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return Lake.scratch(session)


@pytest.mark.parametrize("streamed", [False, True])
def test_commit_shuffle_partitions_scale_with_input_size(narrow, tmp_path, streamed):
    session = narrow.spark
    table = narrow.table("things")
    path = str(tmp_path / "arrived")
    session.range(20_000).selectExpr("id", "id AS turn").write.parquet(path)
    input_df = session.read.parquet(path)
    conf_before = session.conf.getAll

    def append_latest(df):
        latest_df = latest_per_key(df, ["id"], ["turn"])
        table.append(latest_df.withColumn("task", F.spark_partition_id()))

    if streamed:
        stream_df = StreamSource(path).read(session, input_df.schema)
        query = start_stream(
            narrow,
            "things",
            StreamSource(path),
            stream_df,
            lambda batch: append_latest(batch.rows),
        )
        query.awaitTermination()
    else:
        append_latest(input_df)
    partition_sizes = [
        size for _, size in table.read().groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000
    assert session.conf.getAll == conf_before


def test_large_version_diff_uses_many_partitions_without_broadcast(narrow, capsys):
    session = narrow.spark
    table = narrow.table("things", TableLayout(key=("id",)))
    table.create_if_absent(session.range(20_000).selectExpr("id", "0D AS price"))
    upsert_unique(
        table, session.range(10_000, 20_002).selectExpr("id", "double(id % 2) AS price")
    )
    changes_df = find_changed_listings(table, 0, 1)
    assert "Broadcast" not in physical_plan(changes_df, capsys)
    assert changes_df.rdd.getNumPartitions() > 4
    counts = dict(changes_df.groupBy("change_type").count().collect())
    assert counts == {"updated": 5000, "inserted": 2}


def test_append_finds_new_keys_in_small_partitions(narrow, tmp_path, monkeypatch):
    session = narrow.spark
    table = narrow.table("things", TableLayout(key=("id",)))
    table.create_if_absent(session.range(15_000))
    session.range(20_000).write.parquet(path := str(tmp_path / "arrived"))
    partition_counts, cached = [], merge.cached

    def cached_spy(keys_df):
        partition_counts.append(keys_df.select("*").rdd.getNumPartitions())
        return cached(keys_df)

    monkeypatch.setattr(merge, "cached", cached_spy)
    merge.append_new_rows(table, session.read.parquet(path))
    assert table.commit_of().written.num_inserted == 5000 and partition_counts[0] > 2


@pytest.fixture
def backlog(tmp_path):
    """Create a stream source with a single file of 20,000 updates to ten listings."""
    records = (update(n, 1, n % 10, price=float(n)) for n in range(20_000))
    return StreamSource(
        append_parquet_file(tmp_path / "backlog", LISTING_UPDATES, *records)
    )


@pytest.fixture
def sorted_sizes(monkeypatch):
    """Record the row count of each partition that a stream passes to `last_arrivals`."""
    partition_sizes = []
    last_arrivals = upserts.last_arrivals

    def last_arrivals_spy(df):
        counts_df = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())
        return last_arrivals(df)

    monkeypatch.setattr(upserts, "last_arrivals", last_arrivals_spy)
    return partition_sizes


def test_backlog_is_scored_into_silver_in_small_partitions(
    narrow, backlog, sorted_sizes
):
    initial_df = listings(narrow.spark, listing(0))
    upserts.stream_into_silver(
        narrow, initial_df, backlog, make_guest_count_model()
    ).awaitTermination()
    assert sum(sorted_sizes) == 20_000 and max(sorted_sizes) < 5000
    silver_df = narrow.silver.read().select("id", "price", "predicted_price")
    assert sorted(silver_df.collect()) == [(key, 19_990 + key, 50) for key in range(10)]


def test_backlog_is_merged_into_bronze_in_small_partitions(
    narrow, backlog, sorted_sizes
):
    initial_df = listings(narrow.spark, listing(0))
    upserts.stream_into_bronze(narrow, initial_df, backlog).awaitTermination()
    assert sum(sorted_sizes) == 20_000 and max(sorted_sizes) < 5000
    bronze_df = narrow.bronze.read().select("id", "price")
    assert sorted(bronze_df.collect()) == [(key, 19_990 + key) for key in range(10)]
