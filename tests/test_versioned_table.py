"""Commits, time travel, schema evolution and inspection of versioned tables."""

from datetime import timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pricing_lake.operators.merge import upsert_batches, upsert_unique
from pricing_lake.queries.shared_sql import BRONZE_VERSIONS
from pricing_lake.queries.versions import (
    bronze_file_inventory,
    bronze_storage_listing,
    silver_describe_table,
)
from pricing_lake.schemas import DOUBLE, SILVER_COLUMNS
from pricing_lake.sources import inspection, snapshots, versioned_table
from pricing_lake.sources.commits import CHANGE, TableLayout, CommitMetadata
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import (
    ConcurrentWriteError,
    VersionNotFoundError,
)
from tests.builders import NAN, day, make_df, physical_plan
from tests.comparison import assert_same_rows, run_sql

SCHEMA = "id bigint, flag boolean, x double"
LAYOUT = TableLayout(key=("id",), partition_by=("flag",))
ROWS = [(1, True, 1.0), (2, None, NAN), (3, False, None), (4, True, 4.0)]


@pytest.fixture
def table(spark, lake):
    table = lake.table("things", LAYOUT)
    table.create_if_absent(make_df(spark, SCHEMA, *ROWS), CommitMetadata(day(1)))
    return table


def test_read_preserves_rows_types_and_column_order(table):
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("flag", "boolean"),
        ("x", "double"),
    ]
    assert_same_rows(table.read(), ROWS)


def test_create_if_absent_is_noop_for_existing_table(spark, table):
    table.create_if_absent(make_df(spark, SCHEMA, (9, True, 9.0)))
    assert table.versions() == [0]
    assert_same_rows(table.read(), ROWS)


def test_empty_table_supports_read_publish_and_upsert(spark, lake):
    table = lake.table("empty", LAYOUT)
    table.create_if_absent(make_df(spark, SCHEMA))
    assert table.read().count() == spark.table(lake.publish(table)).count() == 0
    upsert_unique(table, make_df(spark, SCHEMA, *ROWS))
    assert_same_rows(table.read(), ROWS)


def test_replace_preserves_earlier_versions(spark, table):
    pre_replace_df = table.read()
    table.create_or_replace(make_df(spark, "id bigint, flag boolean", (7, None)))
    assert_same_rows(table.read(), [(7, None)])
    assert_same_rows(table.read(0), ROWS)
    assert_same_rows(pre_replace_df, ROWS)
    assert table.changes_between(0, 1) is None


@pytest.mark.parametrize("version", [-1, 1])
def test_read_rejects_unknown_version(table, version):
    with pytest.raises(VersionNotFoundError):
        table.read(version)


def test_version_at_returns_latest_version_as_of_timestamp(spark, table):
    table.append(make_df(spark, SCHEMA), CommitMetadata(day(3)))
    assert [table.version_at(day(n)) for n in (1, 2, 3)] == [0, 0, 1]
    assert table.version_at(day(3).replace(tzinfo=timezone(timedelta(hours=2)))) == 0
    for out_of_range_timestamp in ("2021-05-31 23:59", "2021-06-03 00:01"):
        with pytest.raises(VersionNotFoundError):
            table.version_at(out_of_range_timestamp)


def test_added_column_is_null_and_absent_from_earlier_versions(table):
    original_files = table.read().inputFiles()
    table.add_column("y", DOUBLE)
    assert_same_rows(table.read(), [(*row, None) for row in ROWS])
    assert table.read(0).columns == ["id", "flag", "x"]
    assert sorted(table.read().inputFiles()) == sorted(original_files)
    with pytest.raises(ValueError, match="already has"):
        table.add_column("Y", DOUBLE)


def test_failed_write_leaves_table_unchanged(spark, table):
    bad_df = spark.range(10).selectExpr(
        "id", "true AS flag", "if(id = 7, raise_error('x'), 0D) x"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.append(bad_df)
    assert table.versions() == [0]
    table.append(make_df(spark, SCHEMA, (5, True, 5.0)))
    assert_same_rows(table.read(), [*ROWS, (5, True, 5.0)])


def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    df = spark.range(10, 50, numPartitions=4).selectExpr(
        "id", "id % 2 = 0 AS flag", "0D AS x"
    )
    commit = table.append(df.mapInArrow(fail_at_end_of_first_attempt, df.schema))
    assert commit.num_rows == 44
    assert_same_rows(table.read(), [*ROWS, *df.collect()])


def test_failure_between_batch_commits_leaves_consistent_version(
    spark, table, monkeypatch
):
    source_df = make_df(
        spark, f"batch int, {SCHEMA}", (1, 5, True, 1.0), (2, 5, None, 2.0)
    )
    original_create = table.commit_folder.create

    def fail_on_second_commit(name, text):
        if len(table.versions()) == 2:
            raise OSError("the storage went away")
        original_create(name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.commit_folder, "create", fail_on_second_commit)
        upsert_batches(
            table, source_df, "batch", {1: CommitMetadata(), 2: CommitMetadata()}, ["x"]
        )
    assert_same_rows(table.read(), [*ROWS, (5, True, 1.0)])
    upsert_batches(table, source_df, "batch", {2: CommitMetadata()}, ["x"])
    assert_same_rows(table.read(2), [*ROWS, (5, None, 2.0)])


def test_commit_on_stale_version_raises_concurrent_write_error(spark, table):
    stale_commit = table.commit_of()
    table.append(make_df(spark, SCHEMA, (5, True, 5.0)))
    changes_df = make_df(spark, SCHEMA, (6, True, 6.0)).withColumn(
        CHANGE, F.lit("insert")
    )
    with pytest.raises(ConcurrentWriteError):
        table.commit_changes(stale_commit, changes_df)
    assert_same_rows(table.read(), [*ROWS, (5, True, 5.0)])


def test_progress_persists_across_commits(spark, table):
    table.append(make_df(spark, SCHEMA), CommitMetadata(progress={"job": 4}))
    table.create_or_replace(make_df(spark, SCHEMA))
    assert table.has_reached("job", 4) and not table.has_reached("job", 5)
    assert table.progress("other") is None


def test_merge_writes_only_changed_rows(spark, table):
    commit = upsert_unique(table, make_df(spark, SCHEMA, (1, False, 0.0)))
    assert [segment.num_rows for segment in commit.segments] == [4, 1]


def test_accumulated_superseded_rows_trigger_compaction(spark, table):
    for x in (10.0, 20.0):
        commit = upsert_unique(
            table, make_df(spark, SCHEMA, *((n, True, x) for n in (1, 2, 3)))
        )
    assert [segment.num_rows for segment in commit.segments] == [4]
    assert_same_rows(table.read().select("x"), [(20.0,)] * 3 + [(4.0,)])
    assert_same_rows(table.read(1).select("x"), [(10.0,)] * 3 + [(4.0,)])
    assert table.changes_between(1, 2).count() == 3


def test_small_appends_are_compacted_within_segment_limit(spark, table, monkeypatch):
    monkeypatch.setattr(versioned_table, "MAX_SEGMENTS", 2)
    new_rows = [(n, None, 0.0) for n in (5, 6, 7)]
    for row in new_rows:
        assert len(table.append(make_df(spark, SCHEMA, row)).segments) <= 2
    assert_same_rows(table.read(), ROWS + new_rows)


def test_small_merges_are_compacted_without_rewriting_base_segment(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(versioned_table, "MAX_SEGMENTS", 3)
    rows_by_key = {key: (key, True, 0.0) for key in range(40)}
    table = lake.table("things", LAYOUT)
    (base_segment,) = table.create_if_absent(
        make_df(spark, SCHEMA, *rows_by_key.values())
    ).segments
    key_batches = ([1, 50], [1, 2, 3, 50], [1], [50, 51], [-1], [1, -51])
    for batch_number, keys in enumerate(key_batches, 1):
        source_rows = [
            (abs(key), None, float(batch_number) if key > 0 else None) for key in keys
        ]
        is_deleted = F.col("x").isNull()
        commit = upsert_unique(
            table, make_df(spark, SCHEMA, *source_rows), delete_when=is_deleted
        )
        rows_by_key |= {row[0]: row for row in source_rows}
        expected_rows = [row for row in rows_by_key.values() if row[2] is not None]
        assert commit.segments[0] == base_segment and len(commit.segments) <= 3
        assert_same_rows(table.read(), expected_rows)
        assert_same_rows(table.keys_of(commit), [row[:1] for row in expected_rows])
    assert_same_rows(spark.table(lake.publish(table)), expected_rows)


def test_compaction_preserves_rows_and_removes_join_from_read_plan(
    spark, table, capsys
):
    upsert_unique(table, make_df(spark, SCHEMA, (1, False, 0.0)))
    assert table.compact().version == table.compact().version == 2
    assert_same_rows(table.read(), table.read(1))
    assert "Join" in physical_plan(table.read(1), capsys)
    assert "Join" not in physical_plan(table.read(), capsys)
    assert table.changes_between(1, 2).count() == 0


def test_reads_do_not_shuffle_stored_rows_regardless_of_merge_size(
    shuffling, monkeypatch, capsys
):
    def make_range_df(num_rows, x):
        return shuffling.range(num_rows).selectExpr(
            "id", "id % 2 = 0 AS flag", f"{x}D AS x"
        )

    monkeypatch.setattr(snapshots, "MAX_LATER_KEY_BYTES", 500)
    lake = Lake.scratch(shuffling)
    table = lake.table("things", LAYOUT)
    table.create_if_absent(make_range_df(1000, 0))
    for num_rows, num_segments in ((10, 2), (50, 1)):
        assert (
            len(upsert_unique(table, make_range_df(num_rows, 1)).segments)
            == num_segments
        )
        for df in (table.read(), shuffling.table(lake.publish(table))):
            streamed_side, _, _ = physical_plan(df, capsys).partition(
                "BroadcastExchange"
            )
            assert "FileScan" in streamed_side and "Exchange" not in streamed_side
    totals = [
        table.read(v).selectExpr("count(*)", "sum(x)").first() for v in table.versions()
    ]
    assert totals == [(1000, 0), (1000, 10), (1000, 50)]
    assert table.changes_between(1, 2).count() == 50


def test_finds_latest_version_for_any_history_length(table):
    for version in range(1, 20):
        table.add_column(f"y{version}", DOUBLE)
        assert table.commit_of().version == version


def test_changes_between_returns_latest_change_per_key(spark, table):
    is_deleted = F.col("x") < 0
    upsert_unique(
        table,
        make_df(spark, SCHEMA, (1, True, -1.0), (2, True, -1.0)),
        delete_when=is_deleted,
    )
    upsert_unique(table, make_df(spark, SCHEMA, (1, None, 5.0)))
    changes_df = table.changes_between(0, 2).select("id", CHANGE)
    assert_same_rows(changes_df, [(1, "insert"), (2, "delete")])
    assert table.changes_between(2, 2).count() == 0


def test_sql_reads_published_version_by_name(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake"), "awkwardly_placed")
    table = lake.table("things", LAYOUT)
    table.create_if_absent(
        make_df(spark, SCHEMA, *ROWS, *((n, True, 0.0) for n in range(5, 12)))
    )
    table.add_column("y", DOUBLE)
    changes_df = make_df(
        spark, f"{SCHEMA}, y double", (1, None, 0.0, 8.0), (2, None, -1.0, None)
    )
    upsert_unique(table, changes_df, delete_when=F.col("x") < 0)
    published_df = spark.newSession().table(lake.publish(table))
    assert published_df.dtypes == table.read().dtypes
    assert_same_rows(published_df, table.read())
    assert lake.publish(table, version=0) == "awkwardly_placed.things_v0"
    assert_same_rows(spark.table("awkwardly_placed.things_v0"), table.read(0))


def test_partition_filters_are_pushed_down_to_scan(spark, table, capsys):
    upsert_unique(table, make_df(spark, SCHEMA, (1, False, 0.0)))
    filtered_df = table.read().filter("flag")
    assert_same_rows(filtered_df, [(4, True, 4.0)])
    assert "PartitionFilters: [isnotnull(flag" in physical_plan(filtered_df, capsys)


def test_history_and_file_listing_include_every_commit(spark, table):
    upsert_unique(
        table,
        make_df(spark, SCHEMA, (1, None, 0.0), (5, None, 0.0)),
        CommitMetadata(day(2)),
    )
    history = inspection.history(table).drop("progress").collect()
    assert list(map(tuple, history)) == [
        (1, day(2), "MERGE", 1, 1, 0, 5),
        (0, day(1), "CREATE", 4, 0, 0, 4),
    ]
    file_counts = dict(inspection.list_files(table).groupBy("kind").count().collect())
    assert file_counts == {"commit": 2, "data": len(table.read().inputFiles())}


def test_inventory_counts_rows_per_version_and_partition(spark, dirty_dir):
    inventory = bronze_file_inventory(spark, dirty_dir).collect()
    counts_sql = (
        "SELECT version, host_is_superhost, count(*) FROM bronze_versions GROUP BY ALL"
    )
    expected = run_sql(dirty_dir, f"WITH {BRONZE_VERSIONS} {counts_sql}").to_pylist()
    assert_same_rows([row[:3] for row in inventory], [row.values() for row in expected])
    assert all(0 < row.num_files < row.num_bytes for row in inventory)


def test_storage_listing_matches_files_on_disk(spark, data_dir):
    listed_files = bronze_storage_listing(spark, data_dir).collect()
    sizes_by_path = {
        Path(urlparse(row.path).path): row.num_bytes for row in listed_files
    }
    table_dir = next(path for path in sizes_by_path if path.suffix == ".json").parents[
        1
    ]
    files_on_disk = [*table_dir.rglob("*.parquet"), *table_dir.rglob("*.json")]
    assert sizes_by_path == {path: path.stat().st_size for path in files_on_disk}


def test_silver_describe_table_reports_schema_partitioning_and_location(
    spark, data_dir
):
    columns = {
        row.column_name: row for row in silver_describe_table(spark, data_dir).collect()
    }
    assert list(columns) == [*SILVER_COLUMNS, "predicted_price"]
    partition_columns = [row[:2] for row in columns.values() if row.is_partition]
    assert partition_columns == [("host_is_superhost", "boolean")]
    assert columns["id"].location.endswith("/listings_silver")
