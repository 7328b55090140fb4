"""Tests for ranking, lookups, sampling and sketches against reference results on skewed data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricing_lake.operators import lookup, ordering, sketches
from pricing_lake.operators.lookup import as_of_lookup, lookup_join
from pricing_lake.operators.sampling import draw, exact_split
from tests.builders import NAN, make_df, physical_plan
from tests.comparison import assert_same_rows


def make_skewed_keys(count, seed=0):
    rng = random.Random(seed)
    return [rng.choice([1, 1, 1, None, rng.randrange(2, 40)]) for _ in range(count)]


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("group_by", [["key"], []])
def test_with_row_number_matches_window_function(shuffling, group_by):
    scores = [None, NAN, 0.5, 0.5, -1.0]
    data = [(n, key, scores[n % 5]) for n, key in enumerate(make_skewed_keys(400))]
    df = make_df(shuffling, "n int, key int, score double", *data)
    order_by = [F.desc_nulls_last("score"), "n"]
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    expected_df = df.withColumn("rank", F.row_number().over(window))
    assert_same_rows(
        ordering.with_row_number(df, "rank", group_by, order_by), expected_df
    )


def test_with_row_number_handles_empty_input(spark):
    assert ordering.with_row_number(spark.range(0), "rank", [], ["id"]).count() == 0


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, capsys):
    df = make_df(
        spark, "key int, at int", (1, None), (1, 2), (1, 2), (2, None), (None, 9)
    )
    latest_df = ordering.latest_per_key(df, ["key"], ["at"])
    plan = physical_plan(latest_df, capsys)
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")
    assert_same_rows(latest_df, [(1, 2), (2, None)])


def test_lookup_join_matches_left_join_and_salts_hot_keys(shuffling):
    df = make_df(shuffling, "n int, key int", *enumerate(make_skewed_keys(3000)))
    lookup_df = make_df(
        shuffling, "id bigint, value string", *((n, f"v{n}") for n in range(30))
    )
    unsalted_df = df.join(lookup_df, F.col("key") == F.col("id"), "left").drop("id")
    salted_df = lookup_join(df, lookup_df, {"key": "id"}, rows_per_salt=25)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_fraction(salted_df)
        < 0.25
        < 0.55
        < largest_partition_fraction(unsalted_df)
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(shuffling):
    duplicates_df = shuffling.range(3000, numPartitions=60).selectExpr("1 AS key")
    lookup_df = make_df(shuffling, "id bigint, value string", (1, "hot"))
    salted_df = lookup_join(duplicates_df, lookup_df, {"key": "id"}, rows_per_salt=25)
    assert_same_rows(salted_df, [(1, "hot")] * 3000)
    assert largest_partition_fraction(salted_df) < 0.3


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_chained_lookups_scan_input_once(request, session, capsys):
    spark = request.getfixturevalue(session)
    df = spark.range(777).selectExpr("id % 2 AS home")
    df = lookup_join(df, make_df(spark, "id bigint, area int", (1, 5)), {"home": "id"})
    df = lookup_join(
        df, make_df(spark, "id int, name string", (5, "port")), {"area": "id"}
    )
    plan = physical_plan(df, capsys)
    assert plan.count("Range (0, 777") == 1
    assert ("_salt" in plan) == (session == "shuffling")
    assert_same_rows(df.distinct(), [(0, None, None), (1, 5, "port")])


def test_lookup_table_is_prefiltered_only_when_keys_fit_broadcast(
    shuffling, monkeypatch, capsys
):
    df = make_df(shuffling, "key int", (3,), (3,), (None,), (-1,))
    lookup_df = shuffling.range(500).union(shuffling.range(2**40, 2**40 + 1))
    filtered_df = lookup.prefilter_lookup_table(lookup_df, df, {"key": "id"})
    assert "hashpartitioning" not in physical_plan(filtered_df, capsys)
    assert_same_rows(filtered_df.filter("id < 500"), [(3,)])
    monkeypatch.setattr(lookup, "MAX_FILTER_KEYS", 3)
    assert lookup.prefilter_lookup_table(lookup_df, df, {"key": "id"}) is lookup_df


def test_as_of_lookup_returns_latest_event_at_or_before_timestamp(shuffling):
    rng = random.Random(1)
    requests = [
        (n, k, rng.choice([None, *range(12)]))
        for n, k in enumerate(make_skewed_keys(300))
    ]
    events = [
        (k, rng.randrange(2, 10), n)
        for n, k in enumerate(make_skewed_keys(150, seed=2))
    ]
    result_df = as_of_lookup(
        make_df(shuffling, "n int, key int, at int", *requests),
        make_df(shuffling, "id int, time int, serial int", *events),
        {"key": "id"},
        "at",
        ["time", "serial"],
        "event",
    )

    def get_latest_event(key, as_of):
        valid = None not in (key, as_of)
        return max(
            (e[1:] for e in events if valid and e[0] == key and e[1] <= as_of),
            default=None,
        )

    expected = {n: get_latest_event(key, as_of) for n, key, as_of in requests}
    assert sorted((row.n, row.event) for row in result_df.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 5, 1000, 30_001])
def test_exact_split_holds_out_one_quarter(spark, count):
    split_sizes = Counter(
        dict(exact_split(spark.range(count)).groupBy("split").count().collect())
    )
    assert (split_sizes["validation"], split_sizes.total()) == (
        math.ceil(count / 4),
        count,
    )


def test_holdout_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def get_holdout_ids(df, **options):
        return {
            row.id
            for row in exact_split(df, **options).filter("split != 'train'").collect()
        }

    holdout_ids = get_holdout_ids(spark.range(4000))
    assert holdout_ids == get_holdout_ids(spark.range(3999, -1, -1).repartition(3))
    assert holdout_ids != get_holdout_ids(spark.range(4000), seed=1)
    assert all(
        200 < count < 300
        for count in Counter(key // 1000 for key in holdout_ids).values()
    )


def test_draw_returns_all_rows_when_sample_size_exceeds_input(spark):
    assert sorted(row.draw_order for row in draw(spark.range(3), 50).collect()) == [
        1,
        2,
        3,
    ]


def test_frequent_keys_finds_heavy_hitters_in_long_tailed_data(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 WHEN id % 7 > 0 THEN id END"
    df = spark.range(60_000).selectExpr(f"{key_expr} AS key")
    counts = Counter(row.key for row in df.collect() if row.key is not None)
    expected = [(key, counts[key], counts.total()) for key in (-1, -2)]
    assert_same_rows(sketches.frequent_keys(df, "key", 0.0025), expected)
    assert sketches.frequent_keys(df.limit(0), "key", 0.0025).count() == 0


def test_cardinalities_skip_missing_values_and_distinguish_large_integers(spark):
    df = spark.range(50_000).selectExpr(
        f"id + {2**62} AS big",
        "if(id % 2 = 0, double('NaN'), NULL) AS gaps",
        "'' AS empty",
    )
    stats = {
        row[0]: row[1:]
        for row in sketches.approx_cardinalities(df, df.columns).collect()
    }
    assert stats["big"] == (50_000, pytest.approx(50_000, rel=0.05))
    assert (stats["gaps"], stats["empty"]) == ((0, 0), (50_000, 1))


@pytest.mark.parametrize("count", [0, 900, 20_000])
def test_cardinalities_ignore_row_order_partitioning_and_duplicates(spark, count):
    unique_df = spark.range(count, numPartitions=1)
    doubled_df = (
        unique_df.union(unique_df).repartition(5).sortWithinPartitions(F.desc("id"))
    )
    first, second = (
        sketches.approx_cardinalities(df, ["id"]).first()
        for df in (unique_df, doubled_df)
    )
    assert (
        first.approx_distinct
        == second.approx_distinct
        == pytest.approx(count, rel=0.05)
    )
