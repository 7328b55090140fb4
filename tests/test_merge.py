"""Tests for the upsert, update and insert-only merge operators."""

import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricing_lake.operators import merge
from pricing_lake.operators.keys import KeyViolationError
from pricing_lake.sources.commits import TableLayout, CommitMetadata
from pricing_lake.sources.lake import Lake
from tests.builders import NAN, make_df, physical_plan
from tests.comparison import assert_same_rows

SCHEMA = "id bigint, flag boolean, x double"
LAYOUT = TableLayout(key=("id",), partition_by=("flag",))

rows_strategy = st.lists(
    st.tuples(
        st.none() | st.integers(1, 6),
        st.none() | st.booleans(),
        st.sampled_from([None, 1.0, 2.0]),
    ),
    max_size=6,
)


def create_table(spark, *rows, layout=LAYOUT):
    table = Lake.scratch(spark).table("things", layout)
    table.create_if_absent(make_df(spark, SCHEMA, *rows))
    return table


def reference_merge(target, source):
    """Apply SQL MERGE semantics to lists of rows, returning None on an ambiguous match."""
    matched_keys = {row[0] for row in target} & {row[0] for row in source} - {None}
    if any(Counter(row[0] for row in source)[key] > 1 for key in matched_keys):
        return None
    updates = {row[0]: row for row in source if row[0] in matched_keys}
    inserts = [row for row in source if row[0] not in matched_keys]
    return [updates.get(row[0], row) for row in target] + inserts


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows_strategy, st.lists(rows_strategy, min_size=2, max_size=2))
@example(
    [(None, True, 1.0), (1, True, 2.0), (2, None, 3.0)],
    [
        [(None, True, 9.0), (2, False, None), (3, True, 4.0), (3, True, 4.0)],
        [(3, None, 5.0)],
    ],
)
def test_upsert_follows_sql_merge_semantics(spark, rows, batches):
    table = create_table(spark, *rows)
    for batch in batches:
        expected = reference_merge(rows, batch)
        if expected is None:
            with pytest.raises(merge.AmbiguousMatchError):
                merge.upsert(table, make_df(spark, SCHEMA, *batch))
        else:
            rows = expected
            assert merge.upsert(table, make_df(spark, SCHEMA, *batch)).num_rows == len(
                rows
            )
        assert_same_rows(table.read(), rows)
        assert_same_rows(table.keys_of(table.commit_of()), [row[:1] for row in rows])


@pytest.mark.parametrize("only_newer", [False, True])
def test_upsert_batches_matches_sequential_upserts(shuffling, only_newer):
    rng = random.Random(3)
    initial = [(key, True, rng.choice([None, 60.5])) for key in range(1, 40)]
    incoming = [
        (
            rng.choice([5, 2, 9, 77]),
            rng.choice([1, None, *range(35, 45)]),
            x % 3 == 0,
            float(x),
        )
        for x in range(120)
    ]
    table = create_table(shuffling, *initial)
    source = make_df(shuffling, f"batch int, {SCHEMA}", *incoming, *incoming[:9])
    metadata_by_batch = {
        batch: CommitMetadata(progress={"batch": batch}) for batch in (5, 2, 4, 9)
    }
    merge.upsert_batches(table, source, "batch", metadata_by_batch, ["x"], only_newer)

    state = {row[0]: row for row in initial}
    for batch, commit in zip(metadata_by_batch, table.commits()[1:], strict=True):
        latest = {
            row[1]: row[1:]
            for row in incoming
            if row[0] == batch and row[1] is not None
        }
        inserts = {key: row for key, row in latest.items() if key not in state}
        updates = {
            key: row
            for key, row in latest.items()
            if key in state
            and (not only_newer or state[key][2] is None or row[2] > state[key][2])
        }
        state |= inserts | updates
        assert_same_rows(table.rows_of(commit), state.values())
        assert (commit.num_rows, commit.progress) == (len(state), {"batch": batch})
        assert (commit.written.num_updated if commit.written else 0) == len(updates)


def test_ambiguous_match_reports_keys_and_does_not_commit(spark):
    table = create_table(spark, (1, True, 1.0), (1, True, 1.0))
    source = make_df(spark, SCHEMA, *[(1, True, 5.0), (2, True, 5.0)] * 3)
    for merge_fn in (merge.upsert, lambda *args: merge.update_columns(*args, ["x"])):
        with pytest.raises(merge.AmbiguousMatchError) as exc_info:
            merge_fn(table, source)
        assert_same_rows(exc_info.value.keys, [(1, 3)])
    assert table.versions() == [0]


def test_upsert_moves_row_between_partitions_and_overwrites_with_nulls(spark):
    table = create_table(spark, (1, True, 1.0), (2, True, 2.0))
    source = make_df(spark, SCHEMA, (1, None, None), (3, False, 3.0))
    for _ in range(2):
        merge.upsert_unique(table, source)
        assert_same_rows(
            table.read(), [(1, None, None), (2, True, 2.0), (3, False, 3.0)]
        )
    assert_same_rows(table.read().filter("flag"), [(2, True, 2.0)])


def test_upsert_with_newer_by_skips_stale_updates(spark):
    table = create_table(
        spark, (1, True, 5.0), (2, True, 5.0), (3, True, 5.0), (4, True, None)
    )
    source = [
        (1, False, 4.0),
        (2, False, 5.0),
        (3, False, 6.0),
        (4, False, 0.0),
        (5, False, None),
    ]
    merge.upsert_unique(table, make_df(spark, SCHEMA, *source), newer_by=["x"])
    assert_same_rows(table.read(), [(1, True, 5.0), (2, True, 5.0), *source[2:]])


def test_null_safe_upsert_matches_null_and_nan_keys(spark):
    layout = TableLayout(key=("flag", "x"), null_is_key=True)
    others = [(9, False, float(n)) for n in range(5)]
    table = create_table(
        spark, (1, None, NAN), (2, None, None), (3, True, 0.0), *others, layout=layout
    )
    source = make_df(
        spark, SCHEMA, (7, None, NAN), (0, None, None), (8, True, -0.0), (0, True, 1.0)
    )
    merge.upsert_unique(table, source, delete_when=F.col("id") == 0)
    assert_same_rows(table.read(), [(7, None, NAN), (8, True, 0.0), *others])


def test_update_columns_skips_unmatched_rows_and_preserves_other_columns(spark):
    table = create_table(spark, (1, True, 1.0), (2, False, 2.0), (3, None, 3.0))
    source = make_df(
        spark, "x float, id int", (0.5, 1), (None, 2), (9.0, 8), (9.0, 8), (9.0, None)
    )
    merge.update_columns(table, source, ["x"])
    assert_same_rows(table.read(), [(1, True, 0.5), (2, False, None), (3, None, 3.0)])
    with pytest.raises(ValueError, match="outside its key"):
        merge.update_columns(table, source, ["id"])


def test_update_from_self_applies_column_expressions(spark):
    table = create_table(spark, (1, True, 1.0), (2, False, 2.0), (3, None, None))
    commit = merge.update_from_self(
        table, {"x": F.expr("x + id"), "flag": F.lit(None)}, "x > 1"
    )
    assert_same_rows(table.read(), [(1, True, 1.0), (2, None, 4.0), (3, None, None)])
    assert (commit.written.num_updated, commit.num_rows) == (1, 3)
    assert len(merge.update_from_self(table, {"x": F.lit(0)}).segments) == 1
    with pytest.raises(ValueError, match="outside its key"):
        merge.update_from_self(table, {"id": F.lit(0)})


def test_filter_new_rows_excludes_existing_keys(spark):
    source = make_df(spark, SCHEMA, (1, False, 0.0), (2, False, 0.0))
    assert_same_rows(
        merge.filter_new_rows(create_table(spark, (1, True, 1.0)), source),
        [(2, False, 0.0)],
    )


@pytest.mark.parametrize("where", ["x = 1", "x = 3"])
def test_filtered_update_rejects_rows_with_duplicate_or_null_keys(spark, where):
    rows = [
        (1, True, 1.0),
        (1, True, 2.0),
        (None, True, 3.0),
        (4, True, 4.0),
        (5, True, 5.0),
    ]
    table = create_table(spark, *rows)
    assignments = {"x": -F.col("x")}
    with pytest.raises(KeyViolationError):
        merge.update_from_self(table, assignments, where)
    assert table.versions() == [0]
    merge.update_from_self(table, assignments, "x = 4")
    merge.update_from_self(table, assignments)
    assert_same_rows(
        table.read(), [(key, flag, x if x == 4 else -x) for key, flag, x in rows]
    )


def test_insert_only_merge_filters_by_key_range_and_is_idempotent(spark, capsys):
    table = create_table(spark, (1, True, 1.0), (7, True, 1.0))
    source = make_df(spark, SCHEMA, (7, True, 2.0), (9, True, 2.0), (9, True, 2.0))
    assert ">= 7" in physical_plan(merge.filter_new_rows(table, source), capsys)
    for _ in range(2):
        merge.append_new_rows(table, source)
    assert table.versions() == [0, 1]
    assert_same_rows(
        table.read().drop("flag"), [(1, 1.0), (7, 1.0), (9, 2.0), (9, 2.0)]
    )
