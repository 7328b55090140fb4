"""Merge operations on a versioned table, each applied as one atomic commit.

A merge joins its source with the table's key columns to distinguish updates from inserts, and
writes only the changed rows. Values are cast to the table's types. The source is evaluated more
than once, so it must be deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pricing_lake.operators.keys import require_primary_key
from pricing_lake.operators.lookup import lookup_join
from pricing_lake.operators.ordering import latest_per_key
from pricing_lake.operators.sizes import is_small
from pricing_lake.sources.commits import (
    CHANGE,
    DEFAULT_COMMIT_METADATA,
    VERSION,
    Commit,
    CommitMetadata,
)
from pricing_lake.sources.limits import prefer_adaptive_broadcasts, limit_task_size
from pricing_lake.sources.scratch import cached, materialize
from pricing_lake.sources.versioned_table import VersionedTable


class AmbiguousMatchError(ValueError):
    """Multiple source rows match one stored row. ``keys`` lists those keys with ``num_rows``."""

    def __init__(self, table: VersionedTable, keys: DataFrame):
        super().__init__(f"several source rows match the same row of {table.name}")
        self.keys = keys


class KnownMatches(NamedTuple):
    """Precomputed keys of the rows that a source matches in one table version."""

    version: int
    keys: DataFrame


def apply_latest_changes(
    base: DataFrame, changes: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``base`` with the latest change per key upserted, without writing anything."""
    changed_keys = changes.select(*key).distinct()
    # Spark underestimates the size of a large table's keys, so decide on a broadcast by full rows.
    if not is_small(changes):
        changed_keys = changed_keys.hint("shuffle_hash")
    unchanged = base.join(changed_keys, list(key), "left_anti")
    return unchanged.unionByName(
        latest_per_key(changes, key, order_by).select(*base.columns)
    )


def join_stored_rows(
    table: VersionedTable,
    base: Commit,
    source: DataFrame,
    columns: Sequence[str] = (),
    known: KnownMatches | None = None,
) -> DataFrame:
    """Add a ``stored`` struct with the key and ``columns`` of each source row's match, or null.

    The table is first semi-joined to the source's keys. Spark broadcasts those if they are few, so
    a small merge scans the table's key columns without shuffling them. The scan is skipped if
    ``known`` holds the matches for the same version and no extra columns are needed.
    """
    join_condition = F.expr(base.layout.key_match("source", "stored"))
    struct_fields = ", ".join(f"`{name}`" for name in (*base.layout.key, *columns))
    if known and known.version == base.version and not columns:
        matched = known.keys
    else:
        stored = table.rows_of(base) if columns else table.keys_of(base)
        matched = stored.alias("stored").join(
            source.alias("source"), join_condition, "left_semi"
        )
    matched_structs = matched.selectExpr(f"struct({struct_fields}) AS stored")
    return source.alias("source").join(matched_structs, join_condition, "left")


def find_matches_per_batch(
    table: VersionedTable, base: Commit, source: DataFrame, batch: str
) -> DataFrame:
    """Return the keys each batch will match if all are upserted into ``base`` in ascending order.

    A key matches if it is already stored or appears in an earlier batch, so one table scan covers
    all batches. The result is sorted by batch so that a materialized copy can be read per batch.
    """
    key = base.layout.key
    batch_keys = source.select(*key, batch).filter(
        " AND ".join(f"`{n}` IS NOT NULL" for n in key)
    )
    in_earlier_batch = F.col(batch) > F.min(batch).over(Window.partitionBy(*key))
    return (
        join_stored_rows(table, base, batch_keys.distinct())
        .withColumn("_is_matched", F.col("stored").isNotNull() | in_earlier_batch)
        .filter("_is_matched")
        .select(*key, batch)
        .sortWithinPartitions(batch)
    )


def upsert_unique(
    table: VersionedTable,
    source: DataFrame,
    stamp: CommitMetadata = DEFAULT_COMMIT_METADATA,
    newer_by: Sequence[str] = (),
    delete_when: Column | None = None,
    known: KnownMatches | None = None,
) -> Commit:
    """Update matched rows and insert the rest. Both sides must have one row per key.

    With ``newer_by``, a row replaces the stored one only if it is greater by those columns, with
    nulls sorting lowest; the result is then independent of merge order. Source rows that satisfy
    ``delete_when`` delete their match instead. See :func:`join_stored_rows` for ``known``.
    """
    base = table.commit_of()
    joined = join_stored_rows(table, base, source, newer_by, known)
    if newer_by:
        joined = joined.filter(_is_newer_than_stored(newer_by))
    is_matched = F.col("stored").isNotNull()
    change_type = F.when(is_matched, "update").otherwise("insert")
    if delete_when is not None:
        change_type = F.when(delete_when, F.when(is_matched, "delete")).otherwise(
            change_type
        )
    changes = joined.withColumn(CHANGE, change_type).filter(F.col(CHANGE).isNotNull())
    return table.commit_changes(base, changes, stamp)


def upsert_batches(
    table: VersionedTable,
    source: DataFrame,
    batch: str,
    batch_metadata: Mapping[int, CommitMetadata],
    order_by: Sequence[str],
    only_newer: bool = False,
) -> Commit:
    """Upsert multiple batches in a single Spark query, committing one version per batch.

    ``batch_metadata`` is keyed by the values of the ``batch`` column, in merge order; an empty
    batch still gets a version. Each batch is deduplicated to the greatest row by ``order_by`` per
    non-null key. With ``only_newer``, that row must also be greater than the row it would replace.

    Change types are computed on keys alone, in a window with at most one row per batch, so the
    rows of a hot key are never shuffled into a single task.
    """
    base = table.commit_of()
    version = base.version + F.array_position(F.lit(list(batch_metadata)), F.col(batch))
    versioned = source.filter(F.col(batch).isin(*batch_metadata)).withColumn(
        VERSION, version
    )
    versioned_key = [*base.layout.key, VERSION]

    latest = latest_per_key(versioned, versioned_key, order_by)
    latest_keys = latest.select(*versioned_key, F.struct(*order_by).alias("_order"))
    comparison_columns = order_by if only_newer else ()
    joined = join_stored_rows(
        table, base, latest_keys.select("*", "_order.*"), comparison_columns
    )
    key_window = Window.partitionBy(*base.layout.key).orderBy(VERSION)
    prior_max = F.max("_order").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    should_update = F.lit(True)
    if only_newer:
        should_update = _is_newer_than_stored(order_by) & (
            prior_max.isNull() | (F.col("_order") > prior_max)
        )
    is_new = F.col("stored").isNull() & prior_max.isNull()
    change_type = F.when(is_new, "insert").when(should_update, "update").alias(CHANGE)
    changed_keys = joined.select(*versioned_key, change_type).filter(
        F.col(CHANGE).isNotNull()
    )

    changes = latest.join(changed_keys, versioned_key)
    return table.commit_series(base, changes, list(batch_metadata.values()))


def upsert(
    table: VersionedTable,
    source: DataFrame,
    stamp: CommitMetadata = DEFAULT_COMMIT_METADATA,
) -> Commit:
    """Update all columns of matched rows and insert the rest, with SQL MERGE semantics.

    Keys may be null or duplicated on either side. Every stored row with a matched key is updated,
    and every unmatched source row is inserted. Raises AmbiguousMatchError, leaving the table
    unchanged, if two source rows match the same stored row.
    """
    base = table.commit_of()
    with prefer_adaptive_broadcasts(source.sparkSession):
        match_counts = materialize(_count_matches(table, base, source), "matched-keys")
    is_ambiguous, has_stored_duplicates = match_counts.selectExpr(
        "any(num_rows > 1)", "any(num_stored > 1)"
    ).first()
    if is_ambiguous:
        raise AmbiguousMatchError(
            table, match_counts.filter("num_rows > 1").drop("num_stored")
        )

    # Use lookup joins: new keys may be skewed in the source, and matched keys in the table.
    key = F.struct(
        *(F.col(name).cast(base.schema[name].dataType) for name in base.layout.key)
    )
    join_keys = {"_key": "_key"}
    update_keys = match_counts.select(key.alias("_key"), F.lit("update").alias(CHANGE))
    changes = lookup_join(
        source.withColumn("_key", key), update_keys, join_keys
    ).fillna({CHANGE: "insert"})
    if has_stored_duplicates:
        changes = materialize(changes, "changes")
        is_update = F.col(CHANGE) == "update"
        stored_keys = table.keys_of(base).select(key.alias("_key"))
        stored_row_changes = lookup_join(
            stored_keys, changes.filter(is_update), join_keys
        )
        changes = stored_row_changes.filter(is_update).unionByName(
            changes.filter(~is_update)
        )
    return table.commit_changes(base, changes, stamp)


def update_columns(
    table: VersionedTable,
    source: DataFrame,
    columns: Sequence[str],
    stamp: CommitMetadata = DEFAULT_COMMIT_METADATA,
) -> Commit:
    """Set ``columns`` of matched rows to the source's values, including nulls, without inserting.

    Raises AmbiguousMatchError, leaving the table unchanged, if two source rows match one stored row.
    """
    base = table.commit_of()
    _require_updatable(table, base, columns)
    _require_unambiguous_matches(table, base, source)
    join_condition = F.expr(base.layout.key_match("source", "stored"))
    select_exprs = [
        f"{'source' if n in columns else 'stored'}.`{n}`" for n in base.schema.names
    ]
    changes = (
        table.rows_of(base)
        .alias("stored")
        .join(source.alias("source"), join_condition)
        .selectExpr(*select_exprs, f"'update' AS {CHANGE}")
    )
    return table.commit_changes(base, changes, stamp)


def update_from_self(
    table: VersionedTable,
    values: Mapping[str, Column],
    where: Column | str | None = None,
    stamp: CommitMetadata = DEFAULT_COMMIT_METADATA,
) -> Commit:
    """Update all rows, or those matching ``where``, with expressions over their own columns.

    Equivalent to :func:`update_columns` with the table as its own source, but in one scan.
    Selected rows replace the stored ones by key, so this raises KeyViolationError, leaving the
    table unchanged, if ``where`` selects a row with a null or duplicate key.
    """
    base = table.commit_of()
    _require_updatable(table, base, list(values))
    df = table.rows_of(base)
    if where is not None:
        df = df.filter(where)
        _require_unique_stored_keys(table, base, df)
    return table.commit_changes(
        base, df.withColumns({**values, CHANGE: F.lit("update")}), stamp
    )


def filter_new_rows(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Return the source rows whose key is not in the table, or all rows if it does not exist yet.

    For an integer key, the source's key range is pushed down to the table scan. If keys increase
    over time, this avoids rereading historical rows.
    """
    if not table.exists() or not (base := table.commit_of()).num_rows:
        return source
    stored_keys = table.keys_of(base)
    leading_key = base.layout.key[0]
    if (
        isinstance(base.schema[leading_key].dataType, IntegralType)
        and not base.layout.null_is_key
    ):
        min_key, max_key = source.agg(F.min(leading_key), F.max(leading_key)).first()
        stored_keys = stored_keys.filter(F.col(leading_key).between(min_key, max_key))
    join_condition = F.expr(base.layout.key_match("source", "stored"))
    matched_keys = stored_keys.alias("stored").join(
        source.alias("source"), join_condition, "left_semi"
    )
    return source.alias("source").join(matched_keys, join_condition, "left_anti")


def append_new_rows(table: VersionedTable, source: DataFrame) -> None:
    """Append the rows from :func:`filter_new_rows`; no-op if the table exists and none are new."""
    if not table.exists():
        table.append(source)
        return
    base = table.commit_of()
    key = list(base.layout.key)
    # Compare only the keys, and cache the new ones so that Spark knows their size.
    with (
        prefer_adaptive_broadcasts(source.sparkSession),
        limit_task_size(source, table.keys_of(base)),
        cached(filter_new_rows(table, source.select(key).distinct())) as new_keys,
    ):
        if not new_keys.isEmpty():
            table.append(source.join(new_keys, key, "left_semi"))


def add_missing_columns(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Add a null column for each table column that is missing from ``source``."""
    missing_columns = [
        name for name in table.commit_of().schema.names if name not in source.columns
    ]
    return source.withColumns(dict.fromkeys(missing_columns, F.lit(None)))


def _is_newer_than_stored(order_by: Sequence[str]) -> Column:
    """Return whether a row from :func:`join_stored_rows` is unmatched or newer than its match."""
    source_fields = ", ".join(f"source.`{name}`" for name in order_by)
    stored_fields = ", ".join(f"stored.`{name}`" for name in order_by)
    return F.expr(
        f"stored IS NULL OR struct({source_fields}) > struct({stored_fields})"
    )


def _require_updatable(
    table: VersionedTable, base: Commit, columns: Sequence[str]
) -> None:
    invalid_columns = set(columns) - (set(base.schema.names) - set(base.layout.key))
    if invalid_columns:
        raise ValueError(
            f"{table.name} has no columns {sorted(invalid_columns)} outside its key"
        )


def _require_unique_stored_keys(
    table: VersionedTable, base: Commit, rows: DataFrame
) -> None:
    """Raise KeyViolationError unless each key in ``rows`` matches exactly one stored row."""
    key = F.struct(*base.layout.key).alias("key")
    affected_keys = (
        table.keys_of(base)
        .select(key)
        .join(rows.select(key).distinct(), "key", "left_semi")
    )
    if not base.layout.null_is_key:
        affected_keys = affected_keys.select("key.*")
    require_primary_key(affected_keys, affected_keys.columns)


def _count_matches(table: VersionedTable, base: Commit, source: DataFrame) -> DataFrame:
    """Count the source rows (``num_rows``) and stored rows (``num_stored``) per matched key."""
    key = base.layout.key
    join_condition = F.expr(base.layout.key_match("source", "stored"))
    source_counts = (
        source.groupBy(*key).agg(F.count("*").alias("num_rows")).alias("source")
    )
    stored_counts = (
        table.keys_of(base)
        .groupBy(*key)
        .agg(F.count("*").alias("num_stored"))
        .alias("stored")
    )
    # If the source has few keys, Spark applies the semi-join before aggregating the table.
    matched_counts = stored_counts.join(source_counts, join_condition, "left_semi")
    return source_counts.join(matched_counts, join_condition).select(
        "source.*", "num_stored"
    )


def _require_unambiguous_matches(
    table: VersionedTable, base: Commit, source: DataFrame
) -> None:
    counts = source.groupBy(*base.layout.key).agg(F.count("*").alias("num_rows"))
    duplicate_keys = counts.filter("num_rows > 1").alias("source")
    join_condition = F.expr(base.layout.key_match("source", "stored"))
    ambiguous_keys = duplicate_keys.join(
        table.keys_of(base).alias("stored"), join_condition
    ).select("source.*")
    if not ambiguous_keys.isEmpty():
        raise AmbiguousMatchError(table, ambiguous_keys.distinct())
