"""Read a commit's snapshot as a DataFrame or as a SQL view definition.

Both forms use one scan of the version's segments and one anti-join that drops rows superseded by a
later write to the same key. A small set of superseding keys is broadcast to avoid shuffling the
stored rows. A version with no superseded rows needs no join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricing_lake.functions.values import text_sql
from pricing_lake.schemas import BIGINT, STRING, struct_of
from pricing_lake.sources.commits import CHANGE, VERSION, Commit, Segment
from pricing_lake.sources.limits import get_session_shuffle_partitions

MAX_LATER_KEY_BYTES = 64 << 20
# A broadcast hash table takes about four times as much memory as its keys.
MAX_BROADCAST_KEY_BYTES = 12 << 20
# In a shuffled read, each task holds its keys twice: for the aggregation and for the hash join.
MAX_TASK_KEY_BYTES = 4 << 20

# The version that replaced or deleted a stored row, or null.
HIDDEN_BY = "_hidden_by"

_METADATA_SCHEMA = struct_of(**{CHANGE: STRING, VERSION: BIGINT})


def read_snapshot(
    spark: SparkSession, data_location: str, commit: Commit, as_changes: bool = False
) -> DataFrame:
    """Read a commit's snapshot. ``as_changes`` includes tombstones and the ``CHANGE`` column."""
    relations = {"stored": commit.segments, "later": _get_superseding_segments(commit)}
    scans = {
        name: scan_segments(spark, data_location, commit.schema, segments)
        for name, segments in relations.items()
        if segments
    }
    superseding_sql = _repartition_sql(spark, commit, "{later}")
    return spark.sql(
        _live_rows_sql(commit, "{stored}", superseding_sql, as_changes), **scans
    )


def extends_commit(commit: Commit, base: Commit) -> bool:
    """Return whether ``commit`` only appends segments to ``base``, so one read can serve both."""
    prefix = list(commit.segments[: len(base.segments)])
    superseding = [
        segment for segment in _get_superseding_segments(commit) if segment in prefix
    ]
    appended = commit.segments[len(prefix) :]
    all_newer = all(segment.version > base.version for segment in appended)
    return (
        prefix == list(base.segments)
        and superseding == _get_superseding_segments(base)
        and all_newer
    )


def read_with_version_ranges(
    spark: SparkSession, data_location: str, commit: Commit
) -> DataFrame:
    """Read a commit's live and superseded rows, with ``VERSION`` and ``HIDDEN_BY`` columns."""
    null_version = F.lit(None).cast("bigint")
    if not commit.segments:
        empty_df = read_snapshot(spark, data_location, commit)
        return empty_df.withColumns({VERSION: null_version, HIDDEN_BY: null_version})
    df = scan_segments(spark, data_location, commit.schema, commit.segments)
    df = df.filter(f"{CHANGE} != 'delete'").alias("stored")
    superseded_by = null_version
    if superseding := _get_superseding_segments(commit):
        superseding_df = scan_segments(spark, data_location, commit.schema, superseding)
        key_versions_df = (
            spark.sql(
                f"SELECT * FROM {_repartition_sql(spark, commit, '{later}')}",
                later=superseding_df,
            )
            .groupBy(*(f"`{name}`" for name in commit.layout.key))
            .agg(F.collect_set(VERSION).alias("_rewrites"))
            .hint(_choose_join_hint(commit))
        )
        join_condition = F.expr(commit.layout.key_match("stored", "later"))
        df = df.join(key_versions_df.alias("later"), join_condition, "left")
        superseded_by = F.array_min(
            F.filter("_rewrites", lambda version: version > F.col(VERSION))
        )
    columns = (f"stored.`{name}`" for name in commit.schema.names)
    return df.select(*columns, VERSION, superseded_by.alias(HIDDEN_BY))


def is_live_in(version: int | Column) -> Column:
    """Return a predicate for rows of :func:`read_with_version_ranges` live in ``version``."""
    not_superseded = F.col(HIDDEN_BY).isNull() | (F.col(HIDDEN_BY) > version)
    return (F.col(VERSION) <= version) & not_superseded


def read_keys(spark: SparkSession, data_location: str, commit: Commit) -> DataFrame:
    """Read the key columns of a commit's snapshot.

    Updates never change a key, so unless rows were deleted, reading the originally inserted keys
    is enough and avoids a join.
    """
    if commit.has_deletions or not commit.segments:
        return read_snapshot(spark, data_location, commit).select(*commit.layout.key)
    base_segment, *deltas = commit.segments
    insert_segments = [
        base_segment,
        *(segment for segment in deltas if segment.num_inserted),
    ]
    return (
        scan_segments(spark, data_location, commit.schema, insert_segments)
        .filter(f"{VERSION} = {base_segment.version} OR {CHANGE} = 'insert'")
        .select(*commit.layout.key)
    )


def scan_segments(
    spark: SparkSession,
    data_location: str,
    schema: StructType,
    segments: Sequence[Segment],
) -> DataFrame:
    """Read all rows in ``segments``, including superseded ones, with ``CHANGE`` and ``VERSION``."""
    # Without an explicit schema, a boolean partition column would be inferred as a string.
    reader = spark.read.schema(StructType([*schema, *_METADATA_SCHEMA]))
    paths = [f"{data_location}/{segment.folder}" for segment in segments]
    return reader.option("basePath", data_location).parquet(*paths)


def snapshot_sql(spark: SparkSession, data_location: str, commit: Commit) -> str:
    """Build a snapshot query that any Spark session can run without this library."""

    def build_scan_sql(segments: Sequence[Segment]) -> str:
        # SQL cannot declare a file schema, so only segments with the same columns share a scan.
        dirs_by_columns = defaultdict(list)
        for segment in segments:
            dirs_by_columns[tuple(segment.columns)].append(segment.folder)
        selects = [
            f"SELECT {', '.join(build_conform_exprs(commit.schema, columns))}, {CHANGE}, {VERSION}"
            f" FROM parquet.`{data_location}/{{{','.join(names)}}}`"
            f" WITH (basePath = {text_sql(data_location)})"
            for columns, names in dirs_by_columns.items()
        ]
        return f"({' UNION ALL '.join(selects)})"

    superseding_sql = _repartition_sql(
        spark, commit, build_scan_sql(_get_superseding_segments(commit))
    )
    return _live_rows_sql(commit, build_scan_sql(commit.segments), superseding_sql)


def build_conform_exprs(schema: StructType, present: Sequence[str]) -> list[str]:
    """Build a SQL cast for each column of ``schema``, using null for those not in ``present``."""
    quoted_columns = {name: f"`{name}`" for name in present}
    return [
        f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]


def exceeds_superseding_key_limit(commit: Commit) -> bool:
    """Return whether the set of superseding keys is too large to join on every read."""
    return _sum_superseding_key_bytes(commit) > MAX_LATER_KEY_BYTES


def _sum_superseding_key_bytes(commit: Commit) -> int:
    return sum(segment.key_bytes for segment in _get_superseding_segments(commit))


def _choose_join_hint(commit: Commit) -> str:
    """Choose a broadcast or shuffle hash join. Both avoid sorting the stored rows."""
    return (
        "BROADCAST"
        if _sum_superseding_key_bytes(commit) <= MAX_BROADCAST_KEY_BYTES
        else "SHUFFLE_HASH"
    )


def _repartition_sql(spark: SparkSession, commit: Commit, later: str) -> str:
    """Repartition the keys and versions of ``later`` if the session has too few shuffle partitions.

    Reads run under the caller's configuration, so the partition count must be part of the query.
    """
    num_partitions = math.ceil(_sum_superseding_key_bytes(commit) / MAX_TASK_KEY_BYTES)
    if _choose_join_hint(
        commit
    ) == "BROADCAST" or num_partitions <= get_session_shuffle_partitions(spark):
        return later
    key = _quote_columns(commit.layout.key)
    return f"(SELECT /*+ REPARTITION({num_partitions}, {key}) */ {key}, {VERSION} FROM {later})"


def _get_superseding_segments(commit: Commit) -> list[Segment]:
    """Return the segments whose keys may supersede a row or tombstone in an earlier segment."""
    deltas = commit.segments[1:]
    return [
        segment for segment in deltas if segment.num_superseded or commit.has_deletions
    ]


def _live_rows_sql(
    commit: Commit, stored: str, later: str, as_changes: bool = False
) -> str:
    """Build a query for the rows of ``stored`` whose key has no higher version in ``later``."""
    schema = (
        StructType([*commit.schema, _METADATA_SCHEMA[CHANGE]])
        if as_changes
        else commit.schema
    )
    if not commit.segments:
        return (
            f"SELECT {', '.join(build_conform_exprs(schema, present=()))} WHERE false"
        )
    hint = (
        f"/*+ {_choose_join_hint(commit)}(later) */ "
        if _get_superseding_segments(commit)
        else ""
    )
    query = f"SELECT {hint}{_quote_columns(schema.names)} FROM {stored} stored"
    if _get_superseding_segments(commit):
        key = _quote_columns(commit.layout.key)
        query += f"""
            ANTI JOIN (SELECT {key}, max({VERSION}) _newest FROM {later} GROUP BY {key}) later
            ON {commit.layout.key_match("stored", "later")} AND {VERSION} < _newest"""
    if commit.has_deletions and not as_changes:
        query += f" WHERE {CHANGE} != 'delete'"
    return query


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
