"""Versioned merge-on-read tables backed by plain Parquet directories.

Every write goes to a new directory and becomes visible only once its commit file exists::

    <table>/data/_write=<random>/_segment=2/<partition>=<value>/part-*.parquet
    <table>/commits/0000000002.json

A merge writes only the changed rows, which supersede their older versions at read time. When too
many superseded rows, small segments or changed keys accumulate, the commit compacts them into a
new segment. Data files are never deleted, so every version stays readable, and a failed write is
never visible to readers.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from pricing_lake.sources.commits import (
    CHANGE,
    DEFAULT_COMMIT_METADATA,
    SEGMENT,
    UNKEYED,
    VERSION,
    WRITE,
    Commit,
    TableLayout,
    Segment,
    CommitMetadata,
    as_utc,
)
from pricing_lake.sources.files import Folder
from pricing_lake.sources.limits import (
    prefer_adaptive_broadcasts,
    limit_codegen_method_size,
    limit_task_size,
)
from pricing_lake.sources.snapshots import (
    build_conform_exprs,
    exceeds_superseding_key_limit,
    read_keys,
    read_with_version_ranges,
    read_snapshot,
    scan_segments,
    snapshot_sql,
)

logger = logging.getLogger(__name__)

# Beyond these thresholds, read overhead outweighs the cost of compaction.
MAX_SEGMENTS = 100
MAX_SUPERSEDED_RATIO = 0.5

# Scan tasks read whole row groups, so these must be well below the input split size.
ROW_GROUP_BYTES = 4 << 20

MAX_ATTEMPTS = 5


class VersionNotFoundError(LookupError):
    """The table, or the requested version of it, does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed the version first. The write can be retried on top of it."""


def retry_on_conflict[**P, R](write: Callable[P, R]) -> Callable[P, R]:
    """Retry ``write`` on a commit conflict. It must re-read the table on each attempt."""

    @wraps(write)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return write(*args, **kwargs)
            except ConcurrentWriteError as error:
                logger.warning("%s; trying again", error)
        return write(*args, **kwargs)

    return wrapper


class VersionedTable:
    """A table with atomic commits and time travel.

    ``layout`` applies only when the table is created; an existing table keeps its stored layout.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: TableLayout = UNKEYED
    ):
        self.spark = spark
        self.location = location
        self.name = location.rpartition("/")[2]
        self.data_location = f"{location}/data"
        self.commit_folder = Folder(spark, f"{location}/commits")
        self._layout = layout
        self._latest_seen: Commit | None = None
        self._favours_readers = True

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [int(name.removesuffix(".json")) for name in self.commit_folder.names()]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest_seen is not None or self._has_version(0)

    def commit_of(self, version: int | None = None) -> Commit:
        """Return the commit for a version, by default the latest."""
        if not self.exists():
            raise VersionNotFoundError(f"there is no table at {self.location}")
        if version is None:
            return self._latest()
        if not self._has_version(version):
            raise VersionNotFoundError(f"{self.name} has no version {version}")
        return self._load(version)

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self._load(version) for version in self.versions()]

    def version_at(self, timestamp: datetime | str) -> int:
        """Return the highest version as of ``timestamp``, which must be within the history."""
        timestamp = as_utc(timestamp)
        commit_times = {
            commit.version: commit.committed_at for commit in self.commits()
        }
        if not commit_times or not min(commit_times.values()) <= timestamp <= max(
            commit_times.values()
        ):
            raise VersionNotFoundError(
                f"{timestamp} lies outside the history of {self.name}"
            )
        return max(
            version for version, time in commit_times.items() if time <= timestamp
        )

    def progress(self, name: str) -> int | None:
        """Return the position that a job last committed under ``name``, if any."""
        return self.commit_of().progress.get(name) if self.exists() else None

    def has_reached(self, name: str, position: int) -> bool:
        """Return whether the work at ``position`` is already committed."""
        last_position = self.progress(name)
        return last_position is not None and last_position >= position

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version's snapshot, by default the latest. Later commits do not affect it."""
        return self.rows_of(self.commit_of(version))

    def rows_of(self, commit: Commit) -> DataFrame:
        """Read the snapshot at ``commit``."""
        return read_snapshot(self.spark, self.data_location, commit)

    def keys_of(self, commit: Commit) -> DataFrame:
        """Read only the key columns, which is cheaper than selecting them from :meth:`rows_of`."""
        return read_keys(self.spark, self.data_location, commit)

    def lifespans_of(self, commit: Commit) -> DataFrame:
        """Read a commit's live and superseded rows, with the version range each is valid for."""
        return read_with_version_ranges(self.spark, self.data_location, commit)

    def view_sql(self, version: int | None = None) -> str:
        """Return a SQL query for a version's snapshot, by default the latest."""
        return snapshot_sql(self.spark, self.data_location, self.commit_of(version))

    def changes_between(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return each key's latest change in ``(from_version, to_version]``, with its change type.

        Only the segments written by those commits are read. Return None if any of them overwrote
        the whole table, because the deleted rows are then unknown.
        """
        commits = [
            self.commit_of(version)
            for version in range(from_version + 1, to_version + 1)
        ]
        if any(commit.operation == "REPLACE" for commit in commits):
            return None
        segments = [commit.written for commit in commits if commit.written]
        changes_commit = replace(self.commit_of(to_version), segments=segments)
        return read_snapshot(
            self.spark, self.data_location, changes_commit, as_changes=True
        )

    def create_if_absent(
        self, rows: DataFrame, metadata: CommitMetadata = DEFAULT_COMMIT_METADATA
    ) -> Commit:
        """Write ``rows`` as version 0 unless the table already exists."""
        return self.commit_of() if self.exists() else self._create(rows, metadata)

    def create_empty_if_absent(
        self, schema: StructType, metadata: CommitMetadata = DEFAULT_COMMIT_METADATA
    ) -> Commit:
        """Commit an empty version 0 unless the table already exists."""
        if self.exists():
            return self.commit_of()
        return self._record(
            Commit.before_first(schema, self._layout).followed_by("CREATE"), metadata
        )

    def create_or_replace(
        self, rows: DataFrame, metadata: CommitMetadata = DEFAULT_COMMIT_METADATA
    ) -> Commit:
        """Atomically overwrite the table with ``rows``, creating it if needed."""
        if not self.exists():
            return self._create(rows, metadata)
        schema = rows.schema.toNullable()
        empty_base = replace(self.commit_of(), schema=schema, segments=(), num_rows=0)
        return self.commit_changes(empty_base, _as_inserts(rows), metadata, "REPLACE")

    def append(
        self, rows: DataFrame, metadata: CommitMetadata = DEFAULT_COMMIT_METADATA
    ) -> Commit:
        """Append ``rows`` without checking for existing keys, creating the table if needed."""
        if not self.exists():
            return self._create(rows, metadata)
        return self.commit_changes(
            self.commit_of(), _as_inserts(rows), metadata, "APPEND"
        )

    def add_column(
        self,
        name: str,
        data_type: DataType,
        metadata: CommitMetadata = DEFAULT_COMMIT_METADATA,
    ) -> Commit:
        """Add a column that is null for all existing rows, without rewriting any data files."""
        base = self.commit_of()
        if name.lower() in map(str.lower, base.schema.names):
            raise ValueError(f"{self.name} already has a column {name}")
        schema = StructType([*base.schema, StructField(name, data_type)])
        return self._record(
            replace(base.followed_by("ADD COLUMN"), schema=schema), metadata
        )

    def add_column_if_absent(self, name: str, data_type: DataType) -> Commit:
        """Call :meth:`add_column` unless the column already exists."""
        base = self.commit_of()
        return base if name in base.schema.names else self.add_column(name, data_type)

    def compact(self) -> Commit:
        """Compact the table into a single segment, so that reads become a plain scan."""
        base = self.commit_of()
        if len(base.segments) <= 1:
            return base
        return self._record(
            self._rewritten(base.followed_by("COMPACT")), DEFAULT_COMMIT_METADATA
        )

    @contextmanager
    def rewriting_rarely(self) -> Iterator[None]:
        """Within the block, defer full compaction until over half of the rows are superseded.

        Otherwise, each large merge in a series would rewrite the table to avoid a read-time join.
        """
        previous, self._favours_readers = self._favours_readers, False
        try:
            yield
        finally:
            self._favours_readers = previous

    def commit_changes(
        self,
        base: Commit,
        changes_df: DataFrame,
        metadata: CommitMetadata = DEFAULT_COMMIT_METADATA,
        operation: str = "MERGE",
    ) -> Commit:
        """Commit rows tagged with a ``CHANGE`` type relative to ``base`` as the next version."""
        versioned_df = changes_df.withColumn(VERSION, F.lit(base.version + 1))
        return self.commit_series(base, versioned_df, [metadata], operation)

    def commit_series(
        self,
        base: Commit,
        changes_df: DataFrame,
        metadata_entries: Sequence[CommitMetadata],
        operation: str = "MERGE",
    ) -> Commit:
        """Commit one version per metadata entry after ``base``, and return the last commit.

        Each row carries its ``CHANGE`` type and target ``VERSION``. The data for all versions is
        written in one pass. The commit files are then created one at a time, so a crash between
        two of them leaves the table at a complete version.
        """
        versions = range(base.version + 1, base.version + 1 + len(metadata_entries))
        *earlier_segments, last_segment = self._write(changes_df, base, versions)
        for segment, metadata in zip(earlier_segments, metadata_entries):
            base = self._record(base.followed_by(operation, segment), metadata)
        pending = base.followed_by(operation, last_segment)
        if len(pending.segments) > MAX_SEGMENTS:
            pending = self._bundled(pending)
        compact_for_reads = self._favours_readers and exceeds_superseding_key_limit(
            pending
        )
        if pending.hidden_share > MAX_SUPERSEDED_RATIO or compact_for_reads:
            pending = self._rewritten(pending)
        return self._record(pending, metadata_entries[-1])

    def _create(self, rows: DataFrame, metadata: CommitMetadata) -> Commit:
        empty_base = Commit.before_first(rows.schema, self._layout)
        return self.commit_changes(empty_base, _as_inserts(rows), metadata, "CREATE")

    def _rewritten(self, pending: Commit) -> Commit:
        """Compact the live rows into one segment and return the updated pending commit."""
        live_df = _as_inserts(self.rows_of(pending)).withColumn(
            VERSION, F.lit(pending.version)
        )
        (compacted,) = self._write(live_df, pending, [pending.version])
        return replace(pending, segments=[compacted] if compacted.num_rows else [])

    def _bundled(self, pending: Commit) -> Commit:
        """Combine the smaller half of the delta segments into one, copying their rows unchanged."""
        base_segment, *deltas = pending.segments
        deltas.sort(key=lambda segment: segment.num_rows)
        midpoint = len(deltas) // 2 + 1
        small_deltas_df = scan_segments(
            self.spark, self.data_location, pending.schema, deltas[:midpoint]
        )
        (compacted,) = self._write(small_deltas_df, pending, [pending.version])
        return replace(pending, segments=[base_segment, *deltas[midpoint:], compacted])

    def _write(
        self, changes_df: DataFrame, commit: Commit, versions: Sequence[int]
    ) -> list[Segment]:
        """Write one new segment per version, collecting change metrics in the same pass."""
        root = f"{WRITE}={uuid.uuid4().hex}"
        segment_dirs = {version: f"{root}/{SEGMENT}={version}" for version in versions}
        columns = commit.schema.names
        partition_cols = commit.layout.partition_by
        metadata_exprs = (CHANGE, f"bigint({VERSION}) AS {VERSION}")
        df = changes_df.selectExpr(
            *build_conform_exprs(commit.schema, columns), *metadata_exprs
        )
        if len(versions) == 1:
            output_dir, segment_expr = segment_dirs[versions[0]], str(versions[0])
        else:
            output_dir, segment_expr, partition_cols = (
                root,
                SEGMENT,
                [SEGMENT, *partition_cols],
            )
            # Without rebalancing, every task would write a small file to every partition directory.
            df = df.withColumn(SEGMENT, F.col(VERSION)).hint(
                "rebalance", *partition_cols
            )
        observation = Observation()
        metric_exprs = (
            _aggregate_change_metrics(commit, f"{segment_expr} = {v}").alias(str(v))
            for v in versions
        )
        writer = df.observe(observation, *metric_exprs).write.partitionBy(
            *partition_cols
        )
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        spark = df.sparkSession
        with (
            prefer_adaptive_broadcasts(spark),
            limit_codegen_method_size(spark),
            limit_task_size(df),
        ):
            writer.parquet(f"{self.data_location}/{output_dir}")
        metrics = observation.get
        return [
            Segment(segment_dirs[v], v, columns, *metrics[str(v)]) for v in versions
        ]

    def _record(self, pending: Commit, metadata: CommitMetadata) -> Commit:
        commit = pending.stamped(metadata)
        try:
            self.commit_folder.create(
                _commit_file_name(commit.version), commit.to_json()
            )
        except FileExistsError as error:
            message = (
                f"another writer committed version {commit.version} of {self.name}"
            )
            raise ConcurrentWriteError(message) from error
        logger.info(
            "%s version %d: %s, %d rows",
            self.name,
            commit.version,
            commit.operation,
            commit.num_rows,
        )
        return commit

    def _latest(self) -> Commit:
        """Find the latest commit by exponential search over contiguous versions, with no listing."""
        last_seen = self._latest_seen or self._load(0)
        version, step = last_seen.version, 1
        while step:
            if self._has_version(version + step):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._latest_seen = latest = (
            last_seen if version == last_seen.version else self._load(version)
        )
        return latest

    def _has_version(self, version: int) -> bool:
        return self.commit_folder.has(_commit_file_name(version))

    def _load(self, version: int) -> Commit:
        return Commit.from_json(self.commit_folder.read(_commit_file_name(version)))


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _as_inserts(rows: DataFrame) -> DataFrame:
    return rows.withColumn(CHANGE, F.lit("insert"))


def _aggregate_change_metrics(commit: Commit, condition: str) -> Column:
    """Aggregate insert, update and delete counts and key bytes for rows matching ``condition``."""
    change_types = ("insert", "update", "delete")
    counts = [
        f"count_if({condition} AND {CHANGE} = '{change_type}')"
        for change_type in change_types
    ]
    # A broadcast row uses eight bytes for each key column, for its version and for its null bitmap.
    key = commit.layout.key
    size_exprs = [str(8 * (len(key) + 2))] + [
        f"nvl(octet_length(string(`{name}`)), 0)"
        for name in key
        if not isinstance(commit.schema[name].dataType, NumericType)
    ]
    key_bytes = f"nvl(sum(if({condition}, {' + '.join(size_exprs)}, 0)), 0)"
    return F.expr(f"struct({', '.join(counts)}, {key_bytes})")
