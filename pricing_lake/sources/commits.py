"""JSON commit records that list the Parquet directories in each table version."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql.types import StructType

# Metadata columns for each row's change type ('insert', 'update' or 'delete') and commit version.
CHANGE = "_change"
VERSION = "_version"
# The two directory levels above a table's own partitions.
WRITE = "_write"
SEGMENT = "_segment"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention for all lake timestamps."""
    return as_utc(datetime.now(UTC))


def as_utc(instant: datetime | str) -> datetime:
    """Convert a datetime or ISO string to naive UTC. Naive inputs are assumed to be UTC."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    return instant.astimezone(UTC).replace(tzinfo=None) if instant.tzinfo else instant


@dataclass(frozen=True)
class TableLayout:
    """A table's key and partition columns.

    By default, null keys never match, as in a SQL join. With ``null_is_key``, keys are compared
    using null-safe equality, as in a GROUP BY.
    """

    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    null_is_key: bool = False
    description: str = ""

    def key_match(self, left: str, right: str) -> str:
        """Build the SQL condition that joins two table aliases on the key columns."""
        if not self.key:
            raise ValueError("the table has no key to match rows by")
        operator = "<=>" if self.null_is_key else "="
        return " AND ".join(
            f"{left}.`{name}` {operator} {right}.`{name}`" for name in self.key
        )


UNKEYED = TableLayout()


@dataclass(frozen=True)
class CommitMetadata:
    """The timestamp (now by default) and progress markers that a job records with a commit.

    Progress is committed together with the data, so a restarted job can safely resume from it.
    """

    at: datetime | None = None
    progress: Mapping[str, int] = field(default_factory=dict)

    def reaching(self, name: str, position: int) -> CommitMetadata:
        """Return a copy with the progress marker ``name`` set to ``position``."""
        return CommitMetadata(self.at, {**self.progress, name: position})


DEFAULT_COMMIT_METADATA = CommitMetadata()


@dataclass(frozen=True)
class Segment:
    """An immutable directory of Parquet files written by a single commit.

    ``key_bytes`` is the measured broadcast size of all row keys in the segment.
    """

    folder: str
    version: int
    columns: Sequence[str]
    num_inserted: int
    num_updated: int
    num_deleted: int
    key_bytes: int = 0

    @property
    def num_superseded(self) -> int:
        """Number of rows in earlier segments that this segment updates or deletes."""
        return self.num_updated + self.num_deleted

    @property
    def num_rows(self) -> int:
        """Number of stored rows, including tombstones."""
        return self.num_inserted + self.num_superseded


@dataclass(frozen=True)
class Commit:
    """A table version: the metadata needed to read it and the operation that produced it."""

    version: int
    committed_at: datetime
    operation: str
    schema: StructType
    layout: TableLayout
    segments: Sequence[Segment]
    written: Segment | None
    num_rows: int
    progress: Mapping[str, int]

    @classmethod
    def before_first(cls, schema: StructType, layout: TableLayout) -> Commit:
        """Return the empty base state that precedes version 0."""
        return cls(
            version=-1,
            committed_at=utc_now(),
            operation="",
            schema=schema.toNullable(),
            layout=layout,
            segments=(),
            written=None,
            num_rows=0,
            progress={},
        )

    @property
    def has_deletions(self) -> bool:
        """Whether any segment contains tombstones."""
        return any(segment.num_deleted for segment in self.segments)

    @property
    def hidden_share(self) -> float:
        """Fraction of stored rows that readers must skip (superseded rows and tombstones)."""
        num_stored = sum(segment.num_rows for segment in self.segments)
        return 1 - self.num_rows / num_stored if num_stored else 0.0

    def followed_by(self, operation: str, segment: Segment | None = None) -> Commit:
        """Return the next commit, applying ``segment`` and dropping fully superseded segments."""
        commit = replace(
            self, version=self.version + 1, operation=operation, written=None
        )
        if segment is None or not segment.num_rows:
            return commit
        retained = self.segments if segment.num_superseded < self.num_rows else ()
        num_rows = self.num_rows + segment.num_inserted - segment.num_deleted
        return replace(
            commit, segments=[*retained, segment], written=segment, num_rows=num_rows
        )

    def stamped(self, metadata: CommitMetadata) -> Commit:
        """Return a copy with the timestamp from ``metadata`` and its progress markers merged in."""
        progress = {**self.progress, **metadata.progress}
        return replace(
            self, committed_at=as_utc(metadata.at or utc_now()), progress=progress
        )

    def to_json(self) -> str:
        """Serialize the commit as single-line JSON that Spark can read as a row."""
        encoded = {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
        }
        return json.dumps(vars(self) | encoded, default=asdict)

    @classmethod
    def from_json(cls, text: str) -> Commit:
        """Deserialize a commit produced by :meth:`to_json`."""
        record = json.loads(text)
        parsed = {
            "committed_at": as_utc(record["committed_at"]),
            "schema": StructType.fromJson(record["schema"]),
            "layout": TableLayout(**record["layout"]),
            "segments": [Segment(**segment) for segment in record["segments"]],
            "written": record["written"] and Segment(**record["written"]),
        }
        return cls(**record | parsed)
