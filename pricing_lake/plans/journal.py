"""The update journal, which batch jobs use to find the updates not yet merged into bronze.

Each run appends new updates to the journal, then merges them into bronze batch by batch. Files can
therefore arrive late, as partial batches or out of order without being skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.operators.merge import append_new_rows
from pricing_lake.schemas import ARRIVAL_ORDER
from pricing_lake.sources.commits import CHANGE, CommitMetadata
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable

# Bronze's progress markers: the journal version and batch id of the last merge, the highest batch
# id seen, and the number of batch merges so far.
JOURNAL_VERSION = "journal_version"
LAST_BATCH = "last_batch"
HIGHEST_BATCH = "highest_batch"
STEP = "step"

# The id of each rolled-back batch is stored in a progress marker with this prefix.
ROLLED_BACK_BATCH_PREFIX = "withdrawn_batch:"


class Delivery(NamedTuple):
    """A delivery log entry. If set, ``landed_at`` is used as the batch's commit timestamp."""

    batch_id: int
    landed_at: datetime | None = None


class PendingUpdates(NamedTuple):
    """The updates from one journal version that are not yet merged into bronze.

    ``stamps`` maps batch ids to commit metadata in merge order, and ``filled`` holds the ids of
    non-empty batches. ``newest`` excludes the ``rows`` superseded, in (batch_id, update_id) order,
    by an update from an earlier journal version.
    """

    stamps: dict[int, CommitMetadata]
    filled: set[int]
    rows: DataFrame
    newest: DataFrame

    def newest_of(self, batch_id: int) -> DataFrame:
        """Filter ``newest`` to one batch. For an empty batch, Spark plans no scan or join."""
        rows = self.newest.filter(F.col("batch_id") == batch_id)
        return rows if batch_id in self.filled else rows.limit(0)


def parse_delivery_log(delivery_log: DataFrame) -> list[Delivery]:
    """Return the delivery log entries, sorted by batch id."""
    return sorted(
        Delivery(*row) for row in delivery_log.select(*Delivery._fields).collect()
    )


def get_rolled_back_batches(lake: Lake) -> list[int]:
    """Return the ids of the batches rolled back from bronze."""
    progress = lake.bronze.commit_of().progress
    return [
        batch_id
        for name, batch_id in progress.items()
        if name.startswith(ROLLED_BACK_BATCH_PREFIX)
    ]


def exclude_rolled_back_batches(lake: Lake, updates: DataFrame) -> DataFrame:
    """Filter out updates that belong to a rolled-back batch."""
    return updates.filter(~F.col("batch_id").isin(get_rolled_back_batches(lake)))


def ingest_updates(
    lake: Lake,
    updates: DataFrame,
    deliveries: Iterable[Delivery] | None = None,
    other_outlets: Sequence[VersionedTable] = (),
) -> list[PendingUpdates]:
    """Append new updates to the journal, and return all updates that are not yet merged.

    This includes updates left by an interrupted run. Given a delivery log, updates are deferred
    until their batch is listed, and new empty batches also get commit metadata. A batch counts as
    processed if any sink in ``other_outlets`` has checkpointed it.
    """
    landing_times = dict(deliveries or ())
    if deliveries is not None:
        updates = updates.filter(F.col("batch_id").isin(list(landing_times)))
    append_new_rows(lake.journal, updates)

    checkpoint = max(map(_get_checkpoint, (lake.bronze, *other_outlets)))
    versions = range(checkpoint[0], lake.journal.commit_of().version + 1)
    updates_by_version = {
        v: exclude_rolled_back_batches(lake, lake.journal.changes_between(v - 1, v))
        for v in versions
    }
    if math.isfinite(checkpoint[1]):
        updates_by_version[checkpoint[0]] = updates_by_version[checkpoint[0]].filter(
            F.col("batch_id") > checkpoint[1]
        )
    nonempty_batches = {
        v: set(_collect_batch_ids(updates_by_version[v])) for v in versions
    }

    progress = lake.bronze.commit_of().progress
    max_batch_id = progress.get(HIGHEST_BATCH, checkpoint[1])
    new_batches = {batch_id for batch_id in landing_times if batch_id > max_batch_id}
    empty_batches = new_batches.difference(*nonempty_batches.values())
    pending_batches = {
        **nonempty_batches,
        versions[-1]: nonempty_batches[versions[-1]] | empty_batches,
    }

    pending_updates = []
    step_counter = count(progress.get(STEP, 0) + 1)
    for version in filter(pending_batches.get, versions):
        metadata_by_batch = {}
        for batch_id in sorted(pending_batches[version]):
            # Commit late-arriving rows at the current time to keep the history chronological.
            commit_time = (
                landing_times.get(batch_id) if batch_id > max_batch_id else None
            )
            max_batch_id = max(max_batch_id, batch_id)
            markers = {
                JOURNAL_VERSION: version,
                LAST_BATCH: batch_id,
                HIGHEST_BATCH: max_batch_id,
            }
            metadata_by_batch[batch_id] = CommitMetadata(commit_time, markers).reaching(
                STEP, next(step_counter)
            )
        rows = (
            updates_by_version[version]
            .filter(F.col("batch_id") >= min(metadata_by_batch))
            .drop(CHANGE)
        )
        latest_rows = _drop_superseded_updates(
            lake, rows, version, min(metadata_by_batch)
        )
        pending_updates.append(
            PendingUpdates(
                metadata_by_batch, nonempty_batches[version], rows, latest_rows
            )
        )
    return pending_updates


def _get_checkpoint(table: VersionedTable) -> tuple[int, float]:
    """Return the last journal version and batch id recorded in the table's progress markers."""
    progress = table.commit_of().progress if table.exists() else {}
    return progress.get(JOURNAL_VERSION, 0), progress.get(LAST_BATCH, -math.inf)


def _collect_batch_ids(updates: DataFrame) -> list[int]:
    return [row.batch_id for row in updates.select("batch_id").distinct().collect()]


def _drop_superseded_updates(
    lake: Lake, updates: DataFrame, version: int, min_batch_id: int
) -> DataFrame:
    if version == 0:
        return updates
    sort_key = F.struct(*ARRIVAL_ORDER)
    # When batches arrive in order, Parquet statistics let Spark skip every earlier file.
    prior_updates = (
        exclude_rolled_back_batches(lake, lake.journal.read(version - 1))
        .filter(F.col("batch_id") >= min_batch_id)
        .groupBy(F.col("id").alias("rival_id"))
        .agg(F.max(sort_key).alias("rival"))
    )
    return updates.join(
        prior_updates,
        (F.col("id") == F.col("rival_id")) & (sort_key < F.col("rival")),
        "anti",
    )
