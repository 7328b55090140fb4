"""Bronze layer: raw listings as delivered, kept current by merging updates."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.operators import merge
from pricing_lake.operators.ordering import latest_per_key
from pricing_lake.plans.journal import Delivery, ingest_updates
from pricing_lake.schemas import ARRIVAL_ORDER, CHANGE_ORDER, LISTING_UPDATES
from pricing_lake.sources.commits import DEFAULT_COMMIT_METADATA, Commit, CommitMetadata
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable

logger = logging.getLogger(__name__)

# Maximum number of pending deliveries merged in one scan of the updates and the bronze keys.
DELIVERIES_PER_PASS = 24


def last_arrivals(updates: DataFrame) -> DataFrame:
    """Return the latest update for each listing by arrival order, regardless of event time."""
    return latest_per_key(updates, ["id"], ARRIVAL_ORDER)


def current_listings(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the state of bronze after all updates, without writing anything."""
    return merge.apply_latest_changes(listings, updates, ["id"], ARRIVAL_ORDER)


def with_null_order_columns(listings: DataFrame, order_by: Iterable[str]) -> DataFrame:
    """Add the ``order_by`` columns as nulls, which sort as older than any update."""
    null_columns = {
        name: F.lit(None).cast(LISTING_UPDATES[name].dataType) for name in order_by
    }
    return listings.withColumns(null_columns)


def load_bronze(
    lake: Lake, listings: DataFrame, loaded_at: datetime | None = None
) -> str:
    """Create bronze from the initial export if it does not exist, and return its SQL name."""
    lake.bronze.create_if_absent(listings, CommitMetadata(loaded_at))
    return lake.publish(lake.bronze)


def quarantine_null_ids(lake: Lake, updates: DataFrame) -> None:
    """Quarantine updates with a null id, skipping duplicates and rows already quarantined."""
    merge.append_new_rows(lake.quarantine, updates.filter("id IS NULL").distinct())


def merge_updates(
    lake: Lake,
    updates: DataFrame,
    metadata: CommitMetadata = DEFAULT_COMMIT_METADATA,
    known_matches: merge.KnownMatches | None = None,
) -> Commit:
    """Upsert each listing's latest update by arrival order into bronze, as one version."""
    return merge.upsert_unique(
        lake.bronze, last_arrivals(updates), metadata, known=known_matches
    )


def merge_deliveries(
    lake: Lake,
    updates: DataFrame,
    deliveries: Iterable[Delivery] | None = None,
    keep_newest: bool = False,
) -> None:
    """Commit one bronze version per batch with new rows, and quarantine rows with a null id.

    If ``deliveries`` is given, only those batches are merged, and empty ones still get a version.

    Each listing keeps the update with the greatest (batch_id, update_id), regardless of when its
    file arrived. With ``keep_newest``, it keeps the latest change by event time instead. Bronze
    then needs the ``CHANGE_ORDER`` columns, which :func:`with_null_order_columns` adds.
    """
    for ingested in ingest_updates(lake, updates, deliveries):
        quarantine_null_ids(lake, ingested.rows)
        source = ingested.rows if keep_newest else ingested.newest
        order_by = CHANGE_ORDER if keep_newest else ("update_id",)
        for batch_metadata in map(
            dict, batched(ingested.stamps.items(), DELIVERIES_PER_PASS)
        ):
            merge.upsert_batches(
                lake.bronze, source, "batch_id", batch_metadata, order_by, keep_newest
            )


def rejected_batches_table(lake: Lake) -> VersionedTable:
    """Return the table of ambiguous ids for batches rejected by :func:`merge_batches_strict`."""
    return lake.table("rejected_batches")


def merge_batches_strict(lake: Lake, updates: DataFrame) -> list[int]:
    """Merge each batch as delivered, with SQL MERGE semantics, and return the rejected batch ids.

    A batch in which two rows match one stored row is rejected entirely. Its ambiguous ids are
    recorded, and processing continues with the next batch.
    """
    rejected_table = rejected_batches_table(lake)
    rejected_batch_ids = []
    for ingested in ingest_updates(lake, updates, other_outlets=[rejected_table]):
        for batch_id, metadata in ingested.stamps.items():
            batch_id_lit = F.lit(batch_id).cast("bigint")
            try:
                merge.upsert(
                    lake.bronze,
                    ingested.rows.filter(F.col("batch_id") == batch_id_lit),
                    metadata,
                )
            except merge.AmbiguousMatchError as error:
                logger.warning("batch %d is rejected: %s", batch_id, error)
                rejected_table.append(
                    error.keys.select(batch_id_lit.alias("batch_id"), "*"), metadata
                )
                rejected_batch_ids.append(batch_id)
    return rejected_batch_ids


def merge_observed_prices(table: VersionedTable, labels: DataFrame) -> Commit:
    """Update only the price of each stored listing, using its latest observed price."""
    latest = latest_per_key(labels, ["listing_id"], ["observed_at", "label_id"])
    return merge.update_columns(
        table, latest.selectExpr("listing_id AS id", "price"), ["price"]
    )
