"""Streaming upserts into the listing tables as update files arrive.

Each row stores the ordering columns of the update that produced it. An incoming row replaces it
only if it is newer by those columns, so the result does not depend on file order or batching, and
rows may arrive arbitrarily late. Each table is seeded from the initial export. If a batch job has
already created the table, its rows are treated as older than every streamed update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.models.price_model import PriceModel
from pricing_lake.operators.merge import add_missing_columns, upsert_unique
from pricing_lake.operators.ordering import latest_per_key
from pricing_lake.plans.bronze import (
    last_arrivals,
    with_null_order_columns,
    quarantine_null_ids,
)
from pricing_lake.plans.features import LISTING_FEATURES, publish_listing_features
from pricing_lake.plans.gold import refresh_gold
from pricing_lake.plans.silver import score_unscored, to_silver
from pricing_lake.schemas import ARRIVAL_ORDER, CHANGE_ORDER, FEATURES, LISTING_UPDATES
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.limits import repartition_micro_batch
from pricing_lake.sources.versioned_table import VersionedTable
from pricing_lake.streaming.runner import StreamSource, MicroBatch, start_stream


def stream_into_bronze(
    lake: Lake, listings: DataFrame, source: StreamSource
) -> StreamingQuery:
    """Upsert incoming updates into bronze, and quarantine those with a null id."""
    lake.bronze.create_if_absent(with_null_order_columns(listings, ARRIVAL_ORDER))
    _add_ordering_columns(lake.bronze, ARRIVAL_ORDER)

    def process_batch(batch: MicroBatch) -> None:
        quarantine_null_ids(lake, batch.rows)
        if batch.is_new_to(lake.bronze):
            latest_df = last_arrivals(_repartition_updates(batch))
            upsert_unique(lake.bronze, latest_df, batch.stamp, newer_by=ARRIVAL_ORDER)
        lake.publish(lake.bronze)

    return start_stream(
        lake, "bronze", source, source.read(lake.spark, LISTING_UPDATES), process_batch
    )


def stream_into_silver(
    lake: Lake,
    listings: DataFrame,
    source: StreamSource,
    model: PriceModel,
    with_gold: bool = False,
) -> StreamingQuery:
    """Score incoming updates and upsert them into silver; ``with_gold`` also refreshes gold."""
    lake.silver.create_if_absent(
        to_silver(with_null_order_columns(listings, ARRIVAL_ORDER), model)
    )
    score_unscored(lake, model)
    _add_ordering_columns(lake.silver, ARRIVAL_ORDER)
    if with_gold:
        refresh_gold(lake)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.silver):
            scored_df = to_silver(last_arrivals(_repartition_updates(batch)), model)
            upsert_unique(lake.silver, scored_df, batch.stamp, newer_by=ARRIVAL_ORDER)
        lake.publish(lake.silver)
        if with_gold:
            refresh_gold(lake)
            lake.publish(lake.gold)

    return start_stream(
        lake, "silver", source, source.read(lake.spark, LISTING_UPDATES), process_batch
    )


def stream_into_features(
    store: FeatureStore, listings: DataFrame, source: StreamSource
) -> StreamingQuery:
    """Upsert each listing's latest features by event time, regardless of arrival order."""
    table = store.table(LISTING_FEATURES)
    if not table.exists():
        initial_df = to_silver(listings).selectExpr("id", *FEATURES)
        publish_listing_features(
            store, with_null_order_columns(initial_df, CHANGE_ORDER)
        )
    _add_ordering_columns(table, CHANGE_ORDER)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            latest_df = to_silver(
                latest_per_key(_repartition_updates(batch), ["id"], CHANGE_ORDER)
            )
            aligned_df = add_missing_columns(table, latest_df)
            upsert_unique(table, aligned_df, batch.stamp, newer_by=CHANGE_ORDER)
        store.lake.publish(table)

    updates_df = source.read(store.lake.spark, LISTING_UPDATES)
    return start_stream(store.lake, "features", source, updates_df, process_batch)


def _repartition_updates(batch: MicroBatch) -> DataFrame:
    """Repartition updates ahead of deduplication, which first sorts full rows per partition."""
    return repartition_micro_batch(batch.rows, "update_id")


def _add_ordering_columns(table: VersionedTable, order_by: Sequence[str]) -> None:
    for name in order_by:
        table.add_column_if_absent(name, LISTING_UPDATES[name].dataType)
