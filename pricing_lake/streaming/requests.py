"""Streaming price predictions for scoring requests that identify a listing by key."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.models.registry import LoadedModel
from pricing_lake.operators.merge import filter_new_rows
from pricing_lake.plans.features import score_keys
from pricing_lake.schemas import (
    BIGINT,
    BOOLEAN,
    FLOAT,
    SCORE_REQUESTS,
    TIMESTAMP,
    struct_of,
)
from pricing_lake.sources.commits import TableLayout
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable
from pricing_lake.streaming.runner import StreamSource, MicroBatch, start_stream

PREDICTIONS_SCHEMA = struct_of(
    request_id=BIGINT,
    listing_id=BIGINT,
    requested_at=TIMESTAMP,
    found=BOOLEAN,
    prediction=FLOAT,
)


def predictions_table(lake: Lake) -> VersionedTable:
    """Return the table that holds one predicted price per request."""
    return lake.table("score_answers", TableLayout(key=("request_id",)))


def stream_predictions(
    lake: Lake, source: StreamSource, model: LoadedModel
) -> StreamingQuery:
    """Look up features and score each request once, even if it is late or duplicated.

    Requests are deduplicated against the predictions table, so the stream is stateless.
    """
    store = FeatureStore(lake)
    table = predictions_table(lake)
    table.create_empty_if_absent(PREDICTIONS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            new_requests_df = filter_new_rows(table, batch.rows.distinct())
            table.append(
                score_keys(store, model, new_requests_df, found="found"), batch.stamp
            )

    requests_df = source.read(lake.spark, SCORE_REQUESTS).drop("model_uri")
    return start_stream(lake, "answers", source, requests_df, process_batch)
