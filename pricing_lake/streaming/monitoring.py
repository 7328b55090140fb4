"""Streaming daily metrics. Each row counts once toward its event date, however late it arrives."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from pricing_lake.functions.values import finite, is_finite
from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.scoring import prediction
from pricing_lake.operators.lookup import lookup_join, compute_per_distinct_key
from pricing_lake.operators.merge import upsert_unique
from pricing_lake.schemas import (
    BIGINT,
    DOUBLE,
    FEATURES,
    LISTING_UPDATES,
    PRICE_LABELS,
    struct_of,
)
from pricing_lake.sources.commits import TableLayout
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable
from pricing_lake.streaming.runner import StreamSource, MicroBatch, start_stream

_ACTIVITY_KEY = ("change_date", "neighbourhood_cleansed")

# Store sums instead of means, because sums are additive across micro-batches.
_ERROR_SUMS_SCHEMA = struct_of(
    observed_date=DateType(),
    num_labels=BIGINT,
    sum_price=DOUBLE,
    sum_prediction=DOUBLE,
    sum_absolute_error=DOUBLE,
    sum_squared_error=DOUBLE,
)


def activity_table(lake: Lake) -> VersionedTable:
    """Return the table of listing update counts and price statistics per day and neighbourhood."""
    return lake.table(
        "update_activity", TableLayout(key=_ACTIVITY_KEY, null_is_key=True)
    )


def stream_activity(lake: Lake, source: StreamSource) -> StreamingQuery:
    """Aggregate incoming updates, upserting the totals that each micro-batch changes."""
    totals_df = (
        source.read(lake.spark, LISTING_UPDATES)
        .select(
            "update_id",
            F.col("changed_at").cast("date").alias("change_date"),
            "neighbourhood_cleansed",
            finite("price").alias("price"),
        )
        .transform(_deduplicate_stream, "update_id")
        .groupBy(*_ACTIVITY_KEY)
        .agg(
            F.count("*").alias("num_updates"),
            F.count("price").alias("num_priced"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
        )
    )
    table = activity_table(lake)
    table.create_empty_if_absent(totals_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.require_sole_writer_of(table)
        with batch.computed() as changed_df:
            if batch.is_new_to(table):
                upsert_unique(table, changed_df, batch.stamp)

    return start_stream(
        lake, "activity", source, totals_df, process_batch, output_mode="update"
    )


def stream_model_errors(
    lake: Lake, source: StreamSource, silver_df: DataFrame, model: PriceModel
) -> StreamingQuery:
    """Accumulate daily prediction errors from incoming price labels for known listings."""
    table = _error_table(lake)
    table.create_empty_if_absent(_ERROR_SUMS_SCHEMA)
    features_df = silver_df.selectExpr("id", "true AS found", *FEATURES)

    def score_listings(keys_df: DataFrame) -> DataFrame:
        matched_df = lookup_join(keys_df, features_df, {"listing_id": "id"}).filter(
            "found"
        )
        return matched_df.select(
            "listing_id", "found", prediction(model, matched_df).alias("prediction")
        )

    def accumulate_errors(labels_df: DataFrame) -> DataFrame:
        scored_df = compute_per_distinct_key(
            labels_df, ["listing_id"], score_listings
        ).filter("found")
        errors_df = scored_df.selectExpr(
            "CAST(observed_at AS date)",
            "1L",
            "price",
            "prediction",
            "abs(price - prediction)",
            "pow(price - prediction, 2)",
        )
        date_col, *sum_cols = _ERROR_SUMS_SCHEMA.names
        return (
            table.read()
            .union(errors_df)
            .groupBy(date_col)
            .agg(*(F.sum(c).alias(c) for c in sum_cols))
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.require_sole_writer_of(table)
        with batch.computed() as labels_df:
            if batch.is_new_to(table):
                table.create_or_replace(accumulate_errors(labels_df), batch.stamp)

    is_valid = is_finite("price") & F.col("observed_at").isNotNull()
    deduplicated_df = _deduplicate_stream(
        source.read(lake.spark, PRICE_LABELS).filter(is_valid), "label_id"
    )
    return start_stream(lake, "model_errors", source, deduplicated_df, process_batch)


def daily_model_errors(lake: Lake) -> DataFrame:
    """Return daily means, MAE and RMSE from the sums written by :func:`stream_model_errors`."""
    return (
        _error_table(lake)
        .read()
        .selectExpr(
            "observed_date",
            "num_labels",
            "sum_price / num_labels AS mean_price",
            "sum_prediction / num_labels AS mean_prediction",
            "sum_absolute_error / num_labels AS mae",
            "sqrt(sum_squared_error / num_labels) AS rmse",
        )
    )


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` across all micro-batches.

    Spark's streaming deduplication shuffles every duplicate of a key to the same task. Dropping
    duplicates within each Arrow batch first limits the skew caused by a hot key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _error_table(lake: Lake) -> VersionedTable:
    return lake.table("model_error_sums")
