"""Streaming results match batch results regardless of micro-batching, restarts and replays."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.models.registry import PRODUCTION, PRODUCTION_BY_KEY, ModelCatalog
from pricing_lake.plans.features import LISTING_FEATURES, publish_listing_features
from pricing_lake.plans.silver import to_silver
from pricing_lake.queries import scoring_sql, streams_sql
from pricing_lake.schemas import LISTING_UPDATES, PRICE_LABELS
from pricing_lake.sources.inputs import InputTables
from pricing_lake.streaming import monitoring, requests, upserts
from pricing_lake.streaming.runner import StreamSource
from tests.builders import (
    day,
    append_parquet_file,
    make_guest_count_model,
    listing,
    listings,
    update,
)
from tests.comparison import assert_same_rows, assert_same_table, run_sql


@pytest.fixture(scope="module")
def tables(spark, dirty_dir):
    return InputTables(spark, dirty_dir)


@pytest.fixture
def bumpy_run(tables, lake, tmp_path):
    """Return a runner that streams a table as three overlapping files with restarts and a replay."""

    def run(table_name, start_query):
        arrow_table = pq.read_table(tables.path(table_name))
        source = StreamSource(str(tmp_path), files_per_increment=1)
        chunk_size = arrow_table.num_rows // 3
        start_query(source).awaitTermination()
        pq.write_table(arrow_table[chunk_size * 2 :], tmp_path / "a.parquet")
        pq.write_table(arrow_table[: chunk_size + 20], tmp_path / "b.parquet")
        start_query(source).awaitTermination()
        # Delete the last commit file to simulate a crash, so Spark replays that micro-batch.
        commit_files = list(
            Path(urlparse(lake.location).path).glob("**/checkpoints/*/commits/*1*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        pq.write_table(
            arrow_table[chunk_size : chunk_size * 2 + 20], tmp_path / "c.parquet"
        )
        start_query(source).awaitTermination()

    return run


def assert_matches_sql(df, tables, statement):
    assert_same_table(df.toArrow(), run_sql(tables.folder, statement))


def test_bronze_stream_matches_batch(lake, tables, bumpy_run):
    bumpy_run(
        "listing_updates",
        lambda source: upserts.stream_into_bronze(lake, tables.listings, source),
    )
    assert_matches_sql(
        lake.bronze.read(), tables, streams_sql.LISTINGS_WITH_LATEST_UPDATE
    )
    null_id_sql = "SELECT DISTINCT * FROM listing_updates WHERE id IS NULL"
    assert_matches_sql(lake.quarantine.read(), tables, null_id_sql)
    assert lake.bronze.versions() == [0, 1, 2, 3]


def test_silver_and_gold_stream_matches_batch(lake, tables, bumpy_run):
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    bumpy_run(
        "listing_updates",
        lambda source: upserts.stream_into_silver(
            lake, tables.listings, source, model, with_gold=True
        ),
    )
    assert_matches_sql(lake.gold.read(), tables, scoring_sql.CURRENT_GOLD)
    assert lake.silver.versions() == lake.gold.versions() == [0, 1, 2, 3]


def test_feature_stream_matches_batch(lake, tables, bumpy_run):
    store = FeatureStore(lake)
    bumpy_run(
        "listing_updates",
        lambda source: upserts.stream_into_features(store, tables.listings, source),
    )
    table = store.table(LISTING_FEATURES)
    assert_matches_sql(
        table.read().drop("update_id"), tables, streams_sql.NEWEST_FEATURES
    )
    for commit in table.commits():
        assert (
            table.rows_of(commit).select("id").dropna().distinct().count()
            == commit.num_rows
        )


def test_prediction_stream_matches_batch(lake, tables, bumpy_run):
    publish_listing_features(FeatureStore(lake), to_silver(tables.listings))
    loaded_model = ModelCatalog.of(tables).load(PRODUCTION_BY_KEY)
    bumpy_run(
        "score_requests",
        lambda source: requests.stream_predictions(lake, source, loaded_model),
    )
    assert_matches_sql(
        requests.predictions_table(lake).read(), tables, streams_sql.SCORED_REQUESTS
    )


def test_activity_stream_matches_batch(lake, tables, bumpy_run):
    bumpy_run(
        "listing_updates", lambda source: monitoring.stream_activity(lake, source)
    )
    totals_df = monitoring.activity_table(lake).read()
    assert_matches_sql(totals_df, tables, streams_sql.DAILY_UPDATE_ACTIVITY)


def test_model_error_stream_matches_batch(lake, tables, bumpy_run):
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    silver_df = to_silver(tables.listings)
    bumpy_run(
        "price_labels",
        lambda source: monitoring.stream_model_errors(lake, source, silver_df, model),
    )
    assert_matches_sql(
        monitoring.daily_model_errors(lake), tables, streams_sql.DAILY_MODEL_ERRORS
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, lake, tables):
    query = monitoring.stream_activity(
        lake, StreamSource(tables.path("listing_updates"))
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_gold_recovers_after_crash_between_silver_and_gold(
    spark, lake, tmp_path, monkeypatch
):
    source = StreamSource(
        append_parquet_file(
            tmp_path, LISTING_UPDATES, update(1, 1, 1, accommodates=4.0)
        )
    )
    original_refresh_gold = upserts.refresh_gold

    def fail_after_silver_update(lake):
        if len(lake.silver.versions()) > 1:
            raise OSError("the storage went away")
        original_refresh_gold(lake)

    def run_stream():
        initial_df = listings(spark, listing(1))
        upserts.stream_into_silver(
            lake, initial_df, source, make_guest_count_model(), True
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(upserts, "refresh_gold", fail_after_silver_update)
        run_stream()
    run_stream()
    assert lake.silver.versions() == [0, 1]
    assert_same_rows(
        lake.gold.read().select("accommodates", "sum_predicted_price"), [(4.0, 150.0)]
    )


def delete_checkpoints(lake):
    shutil.rmtree(Path(urlparse(lake.location).path) / "checkpoints")


def test_checkpoint_reset_does_not_skip_updates(spark, lake, tmp_path):
    initial_df = listings(spark, listing(1))
    for record in (update(1, 1, 1, price=5.0), update(2, 1, 2)):
        source = StreamSource(append_parquet_file(tmp_path, LISTING_UPDATES, record))
        upserts.stream_into_bronze(lake, initial_df, source).awaitTermination()
        delete_checkpoints(lake)
    assert_same_rows(lake.bronze.read().select("id", "price"), [(1, 5.0), (2, 100.0)])


def test_error_sums_table_rejects_new_checkpoint_until_truncated(spark, lake, tmp_path):
    label = {"label_id": 1, "listing_id": 1, "price": 60.0, "observed_at": day(1)}
    source = StreamSource(append_parquet_file(tmp_path, PRICE_LABELS, label))
    listings_df = listings(spark, listing(1))

    def run_stream():
        query = monitoring.stream_model_errors(
            lake, source, to_silver(listings_df), make_guest_count_model()
        )
        query.awaitTermination()

    run_stream()
    delete_checkpoints(lake)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream()
    sums_table = lake.table("model_error_sums")
    sums_table.create_or_replace(sums_table.read().limit(0))
    run_stream()
    assert_same_rows(
        monitoring.daily_model_errors(lake).select("num_labels", "mae"), [(1, 10.0)]
    )
