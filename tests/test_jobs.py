"""End-to-end job tests covering reruns, restarts, auxiliary tables and the CLI."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.registry import LoadedModel, ModelNotFoundError
from pricing_lake.operators.merge import upsert_unique
from pricing_lake.plans import bronze, gold, jobs, quality, silver
from pricing_lake.plans.journal import Delivery
from pricing_lake.plans.medallion import run_medallion, compute_step_totals
from pricing_lake.queries.scoring_sql import CURRENT_GOLD
from pricing_lake.queries.workflows import raw_to_gold_with_training
from pricing_lake.schemas import LISTING_UPDATES, LISTINGS, SchemaMismatchError
from pricing_lake.sources.lake import Lake
from pricing_lake.streaming.runner import StreamSource
from pricing_lake.streaming.upserts import stream_into_silver
from tests.builders import (
    NAN,
    append_parquet_file,
    make_guest_count_model,
    listing,
    listings,
    update,
    updates,
)
from tests.comparison import assert_same_rows, assert_same_table, run_sql


def prices(df, *extra_columns):
    return df.select("id", "price", *extra_columns)


def test_ingest_processes_only_new_updates(spark, lake, tmp_path):
    export_path = append_parquet_file(
        tmp_path / "export", LISTINGS, *map(listing, (1, 2, 3))
    )
    null_id_update = update(2, 1, None)
    updates_path = append_parquet_file(
        tmp_path / "in",
        LISTING_UPDATES,
        update(1, 1, 1, price=5.0),
        *[null_id_update] * 2,
    )
    for _ in range(2):
        jobs.ingest(lake, export_path, updates_path)
        assert (lake.bronze.versions(), lake.silver.versions()) == ([0, 1], [0])
    silver.score_silver(lake, make_guest_count_model())

    append_parquet_file(
        tmp_path / "in",
        LISTING_UPDATES,
        update(3, 2, 2, price=None),
        update(4, 2, None),
    )
    jobs.ingest(lake, export_path, updates_path)
    published_df = prices(spark.table(lake.sql_name(lake.silver)), "predicted_price")
    assert_same_rows(published_df, [(1, 5.0, 50.0), (2, None, None), (3, 100.0, 50.0)])
    assert lake.silver.commit_of().written.num_rows == 1
    assert_same_rows(lake.quarantine.read().select("update_id"), [(2,), (4,)])

    backfill_commit = silver.score_silver(
        lake, make_guest_count_model(), where="predicted_price IS NULL"
    )
    assert backfill_commit.written.num_rows == 1


def get_table_versions(lake):
    return {table.name: table.versions() for table in lake.tables()}


def catch_up(lake, export, arrived):
    inputs = map(lake.spark.read.parquet, (export, arrived))
    run_medallion(lake, *inputs, [Delivery(1), Delivery(2)], make_guest_count_model())


def stream(lake, export, arrived):
    initial_df = lake.spark.read.parquet(export)
    stream_into_silver(
        lake, initial_df, StreamSource(arrived), make_guest_count_model(), True
    ).awaitTermination()


@pytest.mark.parametrize("job", [jobs.ingest, catch_up])
def test_silver_matches_full_run_after_late_and_out_of_order_batches(
    lake, tmp_path, job
):
    export_path = append_parquet_file(
        tmp_path / "export", LISTINGS, *map(listing, (1, 2, 3, 4))
    )
    batch_2_early = [update(21, 2, 1, price=21.0), update(24, 2, 2, price=24.0)]
    batch_2_late = [
        update(22, 2, 2, price=22.0),
        update(25, 2, 1, price=25.0),
        update(23, 2, None),
    ]
    batch_1 = [
        update(31, 1, 1, price=31.0),
        update(32, 1, 3, price=32.0),
        update(33, 1, 9),
    ]
    for records in (batch_2_early, [*batch_2_late, *batch_2_early], batch_1):
        updates_path = append_parquet_file(tmp_path / "in", LISTING_UPDATES, *records)
        job(lake, export_path, updates_path)
    expected = [(1, 25.0), (2, 24.0), (3, 32.0), (4, 100.0), (9, 100.0)]
    assert_same_rows(prices(lake.silver.read()), expected)
    assert_same_rows(lake.quarantine.read().select("update_id"), [(23,)])
    versions_before = get_table_versions(lake)
    job(lake, export_path, updates_path)
    assert get_table_versions(lake) == versions_before


@pytest.mark.parametrize("job", [catch_up, stream])
def test_job_backfills_predictions_in_partially_scored_silver(lake, tmp_path, job):
    export_path = append_parquet_file(
        tmp_path / "export", LISTINGS, *map(listing, (1, 2, 3))
    )
    jobs.ingest(
        lake,
        export_path,
        append_parquet_file(tmp_path / "in", LISTING_UPDATES, update(1, 1, 1)),
    )
    silver.score_silver(lake, make_guest_count_model())
    gold.rebuild_gold(lake)
    jobs.ingest(
        lake,
        export_path,
        append_parquet_file(tmp_path / "in", LISTING_UPDATES, update(2, 2, 4)),
    )
    job(lake, export_path, append_parquet_file(tmp_path / "nothing", LISTING_UPDATES))
    assert_same_rows(lake.silver.read().select("predicted_price"), [(50.0,)] * 4)
    assert_same_rows(lake.gold.read(), gold.to_gold(lake.silver.read()))


def test_bronze_delete_propagates_to_silver_and_gold(spark, lake):
    lake.bronze.create_if_absent(
        listings(spark, listing(1), listing(2, accommodates=4.0))
    )
    silver.refresh_silver(lake, make_guest_count_model())
    gold.refresh_gold(lake)
    upsert_unique(lake.bronze, listings(spark, listing(2)), delete_when=F.lit(True))
    silver.refresh_silver(lake, make_guest_count_model())
    gold.refresh_gold(lake)
    assert_same_rows(
        lake.gold.read().select("accommodates", "num_listings"), [(2.0, 1)]
    )


def test_strict_merge_reports_rejected_batches_and_continues(spark, lake):
    lake.bronze.create_if_absent(listings(spark, listing(1)))
    duplicate_key_batch = [update(1, 1, 1), update(1, 1, 1), update(2, 1, 7)]
    updates_df = updates(
        spark, *duplicate_key_batch, update(3, 2, 1, price=3.0), *[update(4, 3, 1)] * 3
    )
    assert bronze.merge_batches_strict(lake, updates_df) == [1, 3]
    assert bronze.merge_batches_strict(lake, updates_df) == []
    assert lake.bronze.versions() == [0, 1]
    assert_same_rows(prices(lake.bronze.read()), [(1, 3.0)])
    assert_same_rows(bronze.rejected_batches_table(lake).read(), [(1, 1, 2), (3, 1, 3)])


def test_rejects_updates_that_do_not_match_bronze_schema(spark):
    wrong_type_df = updates(spark).withColumn("price", F.lit("cheap"))
    with pytest.raises(SchemaMismatchError, match="price is string"):
        quality.validate_batches(listings(spark), wrong_type_df)


def test_each_listing_is_either_accepted_or_quarantined(spark, lake, dirty_dir):
    listings_df = spark.read.parquet(f"{dirty_dir}/listings.parquet")
    accepted, quarantine = quality.quarantine_invalid_listings(lake, listings_df)
    assert accepted.commit_of().num_rows and quarantine.commit_of().num_rows
    assert_same_rows(
        accepted.read().union(quarantine.read().drop("rules")), listings_df
    )


def test_rescores_only_new_and_changed_listings(spark, lake):
    def make_model(version):
        return LoadedModel(PriceModel([], intercept=float(version)), "run", version, [])

    initial_df = listings(spark, listing(1, beds=NAN), listing(2, beds=NAN), listing(3))
    lake.silver.create_if_absent(
        silver.score_with_model_version(initial_df, make_model(1))
    )
    changes_df = listings(
        spark, listing(1, beds=NAN, price=7.0), listing(2), listing(4)
    )
    silver.merge_and_rescore(lake, changes_df, make_model(2))
    assert_same_rows(
        prices(lake.silver.read(), "predicted_price", "model_version"),
        [(1, 7.0, 1.0, 1), (2, 100.0, 2.0, 2), (3, 100.0, 1.0, 1), (4, 100.0, 2.0, 2)],
    )


def test_incremental_gold_refresh_matches_full_rebuild(spark, lake):
    unchanged_rows = [listing(key, room_type=str(key)) for key in range(10, 20)]
    initial_rows = [
        listing(1, price=NAN),
        listing(2),
        listing(3, room_type="emptied"),
        *unchanged_rows,
    ]
    lake.silver.create_if_absent(
        silver.to_silver(listings(spark, *initial_rows), make_guest_count_model())
    )
    gold.refresh_gold(lake)
    for changed_row in (listing(1, price=1.0), listing(3, bedrooms=NAN, price=None)):
        silver.merge_into_silver(lake, silver.to_silver(listings(spark, changed_row)))
    for _ in range(2):
        gold.refresh_gold(lake)
    assert lake.gold.versions() == [0, 1]
    assert_same_rows(lake.gold.read(), gold.to_gold(lake.silver.read()))
    refreshed_df = gold.get_refreshed_groups(lake, 1).select(
        "old_num_listings", "num_listings", "sum_price"
    )
    assert_same_rows(refreshed_df, [(2, 2, 101.0), (1, 0, None), (0, 1, None)])


def test_restarting_after_every_commit_matches_uninterrupted_run(spark, lake):
    updates_df = updates(spark, update(1, 2, 1, accommodates=4.0), update(2, 2, 3))
    deliveries = [Delivery(1), Delivery(2)]
    inputs = (
        listings(spark, listing(1), listing(2)),
        updates_df,
        deliveries,
        make_guest_count_model(),
    )
    commits = run_medallion(lake, *inputs)
    assert len(commits) == 9
    assert [commit.operation for commit in lake.gold.commits()] == [
        "CREATE",
        "MERGE",
        "MERGE",
    ]
    assert lake.gold.commit_of(1).written is None

    location = Lake.scratch(spark).location
    for commit in commits:
        assert run_medallion(Lake(spark, location), *inputs, stop_after=commit) == [
            commit
        ]
    assert run_medallion(Lake(spark, location), *inputs) == []
    assert_same_rows(
        compute_step_totals(Lake(spark, location)), compute_step_totals(lake)
    )


def test_medallion_job_resumes_where_ingest_left_off(spark, lake, tmp_path):
    export_rows = [listing(1), listing(2)]
    first_update = update(1, 1, 1, price=5.0)
    export_path = append_parquet_file(tmp_path / "export", LISTINGS, *export_rows)
    jobs.ingest(
        lake,
        export_path,
        append_parquet_file(tmp_path / "in", LISTING_UPDATES, first_update),
    )
    updates_df = updates(spark, first_update, update(2, 2, 3), update(3, 2, None))
    inputs = (
        listings(spark, *export_rows),
        updates_df,
        [Delivery(1), Delivery(2)],
        make_guest_count_model(),
    )
    assert run_medallion(lake, *inputs)[-3:] == [
        ("bronze", 2),
        ("silver", 2),
        ("gold", 2),
    ]
    assert lake.bronze.versions() == [0, 1, 2]
    assert lake.gold.read().first()[-3:] == (205.0, 150.0, 3)
    assert_same_rows(lake.quarantine.read().select("update_id"), [(3,)])


def test_scoring_without_production_model_fails_before_writing(spark, lake):
    lake.silver.create_if_absent(silver.to_silver(listings(spark, listing(1))))
    with pytest.raises(ModelNotFoundError):
        jobs.score(lake)
    assert lake.silver.versions() == [0]


def test_rescoring_overwrites_predictions(spark, lake):
    lake.silver.create_if_absent(silver.to_silver(listings(spark, listing(1))))
    silver.score_silver(lake, make_guest_count_model())
    silver.score_silver(lake, replace(make_guest_count_model(), intercept=0.1))
    assert lake.silver.read().first().predicted_price == float(np.float32(50.1))
    operations = [commit.operation for commit in lake.silver.commits()]
    assert operations == ["CREATE", "ADD COLUMN", "MERGE", "MERGE"]


def test_gold_predictions_from_newly_trained_model_beat_mean_baseline(spark, data_dir):
    totals = raw_to_gold_with_training(spark, data_dir).toArrow()
    expected = run_sql(data_dir, CURRENT_GOLD)
    assert_same_table(
        *(table.drop("sum_predicted_price") for table in (totals, expected))
    )
    groups = totals.to_pandas()
    assert np.isfinite(groups.sum_predicted_price).all()
    groups = groups.dropna(subset="sum_price")
    mean_baseline = (
        groups.num_listings * groups.sum_price.sum() / groups.num_listings.sum()
    )
    error = (groups.sum_price - groups.sum_predicted_price).abs().sum()
    assert error <= 0.7 * (groups.sum_price - mean_baseline).abs().sum()
