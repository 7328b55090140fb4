"""Tests for rolling back a merged batch and reproducing a logged run."""

from dataclasses import replace

import pytest

from pricing_lake.models.learners import Ridge
from pricing_lake.models.tracking import Experiment
from pricing_lake.plans import audit, bronze, gold, jobs, silver
from pricing_lake.plans.withdrawal import (
    RollbackNotAllowedError,
    build_rollback_report,
    roll_back_batch,
)
from pricing_lake.queries.ingest_sql import MERGED_SILVER
from pricing_lake.queries.workflows import reproduce_logged_run
from pricing_lake.sources.versioned_table import VersionNotFoundError
from tests.builders import make_guest_count_model, listing, listings, update, updates
from tests.comparison import assert_same_rows, run_sql

INCOMING_UPDATES = [
    update(1, 1, 2, price=12.0),
    *(update(20 + key, 2, key, price=0.0, accommodates=9.0) for key in (1, 2, 3, 5)),
    update(30, 3, 3, price=33.0),
]


@pytest.fixture
def merged(spark, lake):
    lake.bronze.create_if_absent(listings(spark, *map(listing, (1, 2, 3, 4))))
    bronze.merge_deliveries(lake, updates(spark, *INCOMING_UPDATES))
    return lake


def test_rollback_removes_batch_from_all_layers_and_blocks_reingestion(spark, merged):
    silver.refresh_silver(merged, make_guest_count_model())
    gold.refresh_gold(merged)
    for _ in range(2):
        roll_back_batch(merged, 2, make_guest_count_model())
        layers = (merged.bronze, merged.silver, merged.gold)
        assert [table.commit_of().version for table in layers] == [4, 1, 1]
    assert all(table.progress("withdrawn_batch:2") == 2 for table in layers)
    assert_same_rows(
        build_rollback_report(merged, 0, 1).drop("size_score"),
        [
            (1, "reverted", 0.0, 150.0, 100.0, 50.0),
            (2, "reverted", 0.0, 150.0, 12.0, 50.0),
            (3, "kept", 33.0, 50.0, 33.0, 50.0),
            (4, "kept", 100.0, 50.0, 100.0, 50.0),
            (5, "removed", 0.0, 150.0, None, None),
        ],
    )
    assert_same_rows(merged.gold.read(), gold.to_gold(merged.silver.read()))

    bronze.merge_deliveries(
        merged, updates(spark, update(29, 2, 4, price=0.0), update(2, 1, 5))
    )
    expected = [(1, 100.0), (2, 12.0), (3, 33.0), (4, 100.0), (5, 100.0)]
    assert_same_rows(merged.bronze.read().select("id", "price"), expected)


def test_rollback_rejects_unknown_batch_or_unjournaled_commit(spark, merged):
    with pytest.raises(RollbackNotAllowedError, match="no batch 7"):
        roll_back_batch(merged, 7, make_guest_count_model())
    bronze.merge_updates(merged, updates(spark, update(99, 9, 1)))
    with pytest.raises(
        RollbackNotAllowedError, match="version 4 is not from the journal"
    ):
        roll_back_batch(merged, 2, make_guest_count_model())


def test_random_forest_run_is_reproducible_after_silver_changes(spark, data_dir):
    result = reproduce_logged_run(spark, data_dir).toPandas()
    current_prices = run_sql(data_dir, MERGED_SILVER).to_pandas().set_index("id").price
    assert sorted(result.id) == sorted(current_prices.index)
    assert list(result.reproduced_prediction) == pytest.approx(
        list(result.prediction), abs=1e-6
    )
    assert (result.original_split.isna() == result.original_price.isna()).all()
    holdout = result[result.original_split == "validation"].join(
        current_prices, on="id"
    )
    train_mean = result.original_price[result.original_split == "train"].mean()
    maes = [
        (holdout.price - pred).abs().mean() for pred in (holdout.prediction, train_mean)
    ]
    assert maes[0] <= 0.7 * maes[1]


def test_reproduce_run_raises_on_missing_table_version_or_altered_model(spark, lake):
    rows = (
        listing(key, accommodates=float(key), price=10.0 * key) for key in range(20)
    )
    lake.silver.create_if_absent(silver.to_silver(listings(spark, *rows)))
    run = jobs.train(lake, Ridge())
    Experiment(lake).log(
        replace(run, run_id="gone", params={**run.params, "table_version": 5}),
        replace(run, run_id="altered", model=replace(run.model, intercept=0.0)),
    )
    with pytest.raises(VersionNotFoundError):
        audit.reproduce_run(lake, "gone")
    with pytest.raises(audit.NotReproducedError, match="on 20 listings"):
        audit.reproduce_run(lake, "altered")
