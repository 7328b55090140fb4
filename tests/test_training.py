"""Test model accuracy on held-out listings and the metadata logged for each run."""

import json
import time
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from pricing_lake.models import search
from pricing_lake.models.learners import (
    BoostedTrees,
    RandomForest,
    Ridge,
    extract_trees,
)
from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.registry import ModelRegistry
from pricing_lake.models.scoring import prediction
from pricing_lake.models.tracking import Experiment
from pricing_lake.models.trials import (
    cross_validate,
    labelled,
    training_data,
    filter_train_split,
)
from pricing_lake.plans.silver import to_silver
from pricing_lake.queries import features, training
from pricing_lake.queries.ingest_sql import MERGED_SILVER
from pricing_lake.schemas import FEATURES, SIZE_COLUMNS
from pricing_lake.sources.inputs import InputTables
from tests.comparison import assert_same_rows, run_sql

SMALL_FOREST = RandomForest(num_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return labelled(to_silver(InputTables(spark, data_dir).listings))


@pytest.fixture(scope="module")
def data(rows):
    with training_data(rows) as prepared:
        yield prepared


def assert_beats_mean_baseline(train_pdf, validation_pdf):
    """Assert that validation MAE is at most 70% of the MAE from predicting the training mean."""
    assert np.isfinite(validation_pdf.prediction).all()
    baseline_mae = (validation_pdf.price - train_pdf.price.mean()).abs().mean()
    assert (
        validation_pdf.price - validation_pdf.prediction
    ).abs().mean() <= 0.7 * baseline_mae


def values(rows, column):
    return [value for (value,) in rows.select(column).collect()]


@pytest.mark.parametrize(
    "query",
    [
        training.train_price_forest,
        training.ridge_price_baseline,
        training.boosted_trees_trial,
    ],
)
def test_model_beats_mean_baseline_on_validation_split(spark, data_dir, query):
    scored_pdf = query(spark, data_dir).toPandas()
    assert scored_pdf.id.is_unique and np.isfinite(scored_pdf.price).all()
    is_validation = scored_pdf.split == "validation"
    assert 0.2 < is_validation.mean() < 0.3
    assert_beats_mean_baseline(scored_pdf[~is_validation], scored_pdf[is_validation])
    if query is training.train_price_forest:
        assert scored_pdf.prediction.between(
            *scored_pdf.price[~is_validation].agg(["min", "max"])
        ).all()


def test_exported_trees_match_mllib_predictions(data):
    train_df = filter_train_split(data.rows)
    forest = RandomForestRegressor(numTrees=3, maxDepth=6).fit(data.matrix)
    exported = PriceModel(data.preparation.inputs, extract_trees(forest))
    expected = values(forest.transform(data.matrix), "prediction")
    assert values(train_df, prediction(exported, train_df)) == pytest.approx(
        expected, rel=1e-12
    )

    gbt = GBTRegressor(
        maxIter=3, maxDepth=2, stepSize=0.3, minInstancesPerNode=5, seed=1
    )
    expected = values(gbt.fit(data.matrix).transform(data.matrix), "prediction")
    exported = data.fit(BoostedTrees(num_trees=3, max_depth=2, step_size=0.3, seed=1))
    assert values(train_df, prediction(exported, train_df)) == pytest.approx(
        expected, rel=1e-12
    )


def test_serialization_makes_spreads_positive_and_preserves_predictions(rows):
    with training_data(
        rows, features=("host_is_superhost", "instant_bookable")
    ) as data:
        models = [
            data.fit(RandomForest(num_trees=8, max_features=0.25)),
            data.fit(Ridge()),
        ]
    for model in models:
        reloaded = PriceModel.from_record(model.to_record())
        assert any(item.spread < 0 for item in model.pruned().inputs)
        assert all(item.spread > 0 for item in reloaded.inputs)
        assert values(rows, prediction(reloaded, rows)) == values(
            rows, prediction(model, rows)
        )


def test_ridge_matches_closed_form_solution(data):
    x, y = map(np.array, zip(*data.matrix.collect()))
    expected_weights = np.linalg.solve(
        x.T @ x / len(y) + 0.1 * np.eye(x.shape[1]), x.T @ y / len(y)
    )
    model = data.fit(Ridge())
    assert [item.weight for item in model.inputs] == pytest.approx(
        expected_weights, abs=1e-4
    )
    assert model.intercept == pytest.approx(y.mean())


def test_forest_is_independent_of_partitioning_and_validation_rows(rows, data):
    corrupted_columns = {
        name: F.expr(f"if(split = 'train', {name}, 1e9)") for name in ("price", "beds")
    }
    with training_data(
        rows.withColumns(corrupted_columns).repartition(3)
    ) as corrupted_data:
        assert (
            corrupted_data.fit(SMALL_FOREST).to_record()
            == data.fit(SMALL_FOREST).to_record()
        )


def test_extra_columns_are_features_only_if_specified(rows, data):
    assert set(data.fit(Ridge()).features) == set(FEATURES)
    leaky_df = rows.withColumn("hint", F.col("price") / 2)
    with training_data(leaky_df, features=("id", "beds", "hint")) as leaky_data:
        run = leaky_data.trial(Ridge(penalty=0.001))
    assert run.model.features == ["id", "beds", "hint"]
    assert run.metrics["val_r2_score"] > 0.99


def test_cross_validation_does_not_leak_held_out_labels(rows):
    def predict_first_fold(listings_df):
        scored_df = cross_validate(listings_df, SMALL_FOREST, features=SIZE_COLUMNS)
        return scored_df.where("fold = 0").select("id", "prediction")

    corrupted_df = rows.withColumn("price", F.expr("if(split = 'train', price, 1e9)"))
    assert_same_rows(predict_first_fold(corrupted_df), predict_first_fold(rows))


def test_cross_validation_beats_mean_baseline_in_every_fold(spark, data_dir):
    scored_pdf = training.forest_cross_validation(spark, data_dir).toPandas()
    for fold in range(4):
        assert_beats_mean_baseline(
            scored_pdf[scored_pdf.fold != fold], scored_pdf[scored_pdf.fold == fold]
        )


def test_logged_runs_persist_metadata_and_model(lake, data):
    experiment = Experiment(lake, "sizes")
    forest_run, ridge_run = data.trials([SMALL_FOREST, Ridge()])
    experiment.log(forest_run)
    experiment.log(ridge_run)
    records = {row.run_id: row for row in experiment.runs().collect()}
    assert set(records) == {forest_run.run_id, ridge_run.run_id}
    assert Experiment(lake, "other").runs().count() == 0

    record = records[forest_run.run_id]
    expected = {"criterion": "squared_error", "num_trees": "3", "num_partitions": "8"}
    assert record.params.items() >= expected.items()
    assert records[ridge_run.run_id].params["solver"] == "normal"
    assert [set(example) for example in json.loads(record.input_example)] == [
        set(FEATURES)
    ] * 5
    assert {
        field["name"] for field in json.loads(record.input_schema)["fields"]
    } == set(FEATURES)
    assert (
        experiment.run_params().where("param_name = 'penalty'").first().param_value
        == "0.1"
    )
    assert (
        ModelRegistry(lake).load(record.model_uri).model.to_record()
        == forest_run.model.to_record()
    )


def test_run_record_is_consistent(spark, data_dir, rows):
    (run,) = training.forest_run_record(spark, data_dir).collect()
    assert (run.run_name, run.model_uri) == (
        "random_forest_regressor",
        f"runs:/{run.run_id}/model",
    )
    splits = (("train", "num_train", "training"), ("validation", "num_val", "val"))
    for split, count_column, prefix in splits:
        prices = values(rows.where(F.col("split") == split), "price")
        assert run[count_column] == len(prices)
        assert (
            run[f"{prefix}_mae"]
            <= run[f"{prefix}_rmse"]
            == pytest.approx(run[f"{prefix}_mse"] ** 0.5)
        )
        assert run[f"{prefix}_r2_score"] == pytest.approx(
            1 - run[f"{prefix}_mse"] / np.var(prices)
        )


def test_parameter_trials_rank_by_validation_score(spark, data_dir, rows):
    trials = sorted(training.forest_parameter_trials(spark, data_dir).collect())
    max_features = 0.5592881260127998
    assert [row[:3] for row in trials] == [
        (1, max_features, 5),
        (2, max_features, 20),
        (3, 0.3, 5),
        (4, 0.3, 20),
    ]
    ranked_trials = sorted(trials, key=lambda row: -row.val_r2_score)
    assert [row.trial_rank for row in ranked_trials] == [1, 2, 3, 4]
    assert ranked_trials[-1].val_r2_score > 0.5
    prices = rows.toPandas().set_index("split").price
    baseline_mae = (prices["validation"] - prices["train"].mean()).abs().mean()
    assert max(row.val_mae for row in trials) <= 0.7 * baseline_mae


def test_run_version_and_stage_uris_load_same_model(spark, dirty_dir):
    scored_pdf = training.forest_register_and_reload(spark, dirty_dir).toPandas()
    assert len(scored_pdf) == InputTables(spark, dirty_dir).listings.count()
    assert set(scored_pdf.model_version) == {7}
    assert (
        (scored_pdf.by_run == scored_pdf.by_version)
        & (scored_pdf.by_run == scored_pdf.by_stage)
    ).all()


def test_reloaded_model_beats_mean_baseline(spark, data_dir, rows):
    scored_df = training.forest_register_and_reload(spark, data_dir).join(rows, "id")
    scored_pdf = (
        scored_df.withColumnRenamed("by_stage", "prediction")
        .toPandas()
        .set_index("split")
    )
    assert_beats_mean_baseline(scored_pdf.loc["train"], scored_pdf.loc["validation"])


def test_retrained_forest_is_evaluated_on_latest_labels(spark, data_dir):
    (result,) = training.forest_retrain_and_promote(spark, data_dir).collect()
    counts = run_sql(
        data_dir,
        """SELECT count(*) FILTER (observed_at < '2021-07-05') AS num_train,
                  count(*) FILTER (observed_at >= '2021-07-05') AS num_val
           FROM (SELECT DISTINCT * FROM price_labels WHERE isfinite(price))
           SEMI JOIN listings ON id = listing_id""",
    ).to_pylist()[0]
    assert result.asDict().items() >= {**counts, "incumbent_version": 4}.items()
    assert result.candidate_mae <= 0.7 * result.baseline_mae
    assert result.production_version == (
        7 if result.candidate_mae < result.incumbent_mae else 4
    )


def test_feature_store_model_scores_every_listing_by_key(spark, data_dir):
    scored_df = features.feature_store_train_and_score(spark, data_dir)
    silver = run_sql(data_dir, MERGED_SILVER)
    expected = silver.select(["id", *FEATURES]).to_pylist()
    assert_same_rows(scored_df.drop("split", "prediction"), map(dict.values, expected))
    labelled_pdf = scored_df.toPandas().join(
        silver.to_pandas().set_index("id").price, on="listing_id"
    )
    assert (labelled_pdf.split.isna() == labelled_pdf.price.isna()).all()
    assert_beats_mean_baseline(
        labelled_pdf[labelled_pdf.split == "train"],
        labelled_pdf[labelled_pdf.split == "validation"],
    )


@dataclass(frozen=True)
class FailingEstimator(Ridge):
    def fit(self, matrix, preparation):
        return matrix.select("no_such_column")


@dataclass(frozen=True)
class HangingEstimator(Ridge):
    def fit(self, matrix, preparation):
        matrix.sparkSession.range(0, 10**15, 1, 1).agg(F.max(F.hash("id"))).collect()


@dataclass(frozen=True)
class ConstantEstimator(Ridge):
    def fit(self, matrix, preparation):
        return PriceModel([], intercept=self.penalty)


def test_search_within_budget_tries_all_candidates_and_logs_failures(
    lake, data, monkeypatch
):
    penalties = np.arange(1.0, 10).tolist()
    monkeypatch.setattr(
        search, "SEARCH_SPACE", {ConstantEstimator: {"penalty": penalties}}
    )
    experiment = Experiment(lake)
    best_run = search.search_models(
        data, experiment, 600, starting_points=[FailingEstimator(), ConstantEstimator()]
    )
    assert best_run.params["penalty"] == 9
    assert (
        sorted(values(experiment.runs(), "run_status"))
        == ["FAILED"] + ["FINISHED"] * 10
    )


def test_search_cancels_running_trials_at_deadline(lake, data):
    experiment = Experiment(lake)
    start_time = time.monotonic()
    search.search_models(
        data, experiment, 10, starting_points=[ConstantEstimator(), HangingEstimator()]
    )
    assert 10 <= time.monotonic() - start_time < 20
    assert sorted(values(experiment.runs(), "run_status")) == ["FINISHED", "KILLED"]


def test_search_tries_all_model_families_then_tunes_hyperparameters(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(search, "SEARCH_SPACE", {Ridge: {"penalty": (0.1, 1.0)}})
    trials_pdf = training.automated_model_search(spark, data_dir, 600).toPandas()
    assert trials_pdf.run_name.nunique() == 3 and trials_pdf.params.nunique() == 4
    assert trials_pdf.sort_values("trial_rank").val_r2_score.is_monotonic_decreasing


def test_training_rejects_empty_input(rows):
    with pytest.raises(ValueError, match="no training rows"), training_data(
        rows.limit(0)
    ):
        pass


def test_search_returns_first_model_when_time_budget_is_too_short(lake, data):
    experiment = Experiment(lake)
    best_run = search.search_models(
        data, experiment, 0.001, starting_points=[Ridge(), HangingEstimator()]
    )
    assert best_run.name == Ridge.run_name
    assert sorted(values(experiment.runs(), "run_status")) == ["FINISHED", "KILLED"]
