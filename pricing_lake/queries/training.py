"""Queries that train price models."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions.metrics import METRIC_NAMES
from pricing_lake.models.absolute_error.regression import fit_median_regression
from pricing_lake.models.absolute_error.segments import grow_segment_tree
from pricing_lake.models.learners import (
    FEATURE_FRACTION,
    BoostedTrees,
    RandomForest,
    Ridge,
)
from pricing_lake.models.registry import PRICE_MODEL, PRODUCTION, ModelRegistry
from pricing_lake.models.scoring import prediction, predictions
from pricing_lake.models.search import search_models
from pricing_lake.models.tracking import Experiment, Run
from pricing_lake.models.trials import cross_validate, labelled, training_data
from pricing_lake.operators.ordering import top_per_group
from pricing_lake.plans import experiments, jobs, training
from pricing_lake.plans.bronze import current_listings
from pricing_lake.plans.silver import to_silver
from pricing_lake.schemas import BIGINT, DOUBLE, SIZE_COLUMNS, STRING, struct_of
from pricing_lake.sources.inputs import InputTables, from_records
from pricing_lake.sources.lake import Lake

FOREST_TRIALS = tuple(
    RandomForest(max_features=fraction, min_samples_leaf=leaf_size)
    for fraction in (FEATURE_FRACTION, 0.3)
    for leaf_size in (5, 20)
)

_CHALLENGER_RESULT_SCHEMA = struct_of(
    incumbent_version=BIGINT,
    candidate_version=BIGINT,
    num_train=BIGINT,
    num_val=BIGINT,
    incumbent_mae=DOUBLE,
    candidate_mae=DOUBLE,
    baseline_mae=DOUBLE,
    production_version=BIGINT,
)
_TERMS_SCHEMA = struct_of(term=STRING, weight=DOUBLE, num_rows=BIGINT, mae=DOUBLE)


def train_price_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return each labelled current listing's split and prediction."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    current_df = current_listings(tables.listings, tables.listing_updates)
    lake.silver.create_if_absent(to_silver(current_df))
    return _select_predictions(labelled(lake.silver.read()), jobs.train(lake))


def forest_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return the logged run with its training and validation metrics."""
    experiment = Experiment(Lake.scratch(spark))
    run = training.train_and_log(experiment, _load_labelled_listings(spark, data_dir))
    counts = [f"bigint(metrics.{name}) AS {name}" for name in ("num_train", "num_val")]
    metrics = [
        f"metrics.{split}_{name}"
        for split in ("training", "val")
        for name in METRIC_NAMES
    ]
    run_df = experiment.runs().filter(F.col("run_id") == run.run_id)
    return run_df.selectExpr("run_name", "run_id", "model_uri", *counts, *metrics)


def forest_parameter_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search feature fraction and leaf size; rank the four forests by validation r2_score."""
    experiment = Experiment(Lake.scratch(spark))
    with training_data(_load_labelled_listings(spark, data_dir)) as data:
        runs = data.trials(FOREST_TRIALS)
    experiment.log(*runs)
    trials_df = experiment.runs().select(
        F.array_position(F.lit([run.run_id for run in runs]), F.col("run_id")).alias(
            "trial"
        ),
        F.expr("double(params.max_features) AS max_features"),
        F.expr("bigint(params.min_samples_leaf) AS min_samples_leaf"),
        F.expr("bigint(metrics.num_val) AS num_val"),
        *("metrics.val_mse", "metrics.val_mae", "metrics.val_r2_score"),
    )
    return top_per_group(
        trials_df, [], [F.desc("val_r2_score"), "trial"], len(runs), "trial_rank"
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold random forest prediction for each labelled listing."""
    listings_df = to_silver(InputTables(spark, data_dir).listings)
    return cross_validate(listings_df, RandomForest()).select(
        "id", "fold", "price", "prediction"
    )


def forest_register_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote a forest, then score with it reloaded by run, version and stage URI."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    listings_df = to_silver(tables.listings)
    registry = ModelRegistry(lake)
    registry.adopt(tables.model_versions)
    run = training.train_and_log(Experiment(lake), labelled(listings_df))
    version = training.register_and_promote(registry, PRICE_MODEL, run)
    model_uris = (run.model_uri, f"models:/{PRICE_MODEL}/{version}", PRODUCTION)
    scores = predictions([registry.load(uri).model for uri in model_uris], listings_df)
    return listings_df.select("id", scores.alias("scores")).selectExpr(
        "id",
        f"{version}L AS model_version",
        *("scores[0] AS by_run", "scores[1] AS by_version", "scores[2] AS by_stage"),
    )


def forest_retrain_and_promote(
    spark: SparkSession, data_dir: str, validate_from: str = "2021-07-05 00:00"
) -> DataFrame:
    """Retrain a forest on observed prices and compare it with production on the latest labels."""
    tables = InputTables(spark, data_dir)
    registry = ModelRegistry(Lake.scratch(spark))
    registry.adopt(tables.model_versions, tables.saved_models)
    silver_df = to_silver(tables.listings)
    result = training.retrain_and_promote(
        registry, silver_df, tables.price_labels, validate_from
    )
    return from_records(spark, [asdict(result)], _CHALLENGER_RESULT_SCHEMA)


def ridge_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge regression as a baseline for the forest and return its predictions."""
    df = _load_labelled_listings(spark, data_dir)
    return _select_predictions(
        df, training.train_and_log(Experiment(Lake.scratch(spark)), df, Ridge())
    )


def boosted_trees_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log gradient-boosted trees to compare with the forest, and return predictions."""
    df = _load_labelled_listings(spark, data_dir)
    run = training.train_and_log(Experiment(Lake.scratch(spark)), df, BoostedTrees())
    return _select_predictions(df, run)


def automated_model_search(
    spark: SparkSession, data_dir: str, budget_seconds: float = 60
) -> DataFrame:
    """Search model families and hyperparameters; return each trial with its rank and parameters."""
    experiment = Experiment(Lake.scratch(spark))
    with training_data(_load_labelled_listings(spark, data_dir)) as data:
        search_models(data, experiment, budget_seconds)
    params_df = experiment.runs().select("run_id", F.to_json("params").alias("params"))
    leaderboard_df = experiments.build_leaderboard(
        experiment.runs(), experiment.run_metrics()
    )
    return leaderboard_df.join(params_df, "run_id")


def absolute_error_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable depth-3 tree on the size columns, with a median price per segment."""
    return grow_segment_tree(InputTables(spark, data_dir).listings, SIZE_COLUMNS)


def median_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median price regression coefficients for guests, bathrooms, bedrooms and beds."""
    fit = fit_median_regression(InputTables(spark, data_dir).listings, SIZE_COLUMNS)
    terms = [
        {"term": term, "weight": weight, "num_rows": fit.num_rows, "mae": fit.mae}
        for term, weight in {"intercept": fit.intercept, **fit.weights}.items()
    ]
    return from_records(spark, terms, _TERMS_SCHEMA)


def _load_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(to_silver(InputTables(spark, data_dir).listings))


def _select_predictions(df: DataFrame, run: Run) -> DataFrame:
    return df.select(
        "id", "split", "price", prediction(run.model, df).alias("prediction")
    )
