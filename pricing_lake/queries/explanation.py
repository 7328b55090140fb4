"""Queries that explain predictions using Shapley values of the raw features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions import holdout
from pricing_lake.models.registry import PRICE_MODEL, PRODUCTION, ModelCatalog
from pricing_lake.models.shapley import (
    linear_shapley_values,
    rank_features,
    shapley_values,
    summarize_effects,
)
from pricing_lake.models.tracking import Experiment
from pricing_lake.models.trials import labelled
from pricing_lake.plans.silver import to_silver
from pricing_lake.plans.training import (
    sample_background,
    sample_examples,
    explain_run,
    train_and_log,
)
from pricing_lake.schemas import FEATURES
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake


def explanation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic background and example samples used for explanations."""
    df = _split_listings(InputTables(spark, data_dir))
    background = sample_background(df).withColumn("sample_role", F.lit("background"))
    examples = sample_examples(df).withColumn("sample_role", F.lit("example"))
    return background.union(examples).selectExpr(
        "id", "sample_role", "draw_order", *FEATURES
    )


def explain_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return its Shapley values for sampled validation listings."""
    labelled_df = labelled(to_silver(InputTables(spark, data_dir).listings))
    experiment = Experiment(Lake.scratch(spark))
    return explain_run(experiment, train_and_log(experiment, labelled_df), labelled_df)


def shapley_values_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's Shapley values for sampled validation listings."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    df = _split_listings(tables)
    return shapley_values(model, sample_examples(df), sample_background(df))


def shapley_values_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest linear model's Shapley values per listing, with all as the background."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load_last(PRICE_MODEL, kind="linear").model
    return linear_shapley_values(model, to_silver(tables.listings))


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value over all validation listings."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    df = _split_listings(tables)
    validation_df = df.filter(F.col("split") == holdout.VALIDATION)
    return rank_features(shapley_values(model, validation_df, sample_background(df)))


def feature_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's effect on validation predictions: magnitude, range and direction."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    df = _split_listings(tables)
    validation_df = df.filter(F.col("split") == holdout.VALIDATION)
    return summarize_effects(model, validation_df, sample_background(df))


def _split_listings(tables: InputTables) -> DataFrame:
    return to_silver(tables.listings).withColumn("split", holdout.split())
