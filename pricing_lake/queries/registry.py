"""Queries for experiment runs, the model registry and evaluation of registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions.addresses import run_model_uri
from pricing_lake.functions.metrics import regression_metrics
from pricing_lake.functions.values import is_finite
from pricing_lake.models.registry import (
    PRICE_MODEL,
    PRODUCTION,
    ModelCatalog,
    ModelRegistry,
)
from pricing_lake.models.scoring import prediction
from pricing_lake.models.trials import labelled
from pricing_lake.operators.sketches import approx_percentiles
from pricing_lake.plans import evaluation, experiments, registrations
from pricing_lake.plans.silver import to_silver
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs of each experiment by validation r2_score."""
    tables = InputTables(spark, data_dir)
    return experiments.build_leaderboard(tables.experiment_runs, tables.run_metrics)


def parameter_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scores of finished trials by hyperparameter value."""
    tables = InputTables(spark, data_dir)
    runs_df = tables.experiment_runs
    return experiments.summarize_scores_by_parameter(
        runs_df, tables.run_params, tables.run_metrics
    )


def register_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each experiment's best run as a price model version and return all versions."""
    tables = InputTables(spark, data_dir)
    registry = ModelRegistry(Lake.scratch(spark))
    registry.adopt(tables.model_versions)
    best_runs_df = experiments.get_best_runs(tables.experiment_runs, tables.run_metrics)
    existing_df = registry.versions.read().withColumn("is_new", F.lit(False))
    new_df = registrations.register_runs(
        registry, PRICE_MODEL, best_runs_df, order_by="experiment"
    )
    model_uri = run_model_uri(F.col("run_id")).alias("model_uri")
    versions_df = existing_df.unionByName(new_df.withColumn("is_new", F.lit(True)))
    return versions_df.select(
        "model_name", "model_version", "run_id", "stage", model_uri, "is_new"
    )


def registry_apply_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending register and transition events and return the updated registry."""
    tables = InputTables(spark, data_dir)
    registry = ModelRegistry(Lake.scratch(spark))
    registry.adopt(tables.model_versions)
    versions_df = registrations.apply_events(registry, tables.registry_events)
    return registrations.mark_latest_in_stage(versions_df.drop("note"))


def resolve_model_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested model URI and count its distinct requests."""
    tables = InputTables(spark, data_dir)
    count_expr = F.count_distinct("request_id").alias("num_requests")
    uri_counts_df = tables.score_requests.groupBy("model_uri").agg(count_expr)
    resolved_df = ModelCatalog.of(tables).resolve(uri_counts_df)
    return resolved_df.select(
        "model_uri", "num_requests", "outcome", "run_id", "model_version"
    )


def production_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's regression metrics on the train and validation splits."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    labelled_df = labelled(to_silver(tables.listings))
    scored_df = labelled_df.withColumn("prediction", prediction(model, labelled_df))
    return scored_df.groupBy("split").agg(*regression_metrics())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute production MAE and approximate absolute error percentiles per property type."""
    tables = InputTables(spark, data_dir)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    priced_df = to_silver(tables.listings).filter(is_finite("price"))
    errors_df = priced_df.withColumn(
        "error", F.abs(F.col("price") - prediction(model, priced_df))
    )
    exact_aggs = (F.count("*").alias("num_listings"), F.avg("error").alias("mae"))
    return approx_percentiles(
        errors_df, ["property_type"], "error", (50, 90, 99), *exact_aggs
    )


def compare_registered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered versions on observed prices and rank them per model name."""
    tables = InputTables(spark, data_dir)
    silver_df = to_silver(tables.listings)
    return evaluation.compare_versions(
        ModelCatalog.of(tables), silver_df, tables.price_labels
    )


def staging_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how promoting the staging model would change predictions per neighbourhood."""
    tables = InputTables(spark, data_dir)
    catalog = ModelCatalog.of(tables)
    prod_model = catalog.load(PRODUCTION).model
    staging_model = catalog.load(f"models:/{PRICE_MODEL}/staging").model
    return evaluation.compute_price_impact(
        to_silver(tables.listings), prod_model, staging_model
    )
