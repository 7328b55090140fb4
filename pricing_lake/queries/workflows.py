"""Queries that run multi-job workflows from raw files to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.functions import holdout
from pricing_lake.functions.values import is_finite
from pricing_lake.models.registry import PRODUCTION, ModelCatalog, ModelRegistry
from pricing_lake.plans import audit, jobs
from pricing_lake.plans.bronze import last_arrivals
from pricing_lake.plans.journal import parse_delivery_log
from pricing_lake.plans.medallion import run_medallion, compute_step_totals
from pricing_lake.plans.silver import merge_into_silver, to_silver
from pricing_lake.plans.withdrawal import build_rollback_report
from pricing_lake.sources.inputs import InputTables
from pricing_lake.sources.lake import Lake


def raw_to_gold_with_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, training, registration and scoring end to end, and return the gold table."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    jobs.run_raw_to_gold(lake, tables.path("listings"), tables.path("listing_updates"))
    return lake.gold.read()


def medallion_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run during its last step, resume it, and return totals per layer and step."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    model = ModelCatalog.of(tables).load(PRODUCTION).model
    deliveries = parse_delivery_log(tables.update_batches)
    inputs = (tables.listings, tables.listing_updates, deliveries, model)
    run_medallion(lake, *inputs, stop_after=("bronze", len(deliveries)))
    reopened_lake = Lake(spark, lake.location, lake.database)
    run_medallion(reopened_lake, *inputs)
    return compute_step_totals(reopened_lake)


def withdraw_bad_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the largest merged batch and report the outcome for each silver listing."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    ModelRegistry(lake).adopt(tables.model_versions, tables.saved_models)
    jobs.ingest(lake, tables.path("listings"), tables.path("listing_updates"))
    jobs.score(lake)
    version_before = lake.silver.commit_of().version
    batch_sizes_df = tables.listing_updates.groupBy("batch_id").agg(
        F.count_distinct("update_id").alias("n")
    )
    if largest_batch := batch_sizes_df.orderBy(F.desc("n"), "batch_id").first():
        jobs.roll_back(lake, largest_batch.batch_id)
    return build_rollback_report(lake, version_before, lake.silver.commit_of().version)


def reproduce_logged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce a logged forest after silver changes; return both models' current predictions."""
    tables = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    original_df = lake.silver.rows_of(
        lake.silver.create_if_absent(to_silver(tables.listings))
    )
    run = jobs.train(lake)
    merge_into_silver(lake, to_silver(last_arrivals(tables.listing_updates)))
    _, comparison_df = audit.reproduce_run(lake, run.run_id)
    split = F.when(is_finite("price"), holdout.split("id")).alias("original_split")
    original_labels_df = original_df.select(
        "id", split, F.col("price").alias("original_price")
    )
    return original_labels_df.join(comparison_df, "id", "right")
