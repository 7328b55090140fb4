"""Reports over the experiment tracking tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.addresses import run_model_uri
from pricing_lake.operators.ordering import with_row_number

# The metric used to rank runs.
PRIMARY_METRIC = "val_r2_score"
LEADERBOARD_METRICS = (PRIMARY_METRIC, "val_rmse", "val_mae", "training_r2_score")


def get_final_metrics(metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pivot to one row per run with each metric's latest non-NaN value (the largest on a tie)."""
    latest_values = [
        F.max(
            F.when(F.col("metric_name") == name, F.struct("logged_at", "metric_value"))
        )
        .getField("metric_value")
        .alias(name)
        for name in metric_names
    ]
    valid_metrics = metrics.filter(
        F.col("metric_name").isin(*metric_names) & ~F.isnan("metric_value")
    )
    return valid_metrics.groupBy("run_id").agg(*latest_values)


def build_leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each run's main metrics and rank within its experiment. Unscored runs rank last."""
    runs_with_metrics = (
        runs.select("run_id", "experiment", "run_name", "run_status")
        .join(get_final_metrics(metrics, LEADERBOARD_METRICS), "run_id", "left")
        .withColumn("model_uri", run_model_uri(F.col("run_id")))
    )
    rank_order = [F.desc_nulls_last(PRIMARY_METRIC), "run_id"]
    return with_row_number(runs_with_metrics, "trial_rank", ["experiment"], rank_order)


def summarize_scores_by_parameter(
    runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Aggregate the scores of finished runs by experiment and parameter value."""
    return (
        _get_finished_run_scores(runs, metrics)
        .join(params, "run_id")
        .groupBy("experiment", "param_name", "param_value")
        .agg(
            F.count("*").alias("num_runs"),
            F.avg(PRIMARY_METRIC).alias("mean_r2"),
            F.min(PRIMARY_METRIC).alias("min_r2"),
            F.max(PRIMARY_METRIC).alias("max_r2"),
            _best_run().alias("best_run_id"),
        )
    )


def get_best_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the ``run_id`` of each experiment's best finished run, ignoring unscored runs."""
    return (
        _get_finished_run_scores(runs, metrics)
        .groupBy("experiment")
        .agg(_best_run().alias("run_id"))
    )


def _get_finished_run_scores(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    finished_runs = runs.filter("run_status = 'FINISHED'").select(
        "run_id", "experiment"
    )
    return finished_runs.join(get_final_metrics(metrics, [PRIMARY_METRIC]), "run_id")


def _best_run() -> Column:
    """Return an aggregate that selects the highest-scoring ``run_id`` (the smallest on a tie)."""
    return F.min_by("run_id", F.struct(0 - F.col(PRIMARY_METRIC), "run_id"))
