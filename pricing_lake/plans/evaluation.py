"""Compare registered models and route scoring requests to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.metrics import regression_metrics
from pricing_lake.functions.values import is_finite
from pricing_lake.models.price_model import PriceModel
from pricing_lake.models.registry import ModelCatalog
from pricing_lake.models.scoring import predict_with_selected_model, predictions
from pricing_lake.operators.lookup import lookup_join, compute_per_distinct_key
from pricing_lake.operators.ordering import with_row_number
from pricing_lake.schemas import FEATURES
from pricing_lake.sources.limits import prefer_adaptive_broadcasts, limit_task_size
from pricing_lake.sources.scratch import materialize


def compare_versions(
    catalog: ModelCatalog, silver: DataFrame, labels: DataFrame
) -> DataFrame:
    """Evaluate every registered version on observed prices, and rank the versions per model name.

    Each listing is scored once per model, even if it has multiple labels or versions share a model.
    """
    valid_labels = (
        labels.filter(is_finite("price"))
        .select("label_id", "listing_id", "price")
        .distinct()
    )
    labeled_listings = silver.join(
        labels.selectExpr("listing_id AS id").distinct(), "id", "left_semi"
    )

    def evaluate_models(models: dict[str, PriceModel]) -> DataFrame:
        scores = labeled_listings.select(
            "id", predictions(list(models.values()), labeled_listings).alias("scores")
        )
        return materialize(
            lookup_join(valid_labels, scores, {"listing_id": "id"})
            .selectExpr("price", "posexplode_outer(scores) AS (position, prediction)")
            .groupBy("position")
            .agg(*regression_metrics())
            .withColumn(
                "run_id", F.get(F.lit(list(models)).cast("array<string>"), "position")
            ),
            "version-metrics",
        )

    batch_metrics = list(map(evaluate_models, catalog.load_runs(catalog.versions))) or [
        evaluate_models({})
    ]
    metrics = reduce(DataFrame.union, batch_metrics)
    version_metrics = (
        catalog.versions.join(
            catalog.saved_models.select("run_id", "model_kind"), "run_id"
        )
        .join(metrics, "run_id", "left")
        .selectExpr(
            *("model_name", "model_version", "stage", "model_kind"),
            *("nvl(num_rows, 0) AS num_rows", "rmse", "mae", "r2_score"),
        )
    )
    best_first = [F.desc_nulls_last("r2_score"), F.desc("model_version")]
    return with_row_number(version_metrics, "version_rank", ["model_name"], best_first)


def compute_price_impact(
    silver: DataFrame, production: PriceModel, staging: PriceModel
) -> DataFrame:
    """Summarize per neighbourhood how promoting ``staging`` would change the stored predictions."""
    scores = (
        predictions([production, staging], silver)
        .cast("array<float>")
        .cast("array<double>")
    )
    return (
        silver.select("neighbourhood_cleansed", scores.alias("both"))
        .selectExpr(
            "neighbourhood_cleansed", "both[0] AS production", "both[1] AS staging"
        )
        .groupBy("neighbourhood_cleansed")
        .agg(
            F.expr("count(*) AS num_listings"),
            F.expr("avg(production) AS mean_production"),
            F.expr("avg(staging) AS mean_staging"),
            F.expr("avg(abs(staging - production)) AS mean_abs_change"),
            F.expr("max(abs(staging - production)) AS max_abs_change"),
            F.expr("count_if(staging > production) AS num_raised"),
        )
    )


def score_by_model_uri(
    catalog: ModelCatalog, silver: DataFrame, requests: DataFrame
) -> DataFrame:
    """Score each distinct request with the model referenced by its ``model_uri``.

    Each (listing, model) pair is scored once, and only one batch of models is loaded at a time.
    Unknown listings are scored with all features missing. Requests whose URI cannot be resolved
    are kept with a null run id and prediction.
    """
    resolved_uris = catalog.resolve(requests.select("model_uri").distinct())
    runs = materialize(
        resolved_uris.select("model_uri", "run_id").dropna(), "addresses"
    )
    distinct_requests = requests.select(
        "request_id", "listing_id", "model_uri"
    ).distinct()
    routed = lookup_join(distinct_requests, runs, {"model_uri": "model_uri"}).drop(
        "model_uri"
    )
    features = silver.selectExpr("id", "true AS found", *FEATURES)

    def score_pairs(pairs: DataFrame) -> DataFrame:
        def materialize_scores(df: DataFrame, scores: Column) -> DataFrame:
            found = F.col("found").isNotNull().alias("found")
            scored = df.select(
                *pairs.columns, found, scores.cast("float").alias("prediction")
            )
            return materialize(scored, "scores")

        enriched = lookup_join(pairs, features, {"listing_id": "id"})
        scored_batches = []
        for models in catalog.load_runs(runs):
            # Include pairs with a null run id in the first batch to avoid an extra lookup.
            batch = enriched.filter(
                F.coalesce(
                    F.col("run_id").isin(list(models)), F.lit(not scored_batches)
                )
            )
            scored_batches.append(
                materialize_scores(
                    batch, predict_with_selected_model("run_id", models, batch)
                )
            )
        return reduce(
            DataFrame.union,
            scored_batches or [materialize_scores(enriched, F.lit(None))],
        )

    # Materialize each step so that the driver does not have to hold all broadcasts at once.
    with prefer_adaptive_broadcasts(requests.sparkSession), limit_task_size(
        requests, silver
    ):
        return compute_per_distinct_key(
            materialize(routed, "routed"), ["listing_id", "run_id"], score_pairs
        )
