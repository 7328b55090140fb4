"""Training jobs: fit and log a model, explain it, and promote it to production."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions import holdout
from pricing_lake.functions.values import is_finite
from pricing_lake.models.feature_store import FeatureLookup
from pricing_lake.models.learners import PRICE_FOREST, Learner
from pricing_lake.models.preparation import VECTOR_FEATURES
from pricing_lake.models.registry import PRICE_MODEL, ModelRegistry
from pricing_lake.models.scoring import prediction
from pricing_lake.models.shapley import rank_features, shapley_values
from pricing_lake.models.tracking import Experiment, Run
from pricing_lake.models.trials import labelled, training_data, filter_train_split
from pricing_lake.operators.lookup import lookup_join
from pricing_lake.operators.sampling import draw, prefilter_sample_candidates
from pricing_lake.schemas import FEATURES
from pricing_lake.sources.commits import as_utc
from pricing_lake.sources.scratch import materialize
from pricing_lake.sources.versioned_table import VersionedTable

logger = logging.getLogger(__name__)

BACKGROUND_SIZE = 100
NUM_EXAMPLES = 50


def train_and_log(
    experiment: Experiment,
    rows: DataFrame,
    learner: Learner = PRICE_FOREST,
    key: str = "id",
    features: Sequence[str] = VECTOR_FEATURES,
    run_name: str | None = None,
    lookups: Sequence[FeatureLookup] = (),
) -> Run:
    """Train on rows with ``price`` and ``split``, and log the run with its model and lookups."""
    with training_data(rows, key, features) as data:
        run = replace(
            data.trial(learner), name=run_name or learner.run_name, lookups=lookups
        )
    return _log_run(experiment, run)


def train_on_version(
    experiment: Experiment,
    table: VersionedTable,
    version: int,
    learner: Learner = PRICE_FOREST,
    features: Sequence[str] = VECTOR_FEATURES,
    num_partitions: int | None = None,
    params: Mapping[str, object] | None = None,
) -> Run:
    """Train on a listing table version and log the parameters needed to reproduce the run."""
    labelled_df = labelled(table.spark.table(experiment.lake.publish(table, version)))
    with training_data(labelled_df, "id", features, num_partitions) as data:
        run = data.trial(learner)
    lineage = {
        "table": table.name,
        "table_version": version,
        "split": holdout.SPLIT_RULE,
    }
    return _log_run(
        experiment, replace(run, params={**run.params, **lineage, **(params or {})})
    )


def register_and_promote(registry: ModelRegistry, name: str, run: Run) -> int:
    """Register a run's model as the next version of ``name`` and promote it to production."""
    version = registry.register(name, run.run_id)
    registry.transition(name, version, "Production")
    return version


def sample_background(rows: DataFrame, size: int = BACKGROUND_SIZE) -> DataFrame:
    """Sample training rows as the background dataset that supplies values for masked features."""
    return draw(filter_train_split(rows), size)


def sample_examples(rows: DataFrame, size: int = NUM_EXAMPLES) -> DataFrame:
    """Sample the validation rows whose predictions will be explained."""
    return draw(rows.filter(F.col("split") == holdout.VALIDATION), size)


def explain_run(experiment: Experiment, run: Run, rows: DataFrame) -> DataFrame:
    """Save Shapley values for sampled rows and the feature importance ranking as run artifacts."""
    sample_sizes = {holdout.TRAIN: BACKGROUND_SIZE, holdout.VALIDATION: NUM_EXAMPLES}
    candidates = prefilter_sample_candidates(rows, "split", sample_sizes)
    shapley_df = shapley_values(
        run.model, sample_examples(candidates), sample_background(candidates)
    )
    shapley_df = experiment.save_artifact(run.run_id, "shapley_values", shapley_df)
    experiment.save_artifact(
        run.run_id, "feature_importance", rank_features(shapley_df)
    )
    return shapley_df


@dataclass(frozen=True)
class ChallengerResult:
    """Result of evaluating a retrained model against the production model."""

    incumbent_version: int
    candidate_version: int
    num_train: int
    num_val: int
    incumbent_mae: float | None
    candidate_mae: float | None
    baseline_mae: float | None
    production_version: int


def retrain_and_promote(
    registry: ModelRegistry,
    silver: DataFrame,
    labels: DataFrame,
    validate_from: datetime | str,
    learner: Learner = PRICE_FOREST,
    name: str = PRICE_MODEL,
) -> ChallengerResult:
    """Train on prices observed before ``validate_from`` and validate on the rest.

    The candidate is always registered. It is promoted only if its mean absolute error is lower
    than that of the current production model.
    """
    incumbent = registry.load(f"models:/{name}/production")
    cutoff = F.lit(as_utc(validate_from).isoformat()).cast("timestamp_ntz")
    valid_labels = labels.filter(
        is_finite("price") & F.col("observed_at").isNotNull()
    ).distinct()
    features = silver.selectExpr("id", "true AS found", *FEATURES)
    labelled_df = materialize(
        lookup_join(valid_labels, features, {"listing_id": "id"})
        .filter("found")
        .withColumn("split", holdout.side(F.col("observed_at") >= cutoff)),
        "labelled",
    )
    run = train_and_log(Experiment(registry.lake), labelled_df, learner, key="label_id")

    mean_price = filter_train_split(labelled_df).agg(F.avg("price")).first()[0]
    reference_predictions = (
        prediction(incumbent.model, labelled_df),
        F.lit(mean_price),
    )
    mae_exprs = (
        F.avg(F.abs(F.col("price") - predicted)) for predicted in reference_predictions
    )
    incumbent_mae, baseline_mae = (
        labelled_df.filter(F.col("observed_at") >= cutoff).agg(*mae_exprs).first()
    )
    candidate_mae = run.metrics.get("val_mae")
    should_promote = candidate_mae is not None and candidate_mae < incumbent_mae
    version = (
        register_and_promote(registry, name, run)
        if should_promote
        else registry.register(name, run.run_id)
    )
    return ChallengerResult(
        incumbent_version=incumbent.version,
        candidate_version=version,
        num_train=int(run.metrics["num_train"]),
        num_val=int(run.metrics["num_val"]),
        incumbent_mae=incumbent_mae,
        candidate_mae=candidate_mae,
        baseline_mae=baseline_mae,
        production_version=version if should_promote else incumbent.version,
    )


def _log_run(experiment: Experiment, run: Run) -> Run:
    experiment.log(run)
    logger.info("%s is saved at %s", run.name, run.model_uri)
    return run
