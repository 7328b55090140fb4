"""Reproduce a logged training run from its metadata and its table's version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.holdout import SPLIT_RULE
from pricing_lake.models.learners import learner_from_params
from pricing_lake.models.registry import ModelRegistry
from pricing_lake.models.scoring import predictions
from pricing_lake.models.tracking import Experiment, Run, runs_table
from pricing_lake.plans.training import train_on_version
from pricing_lake.sources.lake import Lake

TOLERANCE = 1e-6


class NotReproducedError(ValueError):
    """A run cannot be reproduced from its metadata, or the retrained model's predictions differ."""


def reproduce_run(lake: Lake, run_id: str) -> tuple[Run, DataFrame]:
    """Retrain a run's model using only its logged metadata, and log the result as a new run.

    Both models are then loaded by URI and score the current table. Returns the new run and its
    artifact of ``id``, ``prediction`` and ``reproduced_prediction``. Raises VersionNotFoundError
    if the logged version no longer exists, and NotReproducedError if the predictions differ.
    """
    original_run = runs_table(lake).read().filter(F.col("run_id") == run_id).first()
    if original_run is None:
        raise NotReproducedError(f"there is no run {run_id!r}")
    params = original_run.params
    if "table_version" not in params or params["split"] != SPLIT_RULE:
        raise NotReproducedError(
            f"the run {run_id} does not name rows that can be read again"
        )
    table = lake.table(params["table"])
    reproduced_run = train_on_version(
        Experiment(lake, original_run.experiment),
        table,
        int(params["table_version"]),
        learner_from_params(params["learner"], params),
        features=params["features"].split(","),
        num_partitions=int(params["num_partitions"]),
        params={"reproduces": run_id},
    )

    registry = ModelRegistry(lake)
    listings = table.read()
    models = [
        registry.load(run.model_uri).model for run in (original_run, reproduced_run)
    ]
    scored = listings.select("id", predictions(models, listings).alias("both"))
    comparison = Experiment(lake, original_run.experiment).save_artifact(
        reproduced_run.run_id,
        "comparison",
        scored.selectExpr(
            "id", "both[0] AS prediction", "both[1] AS reproduced_prediction"
        ),
    )
    num_mismatches = comparison.filter(
        f"abs(prediction - reproduced_prediction) > {TOLERANCE}"
    ).count()
    if num_mismatches:
        raise NotReproducedError(
            f"{reproduced_run.run_id} differs from {run_id} on {num_mismatches} listings"
        )
    return reproduced_run, comparison
