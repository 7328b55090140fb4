"""End-to-end jobs. Each takes data locations, can be rerun, and publishes what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.models.learners import PRICE_FOREST, Learner
from pricing_lake.models.registry import (
    PRICE_MODEL,
    PRICE_MODEL_BY_KEY,
    PRODUCTION,
    ModelCatalog,
    ModelRegistry,
)
from pricing_lake.models.shapley import summarize_effects
from pricing_lake.models.tracking import DEFAULT_EXPERIMENT, Experiment, Run
from pricing_lake.models.trials import labelled
from pricing_lake.plans import bronze
from pricing_lake.plans.features import (
    LISTING_FEATURES,
    build_listing_lookups,
    publish_listing_features,
)
from pricing_lake.plans.gold import rebuild_gold
from pricing_lake.plans.silver import UNSCORED, refresh_silver, score_silver
from pricing_lake.plans.training import (
    sample_background,
    sample_examples,
    register_and_promote,
    train_and_log,
    train_on_version,
)
from pricing_lake.plans.withdrawal import roll_back_batch
from pricing_lake.schemas import LISTING_UPDATES, LISTINGS
from pricing_lake.sources.inputs import read_parquet
from pricing_lake.sources.lake import Lake


def ingest(lake: Lake, listings_path: str, updates_path: str) -> None:
    """Load the export into bronze, merge each new batch as its own version, and refresh silver.

    Files may arrive in any order: late-arriving rows are merged as an additional version, and the
    result matches a single run over all files. Nothing is committed if there is no new data.
    """
    listings = read_parquet(lake.spark, listings_path, LISTINGS)
    updates = read_parquet(lake.spark, updates_path, LISTING_UPDATES)
    lake.bronze.create_if_absent(listings)
    bronze.merge_deliveries(lake, updates)
    refresh_silver(lake)
    lake.publish(lake.bronze)
    lake.publish(lake.silver)


def train(
    lake: Lake, learner: Learner = PRICE_FOREST, experiment: str = DEFAULT_EXPERIMENT
) -> Run:
    """Train on a 75% split of the priced listings in silver, and log the run."""
    version = lake.silver.commit_of().version
    return train_on_version(Experiment(lake, experiment), lake.silver, version, learner)


def explain(lake: Lake, model_uri: str = PRODUCTION) -> DataFrame:
    """Return the magnitude and direction of each feature's effect on a sample of predictions."""
    model = ModelRegistry(lake).load(model_uri).model
    labelled_rows = labelled(lake.silver.read())
    return summarize_effects(
        model, sample_examples(labelled_rows), sample_background(labelled_rows)
    )


def score(
    lake: Lake,
    model_uri: str = PRODUCTION,
    catalog: ModelCatalog | None = None,
    only_unscored: bool = False,
) -> None:
    """Write the predictions of the model at ``model_uri`` into silver, and rebuild gold.

    The URI is resolved against the lake's own registry unless another catalog is given.
    ``only_unscored`` limits scoring to listings added or changed since the last scoring run.
    """
    loaded_model = (catalog or ModelRegistry(lake).catalog()).load(model_uri)
    score_silver(lake, loaded_model.model, UNSCORED if only_unscored else None)
    rebuild_gold(lake)
    lake.publish(lake.silver)
    lake.publish(lake.gold)


def roll_back(lake: Lake, batch_id: int, model_uri: str = PRODUCTION) -> None:
    """Roll back a merged batch in all layers, scoring the restored rows with the given model."""
    roll_back_batch(lake, batch_id, ModelRegistry(lake).load(model_uri).model)
    for table in (lake.bronze, lake.silver, lake.gold):
        lake.publish(table)


def train_with_feature_store(
    lake: Lake,
    silver: DataFrame,
    learner: Learner = PRICE_FOREST,
    experiment: str = DEFAULT_EXPERIMENT,
) -> Run:
    """Publish silver as features, train using lookups, and promote a model that scores by key."""
    store = FeatureStore(lake)
    publish_listing_features(store, silver)
    lookups = build_listing_lookups(store)
    prices = store.read_table(LISTING_FEATURES).selectExpr("id AS listing_id", "price")
    run = train_and_log(
        Experiment(lake, experiment),
        store.training_set(labelled(prices, "listing_id"), lookups, label="price"),
        learner,
        key="listing_id",
        run_name=f"{learner.run_name}_feature_store",
        lookups=lookups,
    )
    register_and_promote(ModelRegistry(lake), PRICE_MODEL_BY_KEY, run)
    return run


def run_raw_to_gold(
    lake: Lake, listings_path: str, updates_path: str, learner: Learner = PRICE_FOREST
) -> Run:
    """Ingest the data, train and promote a new model, then score silver and build gold."""
    ingest(lake, listings_path, updates_path)
    run = train(lake, learner)
    register_and_promote(ModelRegistry(lake), PRICE_MODEL, run)
    score(lake)
    return run
