"""Commands that train, compare, register and apply price models."""

from __future__ import annotations

import json
from argparse import Action, Namespace
from dataclasses import asdict

from pricing_lake.cli.options import add_command
from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.models.learners import RandomForest
from pricing_lake.models.registry import PRODUCTION_BY_KEY, STAGES, ModelRegistry
from pricing_lake.models.search import search_models
from pricing_lake.models.tracking import Experiment
from pricing_lake.models.trials import labelled, training_data
from pricing_lake.plans import audit, experiments, features, jobs, training
from pricing_lake.schemas import PRICE_LABELS
from pricing_lake.sources.commits import as_utc
from pricing_lake.sources.inputs import InputTables, read_parquet
from pricing_lake.sources.lake import Lake


def add_commands(subparsers: Action) -> None:
    """Add this module's commands to the parser."""
    forest_options = ("--trees", "--depth")
    add_command(subparsers, "train", train, "--experiment", *forest_options)
    add_command(
        subparsers, "features", train_on_features, "--experiment", *forest_options
    )

    parser = add_command(subparsers, "search", search, "--experiment")
    parser.add_argument(
        "--seconds", type=float, default=600, help="the time budget (%(default)s)"
    )

    parser = add_command(
        subparsers, "retrain", retrain, "--labels", "--name", *forest_options
    )
    parser.add_argument(
        "--validate-from", type=as_utc, required=True, help="a UTC instant"
    )

    parser = add_command(subparsers, "reproduce", reproduce)
    parser.add_argument("run_id", help="the id of a run of the train command")

    add_command(subparsers, "runs", show_runs, "--experiment", "--rows")
    add_command(subparsers, "explain", explain, "--model", "--rows")

    parser = add_command(subparsers, "register", register, "--name")
    parser.add_argument("model", help="the model's address")

    parser = add_command(subparsers, "transition", transition, "--name")
    parser.add_argument("version", type=int)
    parser.add_argument("stage", type=str.capitalize, choices=STAGES)

    parser = add_command(subparsers, "import-models", import_models)
    parser.add_argument(
        "folder", help="holds model_versions.parquet and saved_models.parquet"
    )

    parser = add_command(subparsers, "score-keys", score_keys, "--model")
    parser.set_defaults(model=PRODUCTION_BY_KEY)
    parser.add_argument("keys", help="Parquet files with a listing_id column")
    parser.add_argument("output", help="a folder that does not exist yet")


def train(lake: Lake, args: Namespace) -> None:
    """Train the random forest price model on silver and print its URI."""
    print(jobs.train(lake, _build_forest(args), args.experiment).model_uri)


def train_on_features(lake: Lake, args: Namespace) -> None:
    """Publish silver as a feature table and release a model that looks up features by key."""
    run = jobs.train_with_feature_store(
        lake, lake.silver.read(), _build_forest(args), args.experiment
    )
    print(run.model_uri)


def search(lake: Lake, args: Namespace) -> None:
    """Search model families and hyperparameters on silver, and print the best model's URI."""
    with training_data(labelled(lake.silver.read())) as data:
        best_run = search_models(data, Experiment(lake, args.experiment), args.seconds)
    print(best_run.model_uri)


def retrain(lake: Lake, args: Namespace) -> None:
    """Retrain on observed prices and promote the model if it beats production on recent labels."""
    result = training.retrain_and_promote(
        ModelRegistry(lake),
        silver=lake.silver.read(),
        labels=read_parquet(lake.spark, args.labels, PRICE_LABELS),
        validate_from=args.validate_from,
        learner=_build_forest(args),
        name=args.name,
    )
    print(json.dumps(asdict(result)))


def reproduce(lake: Lake, args: Namespace) -> None:
    """Reproduce a run on its original silver version; print the new model URI if results match."""
    reproduced_run, _ = audit.reproduce_run(lake, args.run_id)
    print(reproduced_run.model_uri)


def show_runs(lake: Lake, args: Namespace) -> None:
    """Show an experiment's runs, best first."""
    experiment = Experiment(lake, args.experiment)
    leaderboard = experiments.build_leaderboard(
        experiment.runs(), experiment.run_metrics()
    )
    leaderboard.orderBy("trial_rank").show(args.rows, truncate=False)


def explain(lake: Lake, args: Namespace) -> None:
    """Show each feature's importance and the direction of its effect on a model's predictions."""
    jobs.explain(lake, args.model).orderBy("importance_rank").show(
        args.rows, truncate=False
    )


def register(lake: Lake, args: Namespace) -> None:
    """Register the model at a URI and print its new version."""
    registry = ModelRegistry(lake)
    print(registry.register(args.name, registry.load(args.model).run_id))


def transition(lake: Lake, args: Namespace) -> None:
    """Transition a registered model version to a stage."""
    ModelRegistry(lake).transition(args.name, args.version, args.stage)


def import_models(lake: Lake, args: Namespace) -> None:
    """Import the versions and models from an exported registry."""
    exported_tables = InputTables(lake.spark, args.folder)
    ModelRegistry(lake).adopt(
        exported_tables.model_versions, exported_tables.saved_models
    )


def score_keys(lake: Lake, args: Namespace) -> None:
    """Look up features by listing key and write them out with predictions."""
    keys = lake.spark.read.parquet(args.keys)
    loaded_model = ModelRegistry(lake).load(args.model)
    features.score_keys(FeatureStore(lake), loaded_model, keys).write.parquet(
        args.output
    )


def _build_forest(args: Namespace) -> RandomForest:
    return RandomForest(num_trees=args.trees, max_depth=args.depth)
