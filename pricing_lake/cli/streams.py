"""Commands that run a stream until it has caught up or, given an interval, until it is stopped."""

from __future__ import annotations

from argparse import Action, Namespace

from pricing_lake.cli.options import add_command
from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.models.registry import PRODUCTION_BY_KEY, ModelRegistry
from pricing_lake.schemas import LISTINGS
from pricing_lake.sources.inputs import read_parquet
from pricing_lake.sources.lake import Lake
from pricing_lake.streaming import monitoring, requests, upserts
from pricing_lake.streaming.runner import StreamSource


def add_commands(subparsers: Action) -> None:
    """Add the ``stream`` command, with one subcommand per stream."""
    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current as files arrive."
    )
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="STREAM")
    input_options = ("--listings", "--updates", "--interval")
    add_command(stream_subparsers, "bronze", bronze, *input_options)
    add_command(stream_subparsers, "gold", gold, *input_options, "--model")
    add_command(stream_subparsers, "features", features, *input_options)
    add_command(stream_subparsers, "activity", activity, "--updates", "--interval")
    add_command(
        stream_subparsers, "errors", errors, "--labels", "--interval", "--model"
    )
    parser = add_command(stream_subparsers, "answers", answers, "--interval", "--model")
    parser.set_defaults(model=PRODUCTION_BY_KEY)
    parser.add_argument(
        "--requests", required=True, help="where the requests' files arrive"
    )


def bronze(lake: Lake, args: Namespace) -> None:
    """Merge incoming updates into bronze."""
    listings = read_parquet(lake.spark, args.listings, LISTINGS)
    upserts.stream_into_bronze(
        lake, listings, StreamSource(args.updates, args.interval)
    ).awaitTermination()


def gold(lake: Lake, args: Namespace) -> None:
    """Score incoming updates, merge them into silver and refresh gold."""
    model = ModelRegistry(lake).load(args.model).model
    listings = read_parquet(lake.spark, args.listings, LISTINGS)
    source = StreamSource(args.updates, args.interval)
    upserts.stream_into_silver(
        lake, listings, source, model, with_gold=True
    ).awaitTermination()


def features(lake: Lake, args: Namespace) -> None:
    """Upsert each listing's latest update into the feature table."""
    listings = read_parquet(lake.spark, args.listings, LISTINGS)
    source = StreamSource(args.updates, args.interval)
    upserts.stream_into_features(
        FeatureStore(lake), listings, source
    ).awaitTermination()


def activity(lake: Lake, args: Namespace) -> None:
    """Count incoming updates per day and neighbourhood."""
    monitoring.stream_activity(
        lake, StreamSource(args.updates, args.interval)
    ).awaitTermination()


def errors(lake: Lake, args: Namespace) -> None:
    """Track a model's daily error against incoming price labels."""
    model = ModelRegistry(lake).load(args.model).model
    source = StreamSource(args.labels, args.interval)
    monitoring.stream_model_errors(
        lake, source, lake.silver.read(), model
    ).awaitTermination()


def answers(lake: Lake, args: Namespace) -> None:
    """Score each incoming request once, predicting its price from the feature table."""
    loaded_model = ModelRegistry(lake).load(args.model)
    requests.stream_predictions(
        lake, StreamSource(args.requests, args.interval), loaded_model
    ).awaitTermination()
