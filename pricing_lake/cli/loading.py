"""Commands that load listings into bronze, silver and gold."""

from __future__ import annotations

from argparse import Action, Namespace

from pricing_lake.cli.options import add_command
from pricing_lake.models.learners import RandomForest
from pricing_lake.models.registry import ModelRegistry
from pricing_lake.plans import jobs, journal, medallion, quality
from pricing_lake.schemas import LISTING_UPDATES, LISTINGS, UPDATE_BATCHES
from pricing_lake.sources.inputs import read_parquet
from pricing_lake.sources.lake import Lake


def add_commands(subparsers: Action) -> None:
    """Add this module's commands to the parser."""
    input_options = ("--listings", "--updates")
    add_command(subparsers, "all", run_all, *input_options, "--trees", "--depth")
    add_command(subparsers, "check", check, *input_options, "--rows")
    add_command(subparsers, "ingest", ingest, *input_options)

    parser = add_command(subparsers, "score", score, "--model")
    parser.add_argument(
        "--unscored", action="store_true", help="keep the scores that silver has"
    )

    parser = add_command(subparsers, "catch-up", catch_up, *input_options, "--model")
    parser.add_argument(
        "--batches", required=True, help="the Parquet files of the delivery log"
    )

    parser = add_command(subparsers, "withdraw", withdraw, "--model")
    parser.add_argument("batch", type=int, help="the id of a merged batch")


def run_all(lake: Lake, args: Namespace) -> None:
    """Ingest, train, release the model, score and build gold; print the model URI."""
    forest = RandomForest(num_trees=args.trees, max_depth=args.depth)
    print(jobs.run_raw_to_gold(lake, args.listings, args.updates, forest).model_uri)


def check(lake: Lake, args: Namespace) -> None:
    """Show each batch's null ids, duplicates, ambiguous matches and stale rows."""
    listings = read_parquet(lake.spark, args.listings, LISTINGS)
    updates = read_parquet(lake.spark, args.updates, LISTING_UPDATES)
    quality.validate_batches(listings, updates).orderBy("batch_id").show(args.rows)


def ingest(lake: Lake, args: Namespace) -> None:
    """Load the export and the new update batches into bronze and silver."""
    jobs.ingest(lake, args.listings, args.updates)


def score(lake: Lake, args: Namespace) -> None:
    """Score silver with a model and rebuild gold."""
    jobs.score(lake, args.model, only_unscored=args.unscored)


def catch_up(lake: Lake, args: Namespace) -> None:
    """Process new batches sequentially through bronze, scored silver and gold."""
    medallion.run_medallion(
        lake,
        listings=read_parquet(lake.spark, args.listings, LISTINGS),
        updates=read_parquet(lake.spark, args.updates, LISTING_UPDATES),
        delivered=journal.parse_delivery_log(
            read_parquet(lake.spark, args.batches, UPDATE_BATCHES)
        ),
        model=ModelRegistry(lake).load(args.model).model,
    )
    for table in (lake.bronze, lake.silver, lake.gold):
        lake.publish(table)


def withdraw(lake: Lake, args: Namespace) -> None:
    """Roll back a merged batch in bronze, silver and gold, preserving later batches."""
    jobs.roll_back(lake, args.batch, args.model)
