"""Run the pricing service's jobs against a lake, or inspect its tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricing_lake.cli import loading, modelling, streams, tables
from pricing_lake.models.registry import ModelNotFoundError
from pricing_lake.operators.keys import KeyViolationError
from pricing_lake.plans.audit import NotReproducedError
from pricing_lake.plans.withdrawal import RollbackNotAllowedError
from pricing_lake.schemas import SchemaMismatchError
from pricing_lake.session import create_spark_session
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import (
    ConcurrentWriteError,
    VersionNotFoundError,
)

# These errors have self-explanatory messages, so they are reported without a traceback.
_EXPECTED_ERRORS = (
    ConcurrentWriteError,
    KeyViolationError,
    ModelNotFoundError,
    NotReproducedError,
    RollbackNotAllowedError,
    SchemaMismatchError,
    VersionNotFoundError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="pricing-lake", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--database", default="pricing", help="where SQL finds the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (loading, modelling, streams, tables):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in a new Spark session unless one is given."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricing_lake").setLevel(logging.INFO)
    try:
        args.run(Lake(spark or create_spark_session(), args.lake, args.database), args)
    except _EXPECTED_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
