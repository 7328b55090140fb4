"""CLI options shared by several commands."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pricing_lake.models.learners import PRICE_FOREST
from pricing_lake.models.registry import PRICE_MODEL, PRODUCTION
from pricing_lake.models.tracking import DEFAULT_EXPERIMENT
from pricing_lake.sources.lake import Lake

_SHARED_OPTIONS = {
    "--listings": {"required": True, "help": "the Parquet files of the initial export"},
    "--updates": {"required": True, "help": "the Parquet files of the listing updates"},
    "--labels": {"required": True, "help": "the Parquet files of the observed prices"},
    "--experiment": {
        "default": DEFAULT_EXPERIMENT,
        "help": "the experiment (%(default)s)",
    },
    "--trees": {
        "type": int,
        "default": PRICE_FOREST.num_trees,
        "help": "trees (%(default)s)",
    },
    "--depth": {
        "type": int,
        "default": PRICE_FOREST.max_depth,
        "help": "levels (%(default)s)",
    },
    "--model": {"default": PRODUCTION, "help": "the model's address (%(default)s)"},
    "--name": {"default": PRICE_MODEL, "help": "the registered name (%(default)s)"},
    "--interval": {
        "help": 'keep running and look for files this often, as in "1 minute"'
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to show (%(default)s)",
    },
}


def add_command(
    subparsers: Action,
    name: str,
    handler: Callable[[Lake, Namespace], None],
    *shared_options: str,
) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for option in shared_options:
        parser.add_argument(option, **_SHARED_OPTIONS[option])
    return parser
