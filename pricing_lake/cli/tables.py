"""Commands that query, inspect and compact the lake's tables."""

from __future__ import annotations

from argparse import Action, Namespace

from pricing_lake.cli.options import add_command
from pricing_lake.models.feature_store import FeatureStore
from pricing_lake.sources import inspection
from pricing_lake.sources.commits import as_utc
from pricing_lake.sources.lake import Lake
from pricing_lake.sources.versioned_table import VersionedTable, VersionNotFoundError

_REPORTS = {
    "history": inspection.history,
    "columns": inspection.describe,
    "files": inspection.list_files,
    "inventory": inspection.file_inventory,
}
_TABLE_HELP = "a table or feature table, such as listings_bronze"


def add_commands(subparsers: Action) -> None:
    """Add this module's commands to the parser."""
    parser = add_command(subparsers, "sql", run_sql, "--rows")
    parser.add_argument("statement", help='as in "SELECT * FROM pricing.listings_gold"')

    parser = add_command(subparsers, "show", show, "--rows")
    parser.add_argument("table", help=_TABLE_HELP)
    time_travel_group = parser.add_mutually_exclusive_group()
    time_travel_group.add_argument("--version", type=int, help="a version number")
    time_travel_group.add_argument("--at", type=as_utc, help="a UTC instant")

    parser = add_command(subparsers, "inspect", inspect, "--rows")
    parser.add_argument("table", help=_TABLE_HELP)
    parser.add_argument("report", choices=_REPORTS)

    add_command(subparsers, "compact", compact).add_argument("table", help=_TABLE_HELP)


def run_sql(lake: Lake, args: Namespace) -> None:
    """Run a SQL query over the latest version of all tables."""
    for database in (lake, FeatureStore(lake).lake):
        for table in database.tables():
            database.publish(table)
    lake.spark.sql(args.statement).show(args.rows, truncate=False)


def show(lake: Lake, args: Namespace) -> None:
    """Show a table's first rows, optionally as of a version or timestamp."""
    table = _get_existing_table(lake, args.table)
    commit = table.commit_of(table.version_at(args.at) if args.at else args.version)
    sort_columns = commit.layout.key or commit.schema.names[:1]
    table.rows_of(commit).orderBy(*sort_columns).show(args.rows)


def inspect(lake: Lake, args: Namespace) -> None:
    """Show a table's history, columns or files."""
    _REPORTS[args.report](_get_existing_table(lake, args.table)).show(
        args.rows, truncate=False
    )


def compact(lake: Lake, args: Namespace) -> None:
    """Compact a table into one directory after many merges, so that reads need no join."""
    _get_existing_table(lake, args.table).compact()


def _get_existing_table(lake: Lake, name: str) -> VersionedTable:
    for table in (*lake.tables(), *FeatureStore(lake).lake.tables()):
        if table.name == name:
            return table
    raise VersionNotFoundError(f"{lake.location} has no table {name}")
