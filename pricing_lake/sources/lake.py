"""A directory of versioned tables and the SQL database that exposes them as views."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from pricing_lake.functions.values import text_sql
from pricing_lake.schemas import GOLD_KEY
from pricing_lake.sources.commits import UNKEYED, TableLayout
from pricing_lake.sources.files import Folder
from pricing_lake.sources.scratch import new_scratch_path
from pricing_lake.sources.versioned_table import VersionedTable

LISTING_LAYOUT = TableLayout(key=("id",), partition_by=("host_is_superhost",))

_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class Lake:
    """Versioned tables stored under ``location`` that can be published as views in ``database``."""

    def __init__(self, spark: SparkSession, location: str, database: str = "pricing"):
        _require_identifier(database)
        self.spark = spark
        self.location = Folder(spark, location).location
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory, with a unique database name."""
        return cls(
            spark, new_scratch_path(spark, "lake"), f"pricing_{uuid.uuid4().hex[:12]}"
        )

    def table(self, name: str, layout: TableLayout = UNKEYED) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        _require_identifier(name)
        return VersionedTable(self.spark, f"{self.location}/{name}", layout)

    def tables(self) -> list[VersionedTable]:
        """List the existing tables in the lake, sorted by name."""
        names = filter(_IDENTIFIER.fullmatch, Folder(self.spark, self.location).names())
        return [table for table in map(self.table, names) if table.exists()]

    @cached_property
    def bronze(self) -> VersionedTable:
        """Raw listings, one row per ID."""
        return self.table("listings_bronze", LISTING_LAYOUT)

    @cached_property
    def silver(self) -> VersionedTable:
        """Listings enriched with a size score and, after scoring, a predicted price."""
        return self.table("listings_silver", LISTING_LAYOUT)

    @cached_property
    def gold(self) -> VersionedTable:
        """Actual and predicted price totals, aggregated by ``GOLD_KEY``."""
        return self.table("listings_gold", TableLayout(key=GOLD_KEY, null_is_key=True))

    @cached_property
    def journal(self) -> VersionedTable:
        """All updates ingested by the batch jobs, with one version per run."""
        return self.table("updates_journal", TableLayout(key=("update_id",)))

    @cached_property
    def quarantine(self) -> VersionedTable:
        """Incoming rows with no listing ID."""
        return self.table("updates_quarantine", TableLayout(key=("update_id",)))

    def sql_name(self, table: VersionedTable, version: int | None = None) -> str:
        """Return the qualified view name for a published table or a specific version of it."""
        return f"{self.database}.{table.name}" + (
            "" if version is None else f"_v{version}"
        )

    def publish(self, table: VersionedTable, version: int | None = None) -> str:
        """Create or update a view of the table's latest version and return the view name.

        If ``version`` is given, publish that version as ``<table>_v<version>`` for SQL time travel.
        """
        view_name = self.sql_name(table, version)
        query = table.view_sql(version)
        location = text_sql(self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        # Replacing a view drops it first, whereas ALTER keeps it available to readers.
        action = "ALTER" if self.spark.catalog.tableExists(view_name) else "CREATE"
        self.spark.sql(f"{action} VIEW {view_name} AS {query}")
        return view_name


def _require_identifier(name: str) -> None:
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid table or database name")
