"""Inspect the history, schema and files of a versioned table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.schemas import BIGINT, BOOLEAN, STRING, struct_of
from pricing_lake.sources.commits import SEGMENT, WRITE
from pricing_lake.sources.inputs import from_records
from pricing_lake.sources.versioned_table import VersionedTable

_COMMIT_FIELDS = """
    version bigint, committed_at timestamp_ntz, operation string, num_rows bigint,
    written struct<num_inserted: bigint, num_updated: bigint, num_deleted: bigint>,
    segments array<struct<folder: string>>, progress map<string, bigint>
"""
_DESCRIPTION_SCHEMA = struct_of(
    column_name=STRING, data_type=STRING, is_partition=BOOLEAN, location=STRING
)
# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def history(table: VersionedTable) -> DataFrame:
    """Return one row per version, newest first, with its timestamp, operation and row counts."""
    count_cols = ("num_inserted", "num_updated", "num_deleted")
    return (
        _read_commit_records(table)
        .selectExpr(
            "version",
            "committed_at",
            "operation",
            *(f"coalesce(written.{name}, 0) AS {name}" for name in count_cols),
            "num_rows",
            "progress",
        )
        .orderBy(F.desc("version"))
    )


def describe(table: VersionedTable) -> DataFrame:
    """Return one row per column of the latest version, with partitioning and table location."""
    commit = table.commit_of()
    columns = [
        {
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "is_partition": field.name in commit.layout.partition_by,
            "location": table.location,
        }
        for field in commit.schema
    ]
    return from_records(table.spark, columns, _DESCRIPTION_SCHEMA)


def read_all_versions(table: VersionedTable) -> DataFrame:
    """Union all table snapshots with a ``version`` column, filling missing columns with nulls."""
    snapshots = [
        table.rows_of(commit).withColumn("version", F.lit(commit.version).cast(BIGINT))
        for commit in table.commits()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), snapshots
    )


def list_files(table: VersionedTable) -> DataFrame:
    """List all data files and commit records with their sizes, without opening them."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(table.location).select(
        F.when(F.col("path").endswith(".json"), "commit")
        .otherwise("data")
        .alias("kind"),
        "path",
        F.col("length").alias("num_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def file_inventory(table: VersionedTable) -> DataFrame:
    """Count the rows, referenced data files and bytes for each version and partition."""
    commit = table.commit_of()
    partition_cols = list(commit.layout.partition_by)
    file_stats_df = (
        list_files(table)
        .groupBy(
            F.regexp_extract("path", rf"/({WRITE}=\w+/{SEGMENT}=\d+)/", 1).alias(
                "folder"
            ),
            *(
                _extract_partition_value(c).cast(commit.schema[c].dataType).alias(c)
                for c in partition_cols
            ),
        )
        .agg(F.count("*").alias("num_files"), F.sum("num_bytes").alias("num_bytes"))
    )
    folders_df = _read_commit_records(table).select(
        "version", F.explode("segments.folder").alias("folder")
    )
    counts_df = (
        read_all_versions(table)
        .groupBy("version", *partition_cols)
        .agg(F.count("*").alias("num_rows"))
    )
    return (
        counts_df.unionByName(
            folders_df.join(file_stats_df, "folder"), allowMissingColumns=True
        )
        .groupBy("version", *partition_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("num_rows", "num_files", "num_bytes")
            )
        )
        .filter("num_rows > 0")
    )


def _read_commit_records(table: VersionedTable) -> DataFrame:
    return table.spark.read.schema(_COMMIT_FIELDS).json(table.commit_folder.location)


def _extract_partition_value(name: str) -> Column:
    value = F.regexp_extract("path", rf"/{WRITE}=.*/{name}=([^/]+)/", 1)
    return F.when(~value.isin("", _NULL_PARTITION), value)
