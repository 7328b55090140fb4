"""Batch and streaming readers for Parquet inputs with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricing_lake import schemas


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns of a Parquet file or directory.

    The file schema is validated first because Spark would read a missing column as nulls.
    """
    schemas.require_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream."""
    if spark.read.schema(schema).parquet(path).inputFiles():
        schemas.require_columns(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    # A file stream treats a plain path as a directory, whereas a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from records, using Arrow so reading it needs no Python worker."""
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


@dataclass(frozen=True)
class InputTables:
    """The service's input tables, each stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schema)

    @cached_property
    def listings(self) -> DataFrame:
        """The initial export, one row per listing."""
        return self._read("listings", schemas.LISTINGS)

    @cached_property
    def listing_updates(self) -> DataFrame:
        """Raw full-row updates for new and changed listings."""
        return self._read("listing_updates", schemas.LISTING_UPDATES)

    @cached_property
    def update_batches(self) -> DataFrame:
        """One row per delivered update batch."""
        return self._read("update_batches", schemas.UPDATE_BATCHES)

    @cached_property
    def price_labels(self) -> DataFrame:
        """Observed listing prices."""
        return self._read("price_labels", schemas.PRICE_LABELS)

    @cached_property
    def score_requests(self) -> DataFrame:
        """Requests to score a listing by its ID."""
        return self._read("score_requests", schemas.SCORE_REQUESTS)

    @cached_property
    def experiment_runs(self) -> DataFrame:
        """One row per past training run."""
        return self._read("experiment_runs", schemas.EXPERIMENT_RUNS)

    @cached_property
    def run_params(self) -> DataFrame:
        """One row per past run and parameter."""
        return self._read("run_params", schemas.RUN_PARAMS)

    @cached_property
    def run_metrics(self) -> DataFrame:
        """All metric values logged by past runs."""
        return self._read("run_metrics", schemas.RUN_METRICS)

    @cached_property
    def model_versions(self) -> DataFrame:
        """The model registry, one row per name and version."""
        return self._read("model_versions", schemas.MODEL_VERSIONS)

    @cached_property
    def registry_events(self) -> DataFrame:
        """Pending model registry events."""
        return self._read("registry_events", schemas.REGISTRY_EVENTS)

    @cached_property
    def saved_models(self) -> DataFrame:
        """Models saved by past runs, one row per model."""
        return self._read("saved_models", schemas.SAVED_MODELS)
