"""Storage for intermediate results that tolerates executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_workspace: ContextVar[TempWorkspace | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricing-lake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage, freezes any partition-dependent values, and gives the optimizer
    accurate size statistics. The caller may read the result at any time, so the files are kept
    until the application ends or an enclosing :func:`short_lived` block exits.
    """
    if workspace := _active_workspace.get():
        return workspace.store(rows)
    location = new_scratch_path(rows.sparkSession, label)
    materialized_df = _write_and_reload(rows, location)
    file_system, path = _resolve_hadoop_path(rows.sparkSession, location)
    file_system.deleteOnExit(path)
    return materialized_df


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that this thread materialized within the block."""
    with TempWorkspace(spark, "short-lived") as workspace:
        token = _active_workspace.set(workspace)
        try:
            yield
        finally:
            _active_workspace.reset(token)


class TempWorkspace:
    """A checkpoint subdirectory for temporary tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._location = new_scratch_path(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self._location)
        file_system.delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in this workspace. The result is readable until the block exits."""
        return _write_and_reload(rows, f"{self._location}/{next(self._numbers)}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block and unpersist them on exit.

    The lineage is preserved and lost partitions are recomputed, so ``rows`` must be deterministic.
    Caching also gives the optimizer accurate size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
