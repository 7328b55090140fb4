"""Shared operator helpers for reading documents, tokenising text and joining results back.

Operators read ``doc_id`` and ``text``, both nullable, and treat null text as empty. Ids need not
be unique. When an operator returns its input columns, a result column replaces any input column
of the same name. No other column names are reserved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.sources.scratch import TempWorkspace

WHITE_SPACE = " \t\n\v\f\r"

# The key combines the id and a text hash, so it is stable across retries and handles duplicate ids.
DOCUMENT_KEY_COLUMNS = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``documents`` Parquet table from a directory."""
    return spark.read.parquet(f"{directory}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE)) != ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside an array function's lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_with_keys(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and ``columns``. Keys sort in id order, nulls last."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_key"
        ),
        F.xxhash64(text_or_empty()).alias("text_key"),
        *columns,
    )


def document_struct() -> Column:
    """Pack all columns into a struct named ``document`` to avoid column name collisions."""
    return F.struct("*").alias("document")


def join_document_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join each ``document_struct`` to ``attributes``, which must be unique by document key."""
    return select_with_keys(docs, document_struct()).join(
        attributes, DOCUMENT_KEY_COLUMNS, "left"
    )


def unpack_documents(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand a ``document_struct`` into columns, adding or replacing those in ``results``."""
    document = F.col("document")
    for name, result in results.items():
        document = document.withField(name, result)
    return rows.select(document.alias("document")).select("document.*")


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    key: str,
    workspace: TempWorkspace,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their per-group aggregates on a join key that may be heavily skewed.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle. An aggregate does not, so it is materialized first, which also reveals if it is small.
    """
    return rows.join(workspace.store(aggregates), key, how)


@contextmanager
def steps(rows: DataFrame, label: str) -> Iterator[TempWorkspace]:
    """Yield a workspace that cleans up each step's shuffle files once its output is written.

    Later steps read the stored table, so those files would only waste executor disk space.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with TempWorkspace(rows.sparkSession, label) as workspace:
            yield workspace
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
