"""Primary key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """A key is null or duplicated. ``violations`` is the output of :func:`find_key_violations`."""

    def __init__(self, key: Sequence[str], violations: DataFrame):
        super().__init__(f"({', '.join(key)}) is null or repeated in some rows")
        self.violations = violations


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each null or duplicate key with its row count, distinct row count and violation type.

    Grouping by all columns first distributes the rows of a hot key across tasks.
    """
    violation_type = (
        F.when(_has_null(key), "null_key")
        .when(F.col("num_variants") > 1, "conflicting_rows")
        .when(F.col("num_rows") > 1, "repeated_row")
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("num_rows"), F.count("*").alias("num_variants"))
        .withColumn("violation", violation_type)
        .filter("violation IS NOT NULL")
    )


def require_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise KeyViolationError unless ``key`` is unique and non-null. Scans only the key columns."""
    counts_df = df.groupBy(*key).agg(F.count("*").alias("_copies"))
    if not counts_df.filter(_has_null(key) | (F.col("_copies") > 1)).isEmpty():
        raise KeyViolationError(key, find_key_violations(df, key))


def _has_null(key: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in key))
