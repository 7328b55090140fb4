"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6%.
_LOG2_REGISTERS = 15


def approx_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    *exact_aggs: Column,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``exact_aggs`` per group, plus a column such as ``p95`` for each percentile.

    Each estimate is a value from the group with a relative rank error of at most ``rank_error``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(column, quantiles, math.ceil(1 / rank_error))
    return (
        df.groupBy(*group_by)
        .agg(*exact_aggs, estimates.alias("_estimates"))
        .withColumns(
            {f"p{p}": F.col("_estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("_estimates")
    )


def approx_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-missing count and approximate distinct count of each column.

    The estimate depends only on the set of values, not on order, partitioning or duplicates.
    """
    dtypes = dict(df.dtypes)

    def build_hash_sql(name: str) -> str:
        value = (
            f"nanvl(`{name}`, NULL)"
            if dtypes[name] in ("double", "float")
            else f"`{name}`"
        )
        return f"nvl2({value}, xxhash64(`{name}`), NULL) AS `{name}`"

    def build_summary_sql(name: str) -> str:
        sketch = f"hll_sketch_agg(`{name}`, {_LOG2_REGISTERS}) AS sketch"
        return f"struct(count(`{name}`) AS num_values, {sketch}) AS `{name}`"

    # A sketch's running estimate depends on insertion order, but the estimate of a union does not.
    estimate = "hll_sketch_estimate(hll_union(summary.sketch, summary.sketch))"
    return (
        df.selectExpr(*map(build_hash_sql, columns))
        .selectExpr(*map(build_summary_sql, columns))
        .unpivot([], None, "column_name", "summary")
        .selectExpr(
            "column_name", "summary.num_values", f"{estimate} AS approx_distinct"
        )
    )


def frequent_keys(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return non-null keys with a frequency of at least ``min_support``, with ``count`` and ``total``.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives.
    A second pass counts only those, so neither pass shuffles the long tail of keys.
    """
    keys = df.select(key).filter(F.col(key).isNotNull())
    candidates = keys.freqItems([key], support=min_support / 2).first()[0]
    total = keys.count()
    return (
        keys.filter(F.col(key).isin(candidates))
        .groupBy(key)
        .count()
        .filter(F.col("count") >= min_support * total)
        .withColumn("total", F.lit(total).cast("bigint"))
    )
