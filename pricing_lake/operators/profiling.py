"""Column statistics. Columns are unpivoted into rows, so one small aggregation covers them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.functions.metrics import correlation
from pricing_lake.functions.values import finite, finite_sql, without_residue_sql


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows with the ``keep`` columns, column_name, number and text.

    Strings go to ``text``. Numbers and booleans go to ``number``, with NaN replaced by null.
    """
    dtypes = dict(df.dtypes)
    value_exprs, unpivot_pairs = [], []
    for index, name in enumerate(columns):
        alias = f"_value_{index}"
        if dtypes[name] == "string":
            value_exprs.append(f"`{name}` AS {alias}")
            unpivot_pairs.append(f"(_no_number, {alias}) AS `{name}`")
        else:
            value_exprs.append(f"{finite_sql(name)} AS {alias}")
            unpivot_pairs.append(f"({alias}, _no_text) AS `{name}`")
    wide = df.selectExpr(
        *keep, *value_exprs, "double(NULL) AS _no_number", "string(NULL) AS _no_text"
    )
    unpivot = f"UNPIVOT INCLUDE NULLS ((number, text) FOR column_name IN ({', '.join(unpivot_pairs)}))"
    return df.sparkSession.sql(f"SELECT * FROM {{wide}} {unpivot}", wide=wide)


def profile_columns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count missing and distinct values per column; add statistics and correlation for doubles."""
    counts = (
        stack_columns(df, columns)
        .groupBy("column_name", "number", "text")
        .count()
        .withColumn("missing", F.expr("number IS NULL AND text IS NULL"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(missing, count, 0)) AS num_missing"),
            F.expr("count_if(NOT missing) AS num_distinct"),
        )
    )
    double_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "double"
    ]
    numeric_stats = (
        stack_columns(df.withColumn("y", finite(label)), double_columns, keep=["y"])
        .filter("number IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.avg("number").alias("mean_value"),
            F.stddev_pop("number").alias("std_value"),
            correlation("number", "y").alias(f"{label}_correlation"),
        )
    )
    return counts.join(numeric_stats, "column_name", "left")


def compute_drift(
    baseline: DataFrame, incoming: DataFrame, columns: Sequence[str], batch: str
) -> DataFrame:
    """Compute the drift of ``incoming`` from ``baseline`` for each batch and column.

    String columns report the number of rows whose value is not in the baseline, treating null as an
    empty string. Others report the batch mean and its shift from the baseline in standard deviations.
    """
    dtypes = dict(baseline.dtypes)
    is_text = F.col("column_name").isin(
        [name for name in columns if dtypes[name] == "string"]
    )
    text = F.coalesce("text", F.lit("")).alias("text")
    baseline_stats = (
        stack_columns(baseline, columns)
        .groupBy("column_name", text)
        .agg(
            F.lit(True).alias("known"),
            F.avg("number").alias("known_mean"),
            F.when(F.min("number") < F.max("number"), F.stddev_pop("number")).alias(
                "known_std"
            ),
        )
    )
    batch_stats = (
        stack_columns(incoming, columns, keep=[batch])
        .groupBy(batch, "column_name", text)
        .agg(
            F.count("*").alias("num_rows"),
            F.expr("count_if(number IS NULL AND text IS NULL) AS num_missing"),
            F.avg("number").alias("mean"),
        )
    )
    # Numeric columns have no text value, so each is already reduced to one row per batch.
    return (
        batch_stats.join(baseline_stats, ["column_name", "text"], "left")
        .groupBy(batch, "column_name")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.sum("num_missing").alias("num_missing"),
            F.sum(F.when(is_text, F.expr("if(known, 0, num_rows)"))).alias(
                "num_unseen"
            ),
            F.max("mean").alias("batch_mean"),
            F.max(F.expr(without_residue_sql("(mean - known_mean) / known_std"))).alias(
                "mean_shift"
            ),
        )
    )
