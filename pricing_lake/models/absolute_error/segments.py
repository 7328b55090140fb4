"""A shallow price tree with exact absolute-error splits, grown one level at a time.

Prices are whole cents, so costs are integers and ties are exact. All computation uses counts of
distinct rows; only a few statistics per candidate threshold are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pricing_lake.functions.values import is_finite
from pricing_lake.models.learners import MIN_LEAF_ROWS
from pricing_lake.models.preparation import Preprocessor
from pricing_lake.schemas import DOUBLE, STRING, struct_of
from pricing_lake.sources.inputs import from_records
from pricing_lake.sources.scratch import materialize

THRESHOLDS_PER_PASS = 32

_NODE_FEATURE_KEY = ["node_path", "feature"]
_SPLITS_SCHEMA = struct_of(node_path=STRING, feature=STRING, threshold=DOUBLE)
_THRESHOLDS_SCHEMA = struct_of(
    node_path=STRING, feature=STRING, thresholds=ArrayType(DOUBLE)
)
_RANGES_SCHEMA = struct_of(
    node_path=STRING, feature=STRING, ranges=ArrayType(ArrayType(DOUBLE))
)


class _SplitStats(NamedTuple):
    """The row count and cost on each side of a threshold."""

    threshold: float
    left_rows: int
    right_rows: int
    left_cost: int
    right_cost: int


def grow_segment_tree(
    df: DataFrame,
    inputs: Sequence[str],
    max_depth: int = 3,
    min_leaf_rows: int = MIN_LEAF_ROWS,
    thresholds_per_pass: int = THRESHOLDS_PER_PASS,
) -> DataFrame:
    """Fit a segment tree and return one row per node.

    The output columns are node_path, num_rows, median_cents, cost_cents, feature and threshold.

    A node's cost is the sum of absolute deviations from its median price. It is split at the
    threshold with the lowest combined child cost, provided that is below its own cost; rows at or
    below the threshold go left. Ties are broken by input name in alphabetical order, then by
    lowest threshold. Missing values are imputed with the mean.
    """
    priced_df = df.filter(is_finite("price"))
    preprocessor = Preprocessor.fit(priced_df, inputs)
    imputed_cols = [preprocessor.filled(name).alias(name) for name in inputs]
    cents = F.round(F.col("price") * 100).cast("bigint").alias("cents")
    points_df = materialize(
        priced_df.groupBy(*imputed_cols, cents).count(), "segment-points"
    )
    points_df = points_df.withColumn("node_path", F.lit("T"))

    splits = {}
    for depth in range(max_depth):
        level_df = points_df.filter(F.length("node_path") == depth + 1)
        level_splits = _find_best_splits(
            level_df, inputs, min_leaf_rows, thresholds_per_pass
        )
        if not level_splits:
            break
        splits |= level_splits
        points_df = points_df.withColumn(
            "node_path", F.concat("node_path", _branch_direction(level_splits))
        )

    records = [
        dict(zip(_SPLITS_SCHEMA.names, (path, *split)))
        for path, split in splits.items()
    ]
    splits_df = from_records(df.sparkSession, records, _SPLITS_SCHEMA)
    return _node_statistics(points_df).join(splits_df, "node_path", "left")


def _branch_direction(splits: dict[str, tuple[str, float]]) -> Column:
    """Return 'L' or 'R' for rows in split nodes, and an empty string otherwise."""
    directions = [
        F.when(
            F.col("node_path") == path,
            F.when(F.col(name) <= threshold, "L").otherwise("R"),
        )
        for path, (name, threshold) in splits.items()
    ]
    return F.coalesce(*directions, F.lit(""))


def _find_best_splits(
    points_df: DataFrame,
    inputs: Sequence[str],
    min_leaf_rows: int,
    thresholds_per_pass: int,
) -> dict[str, tuple[str, float]]:
    """Return the best input and threshold for each node where splitting reduces the cost.

    Uses branch and bound: each pass evaluates a limited number of thresholds per input. As the
    threshold increases, the left cost is non-decreasing and the right cost is non-increasing,
    which gives a lower bound on the cost of any skipped threshold. Later passes search only the
    ranges that could still contain the optimum.
    """
    value_counts_df = (
        points_df.unpivot(
            ["node_path", "cents", "count"], list(inputs), "feature", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("node_path", "feature", "value", "cents")
        .agg(F.sum("count").alias("count"))
    )
    candidates_df = values_df = value_counts_df.select(
        *_NODE_FEATURE_KEY, "value"
    ).distinct()
    split_stats: dict[tuple[str, str], list[_SplitStats]] = {}
    best: dict[str, tuple[int, str, float]] = {}
    while selections := _pick_thresholds(candidates_df, thresholds_per_pass):
        for path, name, *fields in _evaluate_splits(
            value_counts_df, selections
        ).collect():
            stats = _SplitStats(*fields)
            split_stats.setdefault((path, name), []).append(stats)
            # The maximum value leaves the node unsplit. Its empty name sorts first, so it wins ties.
            if (
                not stats.right_rows
                or min(stats.left_rows, stats.right_rows) >= min_leaf_rows
            ):
                cost = stats.left_cost + stats.right_cost
                candidate = (cost, name if stats.right_rows else "", stats.threshold)
                best[path] = min(best.get(path, candidate), candidate)
        unresolved = [
            s for s in selections if s["num_candidates"] > len(s["thresholds"])
        ]
        if not unresolved:
            break
        for selection in unresolved:
            path = selection["node_path"]
            selection["ranges"] = _promising_ranges(
                split_stats[path, selection["feature"]], best[path][0]
            )
        ranges_df = from_records(points_df.sparkSession, unresolved, _RANGES_SCHEMA)
        candidates_df = values_df.join(ranges_df, _NODE_FEATURE_KEY).filter(
            "exists(ranges, range -> range[0] < value AND value < range[1])"
        )
    return {
        path: (name, threshold) for path, (_, name, threshold) in best.items() if name
    }


def _pick_thresholds(candidates_df: DataFrame, limit: int) -> list[dict]:
    """Select up to ``limit`` evenly spaced quantiles per node and input, including the maximum."""
    quantiles = F.percentile_approx(
        "value", [step / limit for step in range(1, limit + 1)]
    )
    selections_df = candidates_df.groupBy(*_NODE_FEATURE_KEY).agg(
        F.array_distinct(quantiles).alias("thresholds"),
        F.count("*").alias("num_candidates"),
    )
    return [row.asDict() for row in selections_df.collect()]


def _evaluate_splits(
    value_counts_df: DataFrame, selections: Sequence[dict]
) -> DataFrame:
    """Return the node path, feature and ``_SplitStats`` fields for each selected threshold."""
    thresholds_df = from_records(
        value_counts_df.sparkSession, selections, _THRESHOLDS_SCHEMA
    )
    branches_df = (
        value_counts_df.join(thresholds_df, _NODE_FEATURE_KEY)
        .withColumn("threshold", F.explode("thresholds"))
        .withColumn("goes_left", F.col("value") <= F.col("threshold"))
    )
    return (
        _compute_median_and_cost(
            branches_df, [*_NODE_FEATURE_KEY, "threshold", "goes_left"]
        )
        .groupBy(*_NODE_FEATURE_KEY, "threshold")
        .agg(
            F.expr("sum(if(goes_left, num_rows, 0)) AS left_rows"),
            F.expr("sum(if(goes_left, 0, num_rows)) AS right_rows"),
            F.expr("sum(if(goes_left, cost_cents, 0)) AS left_cost"),
            F.expr("sum(if(goes_left, 0, cost_cents)) AS right_cost"),
        )
    )


def _promising_ranges(
    split_stats: Sequence[_SplitStats], best_cost: int
) -> list[list[float]]:
    """Return the ranges between evaluated thresholds that could match or beat ``best_cost``."""
    sentinel = _SplitStats(-math.inf, 0, 0, 0, 0)
    return [
        [low.threshold, high.threshold]
        for low, high in pairwise([sentinel, *sorted(split_stats)])
        if low.left_cost + high.right_cost <= best_cost
    ]


def _node_statistics(points_df: DataFrame) -> DataFrame:
    """Compute the row count, median and cost of every node from each point's leaf path."""
    ancestors_sql = (
        "transform(sequence(1, length(node_path)), depth -> left(node_path, depth))"
    )
    leaves_df = points_df.groupBy("node_path", "cents").agg(
        F.sum("count").alias("count")
    )
    nodes_df = leaves_df.withColumn("node_path", F.explode(F.expr(ancestors_sql)))
    return _compute_median_and_cost(nodes_df, ["node_path"])


def _compute_median_and_cost(
    counts_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute num_rows, median_cents and cost_cents for each group of price counts.

    The window runs over one row per distinct price. The total absolute deviation from the median
    is the sum of the gaps between adjacent prices, each weighted by the smaller of the row counts
    on its two sides.
    """
    group_window = Window.partitionBy(*group_by)
    ordered_window = group_window.orderBy("cents")
    lower_median_sql = "min(if(2 * so_far >= num_rows, cents, NULL))"
    upper_median_sql = "min(if(2 * so_far > num_rows, cents, NULL))"
    return (
        counts_df.groupBy(*group_by, "cents")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "num_rows": F.sum("count").over(group_window),
                "so_far": F.sum("count").over(ordered_window),
                "step": F.lead("cents").over(ordered_window) - F.col("cents"),
            }
        )
        .groupBy(*group_by, "num_rows")
        .agg(
            F.expr(f"({lower_median_sql} + {upper_median_sql}) / 2 AS median_cents"),
            F.expr(
                "nvl(sum(step * least(so_far, num_rows - so_far)), 0) AS cost_cents"
            ),
        )
    )
