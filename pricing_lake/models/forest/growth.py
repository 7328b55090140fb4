"""Level-wise training of all trees in a forest, with one pass over the binned rows per level."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, groupby, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.models.forest.bins import Binning
from pricing_lake.models.forest.draws import (
    node_seeds,
    sample_feature_subsets,
    tree_sampling_order,
)
from pricing_lake.models.forest.splits import (
    NO_SPLIT,
    OpenNodes,
    find_best_splits,
    variance,
)
from pricing_lake.models.learners import RandomForest
from pricing_lake.models.price_model import ModelInput, Tree
from pricing_lake.sources.scratch import TempWorkspace, cached

# Histogram size is independent of row count, so each task handles several partitions if possible.
PARTITIONS_PER_TASK = 16
# A task uses 24 bytes per (node, bin) pair in a job, and one bit per (row, node) pair in a tree.
MAX_SUMS_PER_JOB = 6_000_000
MAX_NODES_PER_TREE = 1024
# Nodes sample features in groups limited to this many candidate bins. Changing the limit changes
# which features a given seed selects.
_BINS_PER_DRAW = (256 << 20) // 24


@dataclass
class _GrowingTree:
    """A partial tree: each node's count, sum and sum of squares, and each internal node's split."""

    totals: dict[int, np.ndarray]
    decided: dict[int, int] = field(default_factory=dict)

    def split(self, node: int, split: int, left: np.ndarray) -> None:
        self.decided[node] = split
        self.totals |= {2 * node: left, 2 * node + 1: self.totals[node] - left}

    def open_children(self, node: int, max_depth: int) -> list[int]:
        if node not in self.decided or node.bit_length() >= max_depth:
            return []
        children = (2 * node, 2 * node + 1)
        return [n for n in children if abs(variance(self.totals[n])) >= math.ulp(1.0)]

    def opened(
        self, number: int, node_subsets: dict[int, np.ndarray], cached_nodes: Container
    ) -> OpenNodes:
        """Build the ``OpenNodes`` for this tree's next split search.

        If two open siblings have a cached parent histogram, only the smaller one is aggregated.
        """
        size = {node: (self.totals[node][0], node) for node in node_subsets}
        to_aggregate = [
            n
            for n in node_subsets
            if n // 2 not in cached_nodes or size[n] <= size.get(n ^ 1, size[n])
        ]
        ancestors = sorted(
            {
                node >> shift
                for node in node_subsets
                for shift in range(1, node.bit_length())
            }
        )
        totals = np.column_stack([self.totals[node] for node in node_subsets])
        ancestor_splits = {n: self.decided[n] for n in ancestors}
        subsets = np.stack(list(node_subsets.values()))
        return OpenNodes(
            number, ancestor_splits, list(node_subsets), to_aggregate, totals, subsets
        )

    def nodes(self, splits: np.ndarray, node: int = 1, position: int = 0) -> list[dict]:
        """Serialize a subtree in preorder, merging sibling leaves that have the same value."""
        if node not in self.decided:
            count, total, _ = self.totals[node].tolist()
            return [{"leaf_value": total / count}]
        left = self.nodes(splits, 2 * node, position + 1)
        right = self.nodes(splits, 2 * node + 1, position + 1 + len(left))
        if len(left) == 1 and left == right:
            return left
        input_pos, threshold, *_ = splits[self.decided[node]].tolist()
        children = {"left_pos": position + 1, "right_pos": position + 1 + len(left)}
        return [
            {"input_pos": input_pos, "threshold": threshold, **children},
            *left,
            *right,
        ]


def grow_forest(
    train_df: DataFrame, inputs: Sequence[ModelInput], forest: RandomForest
) -> list[Tree]:
    """Train the same trees as MLlib without materializing feature vectors.

    Prices must be whole numbers whose sum of squares is exactly representable as a double.
    """
    _validate_params(forest)
    spark = train_df.sparkSession
    root_totals = np.array(
        train_df.selectExpr("count(*)", "sum(price)", "sum(price * price)").first()
    )
    binning = Binning.fit(
        train_df, inputs, int(root_totals[0]), forest.max_bins, forest.seed
    )
    trees = [_GrowingTree({1: root_totals}) for _ in range(forest.num_trees)]
    subset_size = math.ceil(forest.max_features * len(inputs))
    seeds = node_seeds(spark, forest.seed)
    pending = deque(
        (tree_id, 1) for tree_id in reversed(range(len(trees))) if forest.max_depth
    )

    num_tasks = _num_tasks(train_df)
    binned_df = binning.blocks(train_df).repartitionById(
        num_tasks, F.spark_partition_id()
    )
    with cached(binned_df) as blocks_df, TempWorkspace(spark, "forest") as workspace:
        subsets_by_tree, result_dfs = defaultdict(dict), []
        while pending:
            group_seeds = list(
                islice(seeds, min(len(pending), _BINS_PER_DRAW // subset_size + 1))
            )
            subsets = sample_feature_subsets(group_seeds, len(inputs), subset_size)
            cumulative_bins = (binning.num_thresholds + 1)[subsets].sum(axis=1).cumsum()
            group_size = max(1, np.count_nonzero(cumulative_bins <= _BINS_PER_DRAW))
            # The first node that does not fit in the group still consumes its seed.
            seeds = chain(group_seeds[group_size + 1 :], seeds)
            cached_nodes, parent_dfs, subsets_by_tree, result_dfs = (
                subsets_by_tree,
                result_dfs,
                defaultdict(dict),
                [],
            )
            for subset in subsets[:group_size]:
                tree_id, node = pending.popleft()
                subsets_by_tree[tree_id][node] = subset
            for job in _iter_job_batches(subsets_by_tree, binning):
                open_nodes = [
                    trees[n].opened(n, node_subsets, cached_nodes[n])
                    for n, node_subsets in job
                ]
                min_leaf_rows = forest.min_samples_leaf
                splits_df = find_best_splits(
                    blocks_df, binning, open_nodes, parent_dfs, min_leaf_rows, num_tasks
                )
                if any(
                    n.bit_length() < forest.max_depth
                    for _, node_subsets in job
                    for n in node_subsets
                ):
                    result_dfs.append(splits_df := workspace.store(splits_df))
                for tree_id, node, split, left in splits_df.drop("sums").collect():
                    if split != NO_SPLIT:
                        trees[tree_id].split(node, split, np.array(left))
            pending.extendleft(
                (tree_id, child)
                for tree_id in tree_sampling_order(spark, subsets_by_tree)
                for node in subsets_by_tree[tree_id]
                for child in trees[tree_id].open_children(node, forest.max_depth)
            )
    return [Tree.from_nodes(tree.nodes(binning.splits)) for tree in trees]


def _validate_params(forest: RandomForest) -> None:
    min_count = min(forest.num_trees, forest.min_samples_leaf, forest.max_bins - 1)
    if (
        min_count < 1
        or not 0 <= forest.max_depth <= 30
        or not 0 < forest.max_features <= 1
    ):
        raise ValueError(f"{forest} has a setting out of range")


def _num_tasks(train_df: DataFrame) -> int:
    """Scale the task count with the input in multiples of the core count, up to one per partition."""
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = train_df.select("price").rdd.getNumPartitions()
    return min(
        num_partitions,
        num_cores * math.ceil(num_partitions / (num_cores * PARTITIONS_PER_TASK)),
    )


def _iter_job_batches(
    subsets_by_tree: dict[int, dict], binning: Binning
) -> Iterator[list[tuple[int, dict]]]:
    """Yield nodes and their feature subsets in batches whose histograms fit in task memory."""
    nodes = (
        (tree_id, node)
        for tree_id, node_subsets in subsets_by_tree.items()
        for node in sorted(node_subsets)
    )
    for job in batched(nodes, max(1, MAX_SUMS_PER_JOB // binning.offsets[-1])):
        yield [
            (tree_id, {node: subsets_by_tree[tree_id][node] for _, node in batch})
            for tree_id, tree_nodes in groupby(job, lambda pair: pair[0])
            for batch in batched(tree_nodes, MAX_NODES_PER_TREE)
        ]
