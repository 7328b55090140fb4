"""Histogram-based split finding for many nodes in a single Spark job.

Each task aggregates its rows by node and bin. The partial histograms are shuffled by tree, and
only the selected splits are collected to the driver. Prices are whole numbers, so the sums are
exact in any order, and the larger sibling's histogram can be derived by subtracting the smaller
sibling's from the parent's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricing_lake.models.forest.bins import Binning, unpack_block

NO_SPLIT = -1

# ``sums`` is a node's histogram: the count, sum and sum of squares of its prices in each bin.
_HISTOGRAM_SCHEMA = "tree int, node bigint, sums binary"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class OpenNodes:
    """The nodes of one tree pending a split. The root is 1; node n has children 2n and 2n + 1.

    ``decided`` maps their ancestors to split indices, parents first. Rows are aggregated only for
    the ``counted`` nodes. ``totals`` has one row each for the nodes' counts, sums and sums of
    squares. ``offered`` holds each node's feature subset as a row of input positions.
    """

    number: int
    decided: Mapping[int, int]
    nodes: Sequence[int]
    counted: Sequence[int]
    totals: np.ndarray
    offered: np.ndarray

    def path(self, node: int) -> frozenset[tuple[int, int]]:
        """Return the (split, branch) pairs on the path from the root to ``node``."""
        path_nodes = (node >> shift for shift in range(node.bit_length() - 1))
        return frozenset((self.decided[child // 2], child % 2) for child in path_nodes)


def variance(totals: np.ndarray) -> np.ndarray:
    """Compute the price variance from a count, sum and sum of squares."""
    count, total, sum_squares = totals
    return (sum_squares - total * total / count) / count


def find_best_splits(
    blocks_df: DataFrame,
    binning: Binning,
    trees: Sequence[OpenNodes],
    parent_dfs: Sequence[DataFrame],
    min_leaf_rows: int,
    num_tasks: int,
) -> DataFrame:
    """Return each open node's histogram, best ``split`` (or NO_SPLIT) and ``left`` child totals.

    ``parent_dfs`` are earlier results. They must include the parent histogram of every node that
    is not aggregated directly.
    """
    histograms_df = blocks_df.mapInArrow(
        partial(_build_histograms, binning, trees), _HISTOGRAM_SCHEMA
    )
    for parent_df in parent_dfs:
        histograms_df = histograms_df.union(parent_df.select(histograms_df.columns))
    select_splits = partial(_merge_and_select_splits, binning, trees, min_leaf_rows)
    partitioned_df = histograms_df.repartitionById(num_tasks, "tree")
    return partitioned_df.mapInArrow(
        select_splits, f"{_HISTOGRAM_SCHEMA}, split bigint, left array<double>"
    )


def _build_histograms(
    binning: Binning, trees: Sequence[OpenNodes], batches: Batches
) -> Batches:
    """Build partial histograms for the ``counted`` nodes from one task's blocks.

    All trees train on the same rows, so they often make the same splits, possibly in a different
    order. Nodes with the same split conditions contain the same rows, so their histogram is
    computed only once.
    """
    sums_by_path, work_items = {}, []
    for tree in trees:
        if new_nodes := [
            node for node in tree.counted if tree.path(node) not in sums_by_path
        ]:
            sums = np.zeros((3, len(new_nodes), binning.offsets[-1]))
            sums_by_path.update(zip(map(tree.path, new_nodes), sums.swapaxes(0, 1)))
            work_items.append((replace(tree, counted=new_nodes), sums))
    for bins, prices in (
        unpack_block(block) for batch in batches for block in batch["block"]
    ):
        goes_left = cache(partial(_goes_left, bins, binning.splits))
        row_major_bins = bins.T.copy()
        for tree, tree_sums in work_items:
            assignments = _assign_rows_to_nodes(tree, goes_left, len(prices))
            rows = np.flatnonzero(assignments > 0)
            nodes = assignments[rows].astype(int) - 1
            _add_rows(
                tree_sums,
                binning,
                nodes,
                row_major_bins.take(rows, axis=0).T.copy(),
                prices[rows],
            )
    for tree in trees:
        sums = np.stack(
            [sums_by_path[tree.path(node)] for node in tree.counted], axis=1
        )
        yield _to_record_batch(tree.number, tree.counted, sums)


def _add_rows(
    sums: np.ndarray,
    binning: Binning,
    nodes: np.ndarray,
    bins: np.ndarray,
    prices: np.ndarray,
) -> None:
    squares = prices * prices
    for column, column_bins, offset in zip(binning.columns, bins, binning.offsets):
        is_rare = column_bins != column.usual
        rows = (
            np.flatnonzero(is_rare)
            if 2 * np.count_nonzero(is_rare) < len(column_bins)
            else slice(None)
        )
        flat_indices = nodes[rows] * column.num_bins
        flat_indices += column_bins[rows]
        column_sums = sums[:, :, offset : offset + column.num_bins]
        for moment, weights in zip(column_sums, (None, prices[rows], squares[rows])):
            moment += np.bincount(flat_indices, weights, moment.size).reshape(
                moment.shape
            )
        column_sums[:, :, column.usual] = 0


def _merge_and_select_splits(
    binning: Binning, trees: Sequence[OpenNodes], min_leaf_rows: int, batches: Batches
) -> Batches:
    """Merge partial histograms, derive siblings by subtraction, and select each tree's splits."""
    sums_by_tree = {}
    for batch in batches:
        for tree_id, node, partial_sums in zip(*batch.to_pydict().values()):
            node_sums = sums_by_tree.setdefault(tree_id, {})
            node_sums[node] = node_sums.get(node, 0) + np.frombuffer(
                partial_sums
            ).reshape(3, -1)
    for tree in trees:
        if node_sums := sums_by_tree.get(tree.number):
            histograms = [
                node_sums[n] if n in node_sums else node_sums[n // 2] - node_sums[n ^ 1]
                for n in tree.nodes
            ]
            sums = np.stack(histograms, axis=1)
            split, left = _select_best_splits(binning, tree, sums, min_leaf_rows)
            yield _to_record_batch(
                tree.number, tree.nodes, sums, split=split, left=left.T.tolist()
            )


def _select_best_splits(
    binning: Binning, tree: OpenNodes, sums: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each node's split by maximum variance reduction, breaking ties by subset order."""
    splits = binning.splits
    ranks = _rank_candidate_inputs(binning, tree)
    nodes, split_ids = np.nonzero(ranks < tree.offered.shape[1])
    starts, stops = (
        binning.offsets[splits["column"]] + splits[bound] for bound in ("start", "stop")
    )
    prefix_sums = np.pad(sums.astype(np.int64).cumsum(axis=2), ((0, 0), (0, 0), (1, 0)))
    range_sums = (
        prefix_sums[:, nodes, stops[split_ids]]
        - prefix_sums[:, nodes, starts[split_ids]]
    )
    parent = tree.totals[:, nodes]
    left = np.where(splits["to_left"][split_ids], range_sums, parent - range_sums)
    right = parent - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = variance(parent) - left[0] / parent[0] * variance(left)
        gains -= right[0] / parent[0] * variance(right)
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
    max_gains = np.zeros(len(tree.nodes))
    np.maximum.at(max_gains, nodes, gains)
    best = np.flatnonzero((gains == max_gains[nodes]) & (gains > 0))
    best = best[np.argsort(ranks[nodes[best], split_ids[best]], kind="stable")]
    best = best[np.unique(nodes[best], return_index=True)[1]]
    best_splits = np.full(len(tree.nodes), NO_SPLIT)
    left_totals = np.zeros(tree.totals.shape)
    best_splits[nodes[best]], left_totals[:, nodes[best]] = (
        split_ids[best],
        left[:, best],
    )
    return best_splits, left_totals


def _rank_candidate_inputs(binning: Binning, tree: OpenNodes) -> np.ndarray:
    """Rank each split's input within each node's feature subset; use the subset size if absent."""
    subset_size = tree.offered.shape[1]
    ranks = np.full(
        (len(tree.nodes), len(binning.num_thresholds)), subset_size, np.int32
    )
    np.put_along_axis(ranks, tree.offered, np.arange(subset_size), axis=1)
    return ranks[:, binning.splits["input"]]


def _goes_left(bins: np.ndarray, splits: np.ndarray, number: int) -> np.ndarray:
    *_, column, start, stop, to_left = splits[number].tolist()
    in_range = np.packbits((bins[column] >= start) & (bins[column] < stop))
    return in_range if to_left else ~in_range


def _assign_rows_to_nodes(
    tree: OpenNodes, goes_left: Callable[[int], np.ndarray], num_rows: int
) -> np.ndarray:
    """Return the 1-based index in ``tree.counted`` of each row's node, or 0 if it is not listed.

    Rows are routed down the tree using packed bitmasks.
    """
    node_masks = {1: np.packbits(np.ones(num_rows, bool))}
    for node, split in tree.decided.items():
        parent_mask = node_masks.pop(node)
        node_masks[2 * node] = parent_mask & goes_left(split)
        node_masks[2 * node + 1] = parent_mask ^ node_masks[2 * node]
    counted_masks = np.stack([node_masks[node] for node in tree.counted])
    node_indices = np.arange(1, len(counted_masks) + 1)
    assignments = np.zeros(num_rows, np.min_scalar_type(len(counted_masks)))
    for bit in reversed(range(len(counted_masks).bit_length())):
        assignments += assignments
        bit_plane = np.bitwise_or.reduce(counted_masks[node_indices >> bit & 1 == 1])
        assignments += np.unpackbits(bit_plane, count=num_rows)
    return assignments


def _to_record_batch(
    tree: int, nodes: Sequence[int], sums: np.ndarray, **extra_columns: Sequence
) -> pa.RecordBatch:
    tree_ids = pa.array([tree] * len(nodes), pa.int32())
    serialized = [histogram.tobytes() for histogram in sums.swapaxes(0, 1)]
    return pa.record_batch(
        {"tree": tree_ids, "node": nodes, "sums": serialized, **extra_columns}
    )
