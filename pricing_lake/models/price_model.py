"""Common representation for saving and scoring price models, regardless of training algorithm.

A prediction is the intercept, plus a weighted sum of the preprocessed inputs, plus the mean tree
prediction. Methods that take ``columns`` run inside Spark tasks, on one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1

# Above either limit, scanning all rows for each node is slower than per-row lookups.
MAX_PACKED_NODES = 2048
MAX_DISTINCT_SPLITS_PER_TREE = 64

Columns = Mapping[str, pa.Array]


@dataclass(frozen=True)
class ModelInput:
    """A single standardized model input, ``(x - centre) / spread``.

    If ``category`` is None, x is the feature value, or ``fill`` when it is missing. Otherwise x is
    1 if the feature equals ``category`` and 0 if not, treating null as an empty string.
    """

    feature: str
    category: str | None
    fill: float | None
    centre: float
    spread: float
    weight: float = 0.0

    @property
    def is_numeric(self) -> bool:
        """Whether the source feature is numeric or boolean rather than a string."""
        return self.category is None

    def scale(self, x: float | np.ndarray) -> float | np.ndarray:
        """Return the standardized value of x."""
        return (x - self.centre) / self.spread


def get_feature_names(inputs: Sequence[ModelInput]) -> list[str]:
    """Return the distinct feature names used by the inputs, in order of first appearance."""
    return list(dict.fromkeys(item.feature for item in inputs))


def preprocess(inputs: Sequence[ModelInput], columns: Columns) -> np.ndarray:
    """Preprocess a batch into a matrix with one row per input and one column per listing."""
    matrix = np.empty((len(inputs), len(next(iter(columns.values())))))
    encodings = {}
    for position, item in enumerate(inputs):
        column = columns[item.feature]
        if item.is_numeric:
            x = column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
            matrix[position] = item.scale(np.where(np.isnan(x), item.fill, x))
            continue
        if item.feature not in encodings:
            encoded = pc.dictionary_encode(column.fill_null(""))
            vocabulary = {
                text: code for code, text in enumerate(encoded.dictionary.to_pylist())
            }
            encodings[item.feature] = vocabulary, encoded.indices.to_numpy()
        vocabulary, indices = encodings[item.feature]
        matrix[position] = item.scale(0.0)
        matrix[position, indices == vocabulary.get(item.category, -1)] = item.scale(1.0)
    return matrix


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as parallel arrays indexed by node; node 0 is the root.

    A row goes to ``children[node, 0]`` if its input is at most the threshold, otherwise to
    ``children[node, 1]``. A leaf has ``input_pos == LEAF`` and is its own child.
    """

    input_pos: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Sequence[Mapping]) -> Tree:
        """Build a tree from a list of serialized nodes."""
        rows = [
            (
                (LEAF, 0.0, (position, position), node["leaf_value"])
                if node.get("input_pos") is None
                else (
                    node["input_pos"],
                    node["threshold"],
                    (node["left_pos"], node["right_pos"]),
                    0.0,
                )
            )
            for position, node in enumerate(nodes)
        ]
        return cls(*map(np.array, zip(*rows)))

    def to_nodes(self) -> list[dict]:
        """Serialize the tree to a list of nodes; the inverse of :meth:`from_nodes`."""
        fields = (self.input_pos, self.threshold, *self.children.T, self.value)
        return [
            (
                {"leaf_value": value}
                if pos == LEAF
                else {
                    "input_pos": pos,
                    "threshold": threshold,
                    "left_pos": left,
                    "right_pos": right,
                }
            )
            for pos, threshold, left, right, value in zip(
                *(field.tolist() for field in fields)
            )
        ]

    def reading_only(self, positions: Sequence[int]) -> Tree:
        """Return a copy reindexed for a vector of only the inputs at the sorted ``positions``."""
        reindexed = np.searchsorted(positions, self.input_pos)
        return replace(
            self, input_pos=np.where(self.input_pos == LEAF, LEAF, reindexed)
        )

    def mirrored(self, positions: Sequence[int]) -> Tree:
        """Return the equivalent tree for a vector whose inputs at ``positions`` are negated."""
        is_negated = np.isin(self.input_pos, positions)
        return replace(
            self,
            threshold=np.where(
                is_negated, np.nextafter(-self.threshold, -np.inf), self.threshold
            ),
            children=np.where(
                is_negated[:, None], self.children[:, ::-1], self.children
            ),
        )

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each column of ``matrix``, vectorized level by level."""
        num_rows = matrix.shape[1]
        values, rows = matrix.ravel(), np.arange(num_rows)
        offsets = self.input_pos.clip(0) * num_rows
        children = self.children.ravel()
        node_ids = np.zeros(num_rows, np.intp)
        level = np.zeros(1, np.intp)
        while len(level := level[self.input_pos[level] != LEAF]):
            goes_right = values.take(
                offsets.take(node_ids) + rows
            ) > self.threshold.take(node_ids)
            node_ids = children.take(2 * node_ids + goes_right)
            level = self.children[level].ravel()
        return node_ids

    def packed_leaves(
        self,
        split_masks: np.ndarray,
        split_ids: np.ndarray,
        size: int,
        room: np.ndarray,
    ) -> np.ndarray:
        """Return the leaf indices of ``size`` rows, using bitmasks to process 64 rows at a time.

        ``split_masks[split_ids[node]]`` has one bit per row, set if the node would send it right.
        ``room`` is a scratch buffer with two masks per node, as allocation would dominate runtime.
        """
        level = np.zeros(1, np.intp)
        masks = ~np.zeros_like(split_masks[:1])
        node_ids = np.zeros(size, np.intp)
        children = self.children.ravel()
        while count := len(internal := np.flatnonzero(self.input_pos[level] != LEAF)):
            parent_masks = masks.take(
                internal, axis=0, out=room[0, :count], mode="clip"
            )
            level = level[internal]
            masks = room[1, : 2 * count]
            right_masks = split_masks.take(
                split_ids[level], axis=0, out=masks[count:], mode="clip"
            )
            right_masks &= parent_masks
            np.bitwise_xor(parent_masks, right_masks, out=masks[:count])
            node_ids += node_ids
            node_ids += np.unpackbits(
                np.bitwise_or.reduce(right_masks).view(np.uint8), count=size
            )
            node_ids = children.take(node_ids)
            level = self.children[level].T.ravel()
        return node_ids


@dataclass(frozen=True, eq=False)
class PriceModel:
    """A regressor bundled with its preprocessing, so that it accepts raw listing columns."""

    inputs: Sequence[ModelInput]
    trees: Sequence[Tree] = ()
    intercept: float = 0.0

    @property
    def features(self) -> list[str]:
        """The names of the raw features that the model reads."""
        return get_feature_names(self.inputs)

    @classmethod
    def from_record(cls, record: Mapping) -> PriceModel:
        """Deserialize a model from a row of the saved models table."""
        return cls(
            inputs=[ModelInput(**item) for item in record["inputs"]],
            trees=[Tree.from_nodes(nodes) for nodes in record["trees"]],
            intercept=record["intercept"],
        )

    def to_record(self) -> dict:
        """Serialize the model, making negative spreads positive without changing predictions."""
        negated = [
            position for position, item in enumerate(self.inputs) if item.spread < 0
        ]
        inputs = [
            (
                replace(item, spread=-item.spread, weight=-item.weight)
                if item.spread < 0
                else item
            )
            for item in self.inputs
        ]
        return {
            "model_kind": "forest" if self.trees else "linear",
            "intercept": self.intercept,
            "inputs": [asdict(item) for item in inputs],
            "trees": [tree.mirrored(negated).to_nodes() for tree in self.trees],
        }

    def pruned(self) -> PriceModel:
        """Return an equivalent model keeping only inputs with a nonzero weight or a tree split."""
        split_inputs = {
            position for tree in self.trees for position in tree.input_pos.tolist()
        }
        used = [
            i for i, item in enumerate(self.inputs) if item.weight or i in split_inputs
        ]
        trees = [tree.reading_only(used) for tree in self.trees]
        return PriceModel([self.inputs[i] for i in used], trees, self.intercept)

    def predict(self, columns: Columns) -> np.ndarray:
        """Return predictions for a batch.

        Terms are summed sequentially so equal rows get bit-identical results at any batch position.
        """
        matrix = preprocess(self.inputs, columns)
        total = np.full(matrix.shape[1], self.intercept)
        for item, values in zip(self.inputs, matrix):
            if item.weight:
                total += item.weight * values
        if self.trees:
            tree_leaves = zip(self.trees, self._leaves(matrix))
            total += sum(tree.value.take(leaves) for tree, leaves in tree_leaves) / len(
                self.trees
            )
        return total

    def _leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Return leaf indices per tree. Binning gives few distinct splits; evaluate each once."""
        (splits, split_ids), size = self._distinct_splits, matrix.shape[1]
        too_many_splits = len(splits) > MAX_DISTINCT_SPLITS_PER_TREE * len(self.trees)
        if (
            max_nodes := max(map(len, split_ids))
        ) > MAX_PACKED_NODES or too_many_splits:
            return (tree.leaves(matrix) for tree in self.trees)
        masks = np.zeros((len(splits), size // 64 + 1), np.uint64)
        for bits, (position, threshold) in zip(masks.view(np.uint8), splits):
            if position != LEAF:
                bits[: (size + 7) // 8] = np.packbits(matrix[position] > threshold)
        buffer = np.empty((2, max_nodes, masks.shape[1]), np.uint64)
        return (
            t.packed_leaves(masks, ids, size, buffer)
            for t, ids in zip(self.trees, split_ids)
        )

    @cached_property
    def _distinct_splits(self) -> tuple[list[tuple[int, float]], list[np.ndarray]]:
        """The distinct (input, threshold) pairs and, per tree, each node's index into them."""
        splits, split_ids = {}, []
        for tree in self.trees:
            pairs = zip(tree.input_pos.tolist(), tree.threshold.tolist())
            split_ids.append(
                np.array([splits.setdefault(pair, len(splits)) for pair in pairs])
            )
        return list(splits), split_ids
