"""Histograms are computed once for nodes that cover the same rows in different trees."""

import numpy as np

from pricing_lake.models.forest import bins, splits
from pricing_lake.models.price_model import ModelInput


def test_nodes_with_reordered_splits_share_histograms(monkeypatch):
    columns = [
        bins.BinnedColumn(ModelInput(name, None, 0, 0, 1), 0, [0.5]) for name in "ab"
    ]
    candidate_splits = np.array([(n, 0.5, n, 1, 2, False) for n in (0, 1)], bins.SPLIT)
    binning = bins.Binning(columns, candidate_splits, np.array([1, 1]))
    binned = np.array([[0, 0, 1, 1, 1], [0, 1, 0, 1, 1]], np.uint8)
    block = bins._packed([binned], [np.array([1.0, 2.0, 3.0, -4.0, 6.0])])
    trees = [
        splits.OpenNodes(
            tree_id, {1: root_split, 3: 1 - root_split}, [6, 7], [node_id], None, None
        )
        for tree_id, (root_split, node_id) in enumerate([(0, 7), (1, 7), (1, 6)])
    ]
    added_labels = []
    original_add_rows = splits._add_rows

    def spy_add_rows(*args):
        added_labels.extend(args[-1])
        original_add_rows(*args)

    monkeypatch.setattr(splits, "_add_rows", spy_add_rows)
    records = splits._build_histograms(binning, trees, [block])
    histograms = [
        np.frombuffer(record["sums"][0].as_py()).reshape(3, -1).tolist()
        for record in records
    ]
    assert (
        histograms[0] == histograms[1] == [[0, 2, 0, 2], [0, 2, 0, 2], [0, 52, 0, 52]]
    )
    assert histograms[2] == [[0, 0, 0, 1], [0, 0, 0, 2], [0, 0, 0, 4]]
    assert sorted(added_labels) == [-4, 2, 6]
