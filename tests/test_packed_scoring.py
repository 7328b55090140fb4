"""Tests that bit-packed scoring of trees with shared splits matches per-row traversal."""

import numpy as np
import pyarrow as pa
import pytest

from pricing_lake.models import price_model
from pricing_lake.models.price_model import ModelInput, PriceModel, Tree
from tests.builders import leaf, reference_predict, split_node


def make_random_nodes(rng, depth, node_index=0):
    if not depth or (node_index and rng.random() < 0.2):
        return [leaf(rng.random())]
    left = make_random_nodes(rng, depth - 1, node_index + 1)
    right = make_random_nodes(rng, depth - 1, node_index + 1 + len(left))
    split = (int(rng.integers(3)), float(rng.integers(9)))
    return [
        split_node(*split, node_index + 1, node_index + 1 + len(left)),
        *left,
        *right,
    ]


@pytest.mark.parametrize("num_rows", [0, 1, 64, 333])
def test_packed_scoring_matches_unpacked_without_per_row_traversal(
    monkeypatch, num_rows
):
    rng = np.random.default_rng(num_rows)
    trees = [Tree.from_nodes(make_random_nodes(rng, depth)) for depth in (0, 1, 4, 8)]
    model = PriceModel([ModelInput(name, None, 4.0, 0.0, 1.0) for name in "abc"], trees)
    columns = {
        name: pa.array(rng.choice([*range(10), np.nan], num_rows)) for name in "abc"
    }
    with monkeypatch.context() as patch:
        patch.setattr(price_model, "MAX_PACKED_NODES", 0, raising=False)
        expected = model.predict(columns).tolist()
    reference_predictions = [
        reference_predict(model, row) for row in pa.table(columns).to_pylist()
    ]
    monkeypatch.delattr(Tree, "leaves")
    assert (
        model.predict(columns).tolist()
        == expected
        == pytest.approx(reference_predictions)
    )
