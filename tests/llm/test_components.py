"""Tests for connected components."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pricing_lake.llm.components import EDGE_SCHEMA, connected_components, union_find
from pricing_lake.sources.scratch import TempWorkspace
from tests.builders import make_df
from tests.llm.corpora import reference_connected_components


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_union_find_uses_smallest_node_as_root(edges):
    roots = union_find(*np.array(edges).T, 20)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark):
    rng = random.Random(0)
    random_edges = [
        (rng.randrange(900, 990), rng.randrange(900, 990)) for _ in range(40)
    ]
    edges = [
        *pairwise(range(120)),
        *((-1, -leaf) for leaf in range(2, 90)),
        *random_edges,
    ]
    edges = [(a, b) for a, b in edges if a != b]
    with TempWorkspace(spark, "test") as workspace:
        actual = connected_components(
            make_df(spark, EDGE_SCHEMA, *edges), workspace, 25
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    min_nodes = {
        row.component: min(n for n, c in actual if c == row.component) for row in actual
    }
    assert {
        node: min_nodes[component] for node, component in actual
    } == reference_connected_components(nodes, edges)
