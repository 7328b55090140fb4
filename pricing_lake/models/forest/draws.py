"""Per-node feature subsampling for random forests.

A given seed selects the same feature subsets as in MLlib, so a logged run can be reproduced with
either implementation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import SparkSession

_SEEDS_PER_CALL = 4096


def node_seeds(spark: SparkSession, seed: int) -> Iterator[int]:
    """Yield a seed for each node in the forest, in the order the nodes are split."""
    rng = spark._jvm.java.util.Random(seed)
    while True:
        stream = rng.longs(_SEEDS_PER_CALL)
        yield from map(
            int, spark._jvm.java.util.Arrays.toString(stream.toArray())[1:-1].split(",")
        )


def tree_sampling_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return the order in which the trees enqueue their new nodes for feature sampling."""
    scala_map = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(tree_ids), 0))
    return list(map(int, scala_map.keys().mkString(",").split(",")))


def sample_feature_subsets(
    seeds: Sequence[int], num_inputs: int, subset_size: int
) -> np.ndarray:
    """Return a reservoir sample of input positions for each seed."""
    subsets = np.tile(np.arange(subset_size, dtype=np.int32), (len(seeds), 1))
    for position, uniform in zip(
        range(subset_size, num_inputs), _iter_uniform_samples(seeds)
    ):
        slots = (uniform * (position + 1)).astype(int)
        subsets[slots < subset_size, slots[slots < subset_size]] = position
    return subsets


def _iter_uniform_samples(seeds: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the sequence produced by Spark's ``rand(seed)``, vectorized across all seeds."""
    words = np.array(seeds, ">i8").view("<u4").reshape(-1, 2).T
    low_bits = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low_bits).astype(np.uint64) << 32 | low_bits
    while True:
        random_bits = np.zeros_like(state)
        for num_bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            random_bits = random_bits << num_bits | state & (2**num_bits - 1)
        yield random_bits / 2**53


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state = state ^ 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16
