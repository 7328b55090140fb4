"""Deterministic sampling by key, independent of row order and file layout."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricing_lake.functions import holdout
from pricing_lake.sources.limits import limit_codegen_method_size
from pricing_lake.sources.scratch import materialize

# Each pass of the cutoff search counts the rows in at most 2**12 hash ranges.
_BITS_PER_PASS = 12
# The prefilter keeps about this many candidates per row to be sampled.
_OVERSAMPLING_FACTOR = 20


def exact_split(
    rows: DataFrame,
    key: str = "id",
    fraction: float = 0.25,
    seed: int = holdout.SPLIT_SEED,
) -> DataFrame:
    """Add ``split``, holding out exactly ``fraction`` of the rows, rounded up. Keys must be unique.

    The rows with the smallest key hashes are held out. The cutoff is found by counting rows per
    hash range and repeatedly subdividing one range, so the rows themselves are never shuffled.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    shift = 64 - _BITS_PER_PASS
    counts = _count_rows_per_range(rows, key_hash, shift)
    cutoff_rank = math.ceil(fraction * sum(counts.values()))
    if cutoff_rank == 0:
        return rows.withColumn("split", F.lit(holdout.TRAIN))
    cutoff_range, cutoff_rank = _find_range_for_row(counts, cutoff_rank)
    while shift and cutoff_rank < counts[cutoff_range]:
        boundary_rows = rows.filter(F.shiftright(key_hash, shift) == cutoff_range)
        shift = max(shift - _BITS_PER_PASS, 0)
        counts = _count_rows_per_range(boundary_rows, key_hash, shift)
        cutoff_range, cutoff_rank = _find_range_for_row(counts, cutoff_rank)
    return rows.withColumn(
        "split", holdout.side(F.shiftright(key_hash, shift) <= cutoff_range)
    )


def draw(
    rows: DataFrame, size: int, key: str = "id", seed: int = holdout.SPLIT_SEED
) -> DataFrame:
    """Sample up to ``size`` rows with the smallest key hashes, numbered from 1 in ``draw_order``."""
    order_by = ["_digest", key]
    sample = (
        rows.withColumn("_digest", holdout.seeded_hash(key, seed))
        .orderBy(*order_by)
        .limit(size)
    )
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return sample.withColumn("draw_order", row_number).drop("_digest")


def prefilter_sample_candidates(
    rows: DataFrame,
    group_column: str,
    sample_sizes: Mapping[str, int],
    key: str = "id",
    seed: int = holdout.SPLIT_SEED,
) -> DataFrame:
    """Return a subset on which :func:`draw` gives the same sample per group as on the full input.

    A single pass materializes the rows whose hash is below a cutoff. If that leaves any group with
    fewer rows than its sample size, all rows are returned.
    """
    target_count = _OVERSAMPLING_FACTOR * sum(sample_sizes.values())
    num_rows = rows.count()
    if num_rows <= target_count:
        return rows
    cutoff = f"{(target_count << 64) // num_rows:016x}"
    # A null key has a null hash and is sampled first.
    is_candidate = F.coalesce(holdout.seeded_hash(key, seed), F.lit("")) < cutoff
    with limit_codegen_method_size(rows.sparkSession):
        candidates = materialize(rows.filter(is_candidate), "shortlist")
    counts = dict(candidates.groupBy(group_column).count().collect())
    return (
        candidates
        if all(counts.get(group, 0) >= size for group, size in sample_sizes.items())
        else rows
    )


def _count_rows_per_range(
    rows: DataFrame, key_hash: Column, shift: int
) -> dict[int, int]:
    return dict(rows.groupBy(F.shiftright(key_hash, shift)).count().collect())


def _find_range_for_row(counts: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the hash range containing the row at 1-based ``rank``, and its rank in that range."""
    for hash_range, count in sorted(counts.items()):
        if rank <= count:
            return hash_range, rank
        rank -= count
    raise ValueError("more rows are to be held out than there are")
