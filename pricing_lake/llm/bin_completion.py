"""Bin completion (Korf, 2002): a branch-and-bound search that fills one whole bin per level."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]

# Complete the partial packing with best fit whenever the remaining items shrink by this factor.
_REFIT_FACTOR = 0.75


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Pack items using best fit decreasing.

    Throughout this module, ``counts`` holds item counts indexed by size, up to the bin capacity.
    """
    capacity = len(counts) - 1
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        room, bin_index = open_bins.pop(index)
        bins[bin_index].append(size)
        if room > size:
            insort(open_bins, (room - size, bin_index))
    return list(map(tuple, bins))


def unavoidable_waste(counts: np.ndarray) -> int:
    """Return a lower bound on waste: the unfillable space beside items larger than half a bin."""
    half = len(counts) // 2
    excess_capacity = (counts[::-1][:half] - counts[:half]) * np.arange(half)
    return int(np.cumsum(excess_capacity).max())


def undominated_fillings(
    counts: np.ndarray, room: int, max_waste: int
) -> Iterator[Bin | None]:
    """Yield the completions that fit in ``room``, fullest first, with None for each dominated one.

    A completion is dominated if a single excluded item could replace a subset of its items and
    fill at least as much space: that subset would then fit wherever the item had been packed.
    """
    if room == 0 or counts[room]:
        yield (room,) if room else ()
        return
    sizes = np.flatnonzero(counts[: room + 1]).tolist()
    counts_by_size = dict(zip(sizes, counts[sizes].tolist()))
    # Bit t of subset_sums[i] is set if items of the i smallest sizes can sum to t.
    subset_sums, capacity_mask = [1], (2 << room) - 1
    for size in sizes:
        reachable = subset_sums[-1]
        for _ in range(min(counts_by_size[size], room // size)):
            reachable |= (reachable << size) & capacity_mask
        subset_sums.append(reachable)

    def iter_subsets_with_sum(total: int, n_sizes: int) -> Iterator[Bin]:
        if total == 0:
            yield ()
        for index in reversed(range(bisect_left(sizes, total + 1, hi=n_sizes))):
            size = sizes[index]
            for copies in range(min(counts_by_size[size], total // size), 0, -1):
                if subset_sums[index] >> (remainder := total - copies * size) & 1:
                    yield from (
                        (size,) * copies + tail
                        for tail in iter_subsets_with_sum(remainder, index)
                    )

    for waste in range(min(room, max_waste) + 1):
        if subset_sums[-1] >> (room - waste) & 1:
            for completion in iter_subsets_with_sum(room - waste, len(sizes)):
                yield (
                    None
                    if _is_dominated(completion, waste, counts_by_size)
                    else completion
                )


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, optimally if the search ends within ``max_steps``.

    Each level puts the largest remaining item into a new bin and branches on its undominated
    completions. A branch is pruned when its waste plus the unavoidable waste rules out beating
    the incumbent. Incumbents come from best fit, so the result is never worse than best fit's.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    best, total_size = best_fit_decreasing(counts), int(np.sum(sizes))
    waste_lower_bound = unavoidable_waste(counts)
    bins: list[Bin] = []
    waste, n_remaining, refit_at = 0, len(sizes), len(sizes) * _REFIT_FACTOR

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size

    def iter_branches() -> Iterator[Bin | None]:
        """Yield candidate bins, removing each bin's items from ``counts`` until resumed."""
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        for completion in undominated_fillings(
            counts, capacity - largest, get_waste_budget() - waste
        ):
            if completion is None:
                yield None
                continue
            np.subtract.at(counts, list(completion), 1)
            yield (largest, *completion)
            np.add.at(counts, list(completion), 1)
        counts[largest] += 1

    stack = [iter_branches()]
    for _ in range(max_steps):
        if not stack or waste_lower_bound > get_waste_budget():
            break
        if len(bins) == len(stack):
            removed_bin = bins.pop()
            waste, n_remaining = waste - capacity + sum(removed_bin), n_remaining + len(
                removed_bin
            )
        candidate = next(stack[-1], ())
        if candidate == ():
            stack.pop()
        elif candidate:
            bins.append(candidate)
            waste, n_remaining = waste + capacity - sum(candidate), n_remaining - len(
                candidate
            )
            if n_remaining <= refit_at:
                best, refit_at = (
                    min(best, bins + best_fit_decreasing(counts), key=len),
                    n_remaining * _REFIT_FACTOR,
                )
            if n_remaining and waste + unavoidable_waste(counts) <= get_waste_budget():
                stack.append(iter_branches())
    return best


def _is_dominated(completion: Bin, waste: int, counts_by_size: dict[int, int]) -> bool:
    excluded_mask = sum(
        1 << size
        for size, count in counts_by_size.items()
        if count > completion.count(size)
    )
    # Bit t is set if at least one (subset_sums) or two (multi_item_sums) of the items sum to t.
    subset_sums = multi_item_sums = 0
    for size in completion:
        multi_item_sums |= subset_sums << size
        subset_sums |= multi_item_sums | 1 << size
    has_larger_replacement = any(
        excluded_mask & (subset_sums | 1) << gain for gain in range(1, waste + 1)
    )
    return has_larger_replacement or bool(excluded_mask & multi_item_sums)
