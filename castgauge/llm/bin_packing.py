"""Bin packing on a histogram of sizes: the Martello-Toth reduction, then best fit decreasing.

Items of the same size are interchangeable, so a solution is a list of packing patterns, each with the number of bins
that use it. Time and memory depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """A group of identically packed bins: free capacity per bin, ordered (size, copies) pairs and bin count."""

    free: int
    content: tuple[tuple[int, int], ...]
    count: int

    def adding(self, size: int, copies: int, n_bins: int) -> "Bins":
        """Return a group of `n_bins` of these bins, each with `copies` items of `size` added."""
        return Bins(self.free - size * copies, (*self.content, (size, copies)), n_bins)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Pack `counts[size]` items of each size into bins. Sizes must be between 1 and `capacity`."""
    if not all(0 < size <= capacity for size in counts):
        raise ValueError(f"Sizes must lie between 1 and the capacity of {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_bins = reduce_by_dominance(remaining)
    return fixed_bins + best_fit_decreasing(remaining)


def reduce_by_dominance(remaining: np.ndarray) -> list[Bins]:
    """Pack sets of up to three items that belong to some optimal packing, removing them from `remaining` in place.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one item of A (Martello and
    Toth, 1990). A set that dominates all others containing its first item stays dominant as items are removed, so it is
    packed as many times as the counts allow. Removals may expose more dominant sets, so passes repeat until none is
    found.
    """
    capacity = len(remaining) - 1
    fixed_bins = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[size]
                and (other_sizes := _find_dominant_set_sizes(size, remaining))
                is not None
            ):
                sizes, copies = np.unique([size, *other_sizes], return_counts=True)
                n_bins = int((remaining[sizes] // copies).min())
                remaining[sizes] -= n_bins * copies
                content = tuple(zip(sizes.tolist(), copies.tolist()))[::-1]
                fixed_bins.append(Bins(capacity - int(sizes @ copies), content, n_bins))
                changed = True
    return fixed_bins


def _find_dominant_set_sizes(size: int, remaining: np.ndarray) -> list[int] | None:
    """Return the sizes that form a dominant set with one item of `size`, or None if no dominance rule applies."""
    free_space = len(remaining) - 1 - size
    other_counts = remaining[: free_space + 1].copy()
    other_counts[size : size + 1] -= 1
    # The dominance rules need at most four items of each size.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 4))
    if not len(candidates):
        return []
    largest = candidates[-1]
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more items fit. Pair each item with the largest smaller one that still fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_idx])[pair_idx >= 0].max() <= largest:
        return [largest]
    idx = pair_idx[-1]
    # The pair with the largest item dominates unless two items larger than its second item fit together.
    larger = candidates[candidates > candidates[idx]]
    return (
        [largest, candidates[idx]]
        if idx >= 0 and (len(larger) < 2 or larger[:2].sum() > free_space)
        else None
    )


def best_fit_decreasing(counts: np.ndarray) -> list[Bins]:
    """Place each item, largest first, in the fullest bin it fits in, processing identical bins as a group."""
    capacity = len(counts) - 1
    groups = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            best_fit_idx = bisect_left(groups, size, key=_free_capacity)
            fits_open_bin = best_fit_idx < len(groups)
            group = (
                groups.pop(best_fit_idx)
                if fits_open_bin
                else Bins(capacity, (), remaining)
            )
            # A bin remains the best fit after receiving an item, so add as many copies as fit.
            copies = min(group.free // size, remaining)
            bins_used = min(group.count, remaining // copies)
            remaining -= bins_used * copies
            insort(groups, group.adding(size, copies, bins_used), key=_free_capacity)
            if fits_open_bin and bins_used < group.count:
                insort(
                    groups,
                    group._replace(count=group.count - bins_used),
                    key=_free_capacity,
                )
    return groups


def _free_capacity(bins: Bins) -> int:
    return bins.free
