"""Vectorised BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for bags of shingles.

Each unit of an element's weight has a Poisson process of rate 1, and each of its points is assigned to one signature
component. A component stores the minimum arrival time of its points. That minimum is equally likely to come from any
unit of the bag, so two bags collide in a component with probability sum(min weight) / sum(max weight), independently
of the other components.

Units are not simulated individually. They are grouped into a hierarchy of levels 1, 2, 3-4, 5-8 and so on, and each
node has one process with the combined rate of its levels. A point is assigned to one of its node's levels using one
random bit per binary split, and is accepted if the weight covers that level. The cost per element is therefore
logarithmic in its weight. A process stops once it exceeds its signature's maximum, usually at its first point.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from castgauge.llm.batches import concat_ranges, segment_sums
from castgauge.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    mix,
    value_counts_by_segment,
)

_POINTS_PER_BATCH = 1 << 15
_CELLS_PER_BATCH = 1 << 22


class Bags(NamedTuple):
    """A batch of multisets, as distinct elements with integer weights. Bag b spans `offsets[b]:offsets[b + 1]`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the bag index of each element."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return segment_sums(self.weights, self.offsets)


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build a frequency-weighted bag of word shingles for each text, ignoring case and ASCII punctuation."""
    return Bags(
        *value_counts_by_segment(
            *TokenizedTexts(pc.utf8_lower(texts)).shingles(shingle_size)
        )
    )


class _Processes(NamedTuple):
    """One Poisson process per hierarchy node: bag index, seed, level count and levels covered by the weight."""

    bag: np.ndarray
    seed: np.ndarray
    levels: np.ndarray
    reached: np.ndarray

    def only(self, selection: np.ndarray) -> "_Processes":
        return _Processes(*(column[selection] for column in self))


def _build_processes(bags: Bags) -> _Processes:
    n_nodes = np.frexp(bags.weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(n_nodes)), n_nodes)
    depth = concat_ranges(0, n_nodes)
    n_below = (1 << depth) >> 1
    seed = mix(bags.elements[element_idx] + depth.astype(np.uint64) * GOLDEN_GAMMA)
    return _Processes(
        bags.owners()[element_idx],
        seed,
        np.maximum(n_below, 1),
        bags.weights[element_idx] - n_below,
    )


def compute_signatures(bags: Bags, n_hashes: int) -> np.ndarray:
    """Compute a signature of `n_hashes` 64-bit components for each bag. All empty bags share the same signature."""
    totals = bags.totals()
    min_times = np.full((len(totals), n_hashes), np.inf)
    # About 80% of bags fill every component within this time limit. The rest are retried with a higher limit.
    time_limit = n_hashes * (np.log(n_hashes) + 1.5) / np.maximum(totals, 1)
    processes = _build_processes(bags)
    while len(processes.bag):
        _simulate_processes(processes, time_limit, min_times)
        signature_max = min_times.max(axis=1)
        processes = processes.only((signature_max > time_limit)[processes.bag])
        time_limit = np.minimum(1.5 * time_limit, signature_max)
    # Drop the low bits: arrival times are sums of logarithms, which may round differently across CPUs.
    return min_times.view(np.uint64) >> 20


def _simulate_processes(
    processes: _Processes, time_limit: np.ndarray, min_times: np.ndarray
) -> None:
    """Update `min_times` in place with points up to each bag's time limit. Point k is determined by the seed and k."""
    n_hashes = min_times.shape[1]
    elapsed = np.zeros(len(processes.bag))
    step = 0
    while len(elapsed):
        n_steps = max(1, min(step, _POINTS_PER_BATCH // len(elapsed)))
        bits = mix(
            processes.seed
            + np.arange(step + 1, step + n_steps + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        times = -np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53) / processes.levels
        times[0] += elapsed
        times = times.cumsum(axis=0) if n_steps > 1 else times
        within_limit = times <= time_limit[processes.bag]
        points = np.flatnonzero(within_limit)
        source = processes.only(points % len(elapsed))
        point_hashes = mix(bits.take(points))
        component = ((point_hashes >> 32) * n_hashes >> 32).view(np.int64)
        valid = point_hashes.view(np.int64) & (source.levels - 1) < source.reached
        np.minimum.at(
            min_times.reshape(-1),
            (source.bag * n_hashes + component)[valid],
            times.take(points[valid]),
        )
        active = np.flatnonzero(within_limit[-1])
        processes = processes.only(active)
        elapsed = times[-1, active]
        step += n_steps


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each one. Keys are salted with the band index."""
    keys = np.tile(
        np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(signatures), 1)
    )
    for component in np.moveaxis(
        signatures.reshape(len(signatures), n_bands, -1), 2, 0
    ):
        keys = mix(keys ^ component)
    return keys.view(np.int64)


def weighted_jaccard(bags: Bags) -> np.ndarray:
    """Return the exact pairwise weighted Jaccard matrix. The diagonal is 1; other entries for empty bags are 0.

    Each unit of an element's weight is treated as a distinct element, which turns sums of minima into intersection
    sizes. These are computed as a matrix product over the units that appear in more than one bag.
    """
    totals = bags.totals()
    bag_ids = np.repeat(bags.owners(), bags.weights)
    units = (
        np.repeat(bags.elements, bags.weights)
        + concat_ranges(0, bags.weights).astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(units)
    is_repeat = np.diff(units[order]) == 0
    equals_prev = np.append(False, is_repeat)[: len(units)]
    equals_next = np.append(is_repeat, False)[: len(units)]
    is_shared = equals_prev | equals_next
    rows = bag_ids[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    intersections = np.zeros((len(totals), len(totals)))
    batch_size = max(1, _CELLS_PER_BATCH // len(totals))
    for start in range(0, columns.max(initial=-1) + 1, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros((len(totals), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence @ incidence.T
    similarity = intersections / np.maximum(totals[:, None] + totals - intersections, 1)
    np.fill_diagonal(similarity, 1)
    return similarity
