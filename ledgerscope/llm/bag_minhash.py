"""BagMinHash signatures of shingle multisets (Ertl, "BagMinHash", KDD 2018).

Each element seeds a Poisson process over time and weight levels, and each point maps to one
signature slot. A bag accepts the points at levels up to its weight for that element, and each slot
stores the minimum accepted time. Two bags therefore match on a slot with probability equal to
their weighted Jaccard similarity. Weights are integer counts, so there is no discretization error.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerscope.llm.arrays import (
    SPLITMIX_GAMMA,
    explode_indices,
    list_sums,
    lengths_to_offsets,
    mix64,
)
from ledgerscope.llm.words import split_words

# Use fixed-point times so that summing inter-arrival times gives the same result in any order.
_TIME_SCALE = float(1 << 44)
_INFINITE_TIME = np.iinfo(np.int64).max
_POINTS_PER_DRAW = 1 << 15
_MAX_POINTS_PER_PROCESS = 256


@dataclass(frozen=True)
class Bags:
    """Non-empty multisets stored as flat arrays of distinct ``elements`` and their ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.StringArray, width: int) -> "Bags":
        """Build a bag of lowercase ``width``-word shingles per text, weighted by frequency."""
        shingles, offsets = split_words(pc.utf8_lower(texts)).shingles(width)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_run_start = np.append(True, shingles[1:] != shingles[:-1])
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = np.diff(run_starts, append=len(shingles))
        return cls(shingles[run_starts], weights, np.searchsorted(run_starts, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return list_sums(self.weights, self.offsets)

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag's elements and weights."""
        weighted = (
            mix64(self.elements + np.uint64(seed))
            + self.weights.view(np.uint64) * SPLITMIX_GAMMA
        )
        return list_sums(mix64(weighted), self.offsets)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets with one member per unit of weight; return members and offsets.

        The Jaccard similarity of these sets equals the weighted Jaccard similarity of the bags.
        """
        element_idx, levels = explode_indices(self.weights)
        return self.elements[element_idx] + levels.view(
            np.uint64
        ) * SPLITMIX_GAMMA, lengths_to_offsets(self.sizes)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute one signature row of ``num_slots`` values per bag.

    Weight levels form a binary tree. Each branch (levels 1, 2, 3-4, 5-8, ...) has its own Poisson
    process with a rate of one per level, and a point's random bits select its level within the
    branch. The number of processes per element is therefore logarithmic in its weight. A process
    stops once its time reaches the maximum value in its bag's signature.
    """
    bag_count = len(bags.offsets) - 1
    element_idx, branches = explode_indices(np.frexp(bags.weights - 1)[1] + 1)
    bag_idx = np.repeat(np.arange(bag_count), np.diff(bags.offsets))[element_idx]
    level_offsets = (1 << branches) >> 1
    widths = np.maximum(level_offsets, 1)
    level_limits = bags.weights[element_idx] - level_offsets
    seeds = mix64(bags.elements[element_idx] + branches.view(np.uint64))
    last_times = np.zeros(len(seeds), np.int64)

    signatures = np.full((bag_count, num_slots), _INFINITE_TIME)
    num_drawn = 0
    while len(seeds):
        batch_size = min(-(-_POINTS_PER_DRAW // len(seeds)), _MAX_POINTS_PER_PROCESS)
        points = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * SPLITMIX_GAMMA
        )
        num_drawn += batch_size
        uniform = ((points >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        times = (np.log(uniform) * (-_TIME_SCALE / widths)).astype(np.int64)
        times = last_times + (times.cumsum(axis=0) if batch_size > 1 else times)
        bits = mix64(points).view(np.int64)
        is_accepted = (bits >> 32) & (widths - 1) < level_limits
        flat_idx = bag_idx * num_slots + ((bits & 0xFFFFFFFF) * num_slots >> 32)
        np.minimum.at(
            signatures.ravel(),
            flat_idx.ravel(),
            np.where(is_accepted, times, _INFINITE_TIME).ravel(),
        )

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        seeds, bag_idx, widths, level_limits, last_times = (
            values[active]
            for values in (seeds, bag_idx, widths, level_limits, times[-1])
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted with the band's position."""
    bag_count, num_slots = signatures.shape
    salted = mix64(
        signatures.view(np.uint64)
        + np.arange(num_slots, dtype=np.uint64) * SPLITMIX_GAMMA
    )
    return salted.reshape(bag_count, -1, rows_per_band).sum(axis=2)
