"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

A shingle's weight is its frequency, so weight levels are integers. Each (shingle, level) pair has
its own hash-seeded Poisson process, whose points are assigned to random signature slots. For each
slot, a bag's signature stores the minimum point over all active levels, meaning those up to each
shingle's weight. The probability that two bags match in a slot equals their weighted Jaccard
similarity.

To avoid iterating over every level, levels are grouped as (0, 1], (1, 2], (2, 4], (4, 8] and so on.
Each group is a single process whose rate is the sum of its levels' rates, and is bisected only
while its first point is early enough to affect the signature.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted shingle hashes of each text, including duplicates.

    Words are lowercased and split on whitespace. A text with fewer than ``shingle_size`` words
    produces a single shingle, and a text with no words produces none.
    """
    words = Words.of(texts).hashes
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.lengths, shingle_size), counts)
    bags = RaggedArray(
        mix64(hash_spans(words.values, starts, ends)), lengths_to_offsets(counts)
    )
    for row in range(len(bags)):
        bags[row].sort()
    return bags


def _runs(bags: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and weight (run length) of each distinct shingle in each bag."""
    is_start = np.ones(len(bags.values) + 1, bool)
    is_start[1:-1] = bags.values[1:] != bags.values[:-1]
    is_start[bags.offsets] = True
    run_offsets = np.flatnonzero(is_start)
    return run_offsets[:-1], np.diff(run_offsets)


def bags_to_sets(bags: RaggedArray) -> RaggedArray:
    """Give each occurrence of a shingle a distinct hash, so set overlap equals multiset overlap."""
    _, weights = _runs(bags)
    return RaggedArray(
        bags.values + concat_ranges(0, weights).astype(np.uint64), bags.offsets
    )


def _to_exponential_variates(draws: np.ndarray) -> np.ndarray:
    """Convert the high bits of random integers to unit-rate exponential variates."""
    return -np.log(((draws >> 20).view(np.int64) + 0.5) * 2.0**-44)


@dataclass(frozen=True)
class _Processes:
    """Poisson processes spanning ``width`` levels each. The lowest ``reached`` are active."""

    bag: np.ndarray
    seed: np.ndarray
    first_point: np.ndarray
    width: np.ndarray
    reached: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(field.take(indices) for field in vars(self).values()))

    @staticmethod
    def joined(parts: list["_Processes"]) -> "_Processes":
        return _Processes(
            *map(np.concatenate, zip(*(vars(part).values() for part in parts)))
        )

    def half(self, upper: bool) -> "_Processes":
        """Return the upper or lower half of each process.

        A randomly chosen half inherits the first point, and the other adds an exponential delay.
        """
        width = self.width // 2
        seed = mix64(self.seed + (1 + upper))
        is_delayed = (mix64(self.seed + 3) & 1) != upper
        first_point = (
            self.first_point + is_delayed * _to_exponential_variates(seed) / width
        )
        return _Processes(
            self.bag, seed, first_point, width, self.reached - upper * width
        )


def _init_level_group_processes(bags: RaggedArray) -> _Processes:
    """Create one process per shingle for each level group that contains an active level."""
    run_starts, weights = _runs(bags)
    rows = bags.rows().take(run_starts)
    seeds = bags.values.take(run_starts)
    groups, lower_bound = [], 0
    while lower_bound == 0 or len(rows):
        width = max(lower_bound, 1)
        first_points = _to_exponential_variates(seeds) / width
        widths = np.full(len(rows), width)
        groups.append(
            _Processes(rows, seeds, first_points, widths, weights - lower_bound)
        )
        lower_bound += width
        remaining = np.flatnonzero(weights > lower_bound)
        rows = rows[remaining]
        seeds = mix64(seeds[remaining] + 4)
        weights = weights[remaining]
    return _Processes.joined(groups)


def _split_to_single_levels(processes: _Processes, horizons: np.ndarray) -> _Processes:
    """Bisect processes into single active levels with a point before their bag's time horizon."""
    levels = []
    while len(processes.bag):
        within_horizon = processes.first_point < horizons.take(processes.bag)
        processes = processes.where(within_horizon & (processes.reached > 0))
        levels.append(processes.where(processes.width == 1))
        splittable = processes.where(processes.width > 1)
        processes = _Processes.joined(
            [splittable.half(upper=False), splittable.half(upper=True)]
        )
    return _Processes.joined(levels)


def _update_slot_minima(
    levels: _Processes, horizons: np.ndarray, slot_minima: np.ndarray
) -> None:
    """Update ``slot_minima`` in place with each level's points up to its bag's time horizon."""
    n_slots = slot_minima.shape[1]
    bags, seeds = levels.bag, levels.seed
    draws = seeds[None, :]
    points = levels.first_point[None, :]
    n_drawn = 1
    while len(bags):
        flat_indices = bags * n_slots + ((draws & 0xFFFFF) * n_slots >> 20).view(
            np.int64
        )
        np.minimum.at(slot_minima.reshape(-1), flat_indices.ravel(), points.ravel())
        remaining = np.flatnonzero(points[-1] < horizons.take(bags))
        bags = bags.take(remaining)
        seeds = seeds.take(remaining)
        last_points = points[-1].take(remaining)
        steps = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        draws = mix64(seeds + steps[:, None] * GOLDEN_RATIO_64)
        points = last_points + np.cumsum(_to_exponential_variates(draws), axis=0)
        n_drawn += len(steps)


def compute_signatures(bags: RaggedArray, n_slots: int) -> np.ndarray:
    """Return a signature of ``n_slots`` values per bag. An empty bag's values are all infinite.

    Points are sampled up to a time horizon by which all slots are likely filled. The horizon is
    doubled for bags with an unfilled slot, so the result matches sampling with no time limit.
    """
    signatures = np.full((len(bags), n_slots), np.inf)
    horizons = n_slots * (np.log(n_slots) + 3) / np.maximum(bags.lengths, 1)
    processes = _init_level_group_processes(bags)
    while len(processes.bag):
        _update_slot_minima(
            _split_to_single_levels(processes, horizons), horizons, signatures
        )
        is_incomplete = signatures.max(axis=1) >= horizons
        processes = processes.where(is_incomplete.take(processes.bag))
        horizons = 2 * horizons
    return signatures
