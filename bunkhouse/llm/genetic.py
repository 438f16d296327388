"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996). Each gene is a whole bin."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

import numpy as np

UNPLACED = -1
# Per-crossover limits on the random unfilled bins removed from the parent and the bins injected from the donor.
DISSOLVED_BINS = 3
INJECTED_BINS = 3
# Maximum number of evenly spaced candidate sizes considered at a time when filling a new bin.
MAX_CANDIDATE_SIZES = 32


class Packing(NamedTuple):
    bin_of: np.ndarray
    loads: np.ndarray

    def cost(self) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven loads.

        Uneven loads concentrate free space in one bin, which makes that bin easier to eliminate later.
        """
        return len(self.loads), -int(self.loads @ self.loads)


def _best_fit_subset(
    sizes: Sequence[int], candidates: range, free_space: int
) -> list[int]:
    """Return the candidate indices whose sizes best fill ``free_space``.

    Solves subset sum with bitsets, where bit ``n`` is set if a sum of ``n`` is reachable.
    """
    reachable_sums, mask = [1], (2 << free_space) - 1
    for index in candidates:
        reachable_sums.append(
            (reachable_sums[-1] | reachable_sums[-1] << sizes[index]) & mask
        )
        if reachable_sums[-1].bit_length() > free_space:
            break
    selected = []
    total = reachable_sums.pop().bit_length() - 1
    for index, previous_sums in reversed(list(zip(candidates, reachable_sums))):
        if not previous_sums >> total & 1:
            selected.append(index)
            total -= sizes[index]
    return selected


class Island:
    """Evolves packings of a fixed set of pieces. Results are deterministic per seed, so task retries are safe."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: str):
        self.lengths = lengths
        self.capacity = capacity
        self.random = Random(seed)

    def packing(self, bin_of: np.ndarray) -> Packing:
        """Renumber the non-empty bins from 0 and compute their loads."""
        loads = np.bincount(bin_of, self.lengths).astype(np.int64)
        return Packing((np.cumsum(loads > 0) - 1)[bin_of], loads[loads > 0])

    def _tight_bins(self, pieces: list[int]) -> Iterator[list[int]]:
        """Yield bins that start with the longest remaining piece and are filled to minimize slack.

        ``pieces`` must be sorted by ascending length.
        """
        sizes = self.lengths[pieces].tolist()
        while pieces:
            bin_pieces = [pieces.pop()]
            free_space = self.capacity - sizes.pop()
            while num_fitting := bisect_right(sizes, free_space):
                stride = -(-num_fitting // MAX_CANDIDATE_SIZES)
                candidates = range(
                    num_fitting - 1 - self.random.randrange(stride), -1, -stride
                )
                for index in sorted(
                    _best_fit_subset(sizes, candidates, free_space), reverse=True
                ):
                    bin_pieces.append(pieces.pop(index))
                    free_space -= sizes.pop(index)
            yield bin_pieces

    def best_fit(self, bin_of: np.ndarray, tighten: bool = True) -> Packing:
        """Assign each unplaced piece, longest first, to the fullest bin that can hold it.

        A piece that fits no bin opens a new one. With ``tighten``, such pieces are deferred and packed together.
        """
        is_placed = bin_of != UNPLACED
        loads = np.bincount(bin_of[is_placed], self.lengths[is_placed]).astype(np.int64)
        unfilled = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[unfilled]).tolist(), unfilled.tolist())
        )
        unplaced = np.flatnonzero(~is_placed)
        num_bins, deferred = len(loads), []
        for length, piece in sorted(
            zip(self.lengths[unplaced].tolist(), unplaced.tolist()), reverse=True
        ):
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            elif tighten:
                deferred.append(piece)
                continue
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            bin_of[piece] = bin_id
            insort(open_bins, (free_space - length, bin_id))
        for new_bin_id, bin_pieces in enumerate(
            self._tight_bins(deferred[::-1]), num_bins
        ):
            bin_of[bin_pieces] = new_bin_id
        return self.packing(bin_of)

    def _some(self, bins: np.ndarray, max_bins: int, size: int) -> np.ndarray:
        """Return a mask of length ``size`` that samples 1 to ``max_bins`` of ``bins``, or none if it is empty."""
        mask = np.zeros(size, bool)
        mask[
            bins[
                self.random.sample(
                    range(len(bins)), min(len(bins), self.random.randint(1, max_bins))
                )
            ]
        ] = True
        return mask

    def crossover(self, parent: Packing, donor: Packing) -> Packing:
        """Create a child by injecting well-filled donor bins that contain pieces the parent packed poorly.

        Parent bins containing an injected piece are removed to avoid duplicates. As a mutation, the parent's emptiest
        bin and a few other unfilled bins are also removed. The displaced pieces are reinserted using best fit.
        """
        is_removed = self._some(
            np.flatnonzero(parent.loads < self.capacity),
            DISSOLVED_BINS,
            len(parent.loads),
        )
        is_removed[parent.loads.argmin()] = True
        donor_bins = np.unique(donor.bin_of[is_removed[parent.bin_of]])
        well_filled = donor_bins[donor.loads[donor_bins] >= donor.loads.mean()]
        is_injected = self._some(well_filled, INJECTED_BINS, len(donor.loads))[
            donor.bin_of
        ]
        is_removed[parent.bin_of[is_injected]] = True
        bin_of = np.where(is_removed[parent.bin_of], UNPLACED, parent.bin_of)
        bin_of[is_injected] = donor.bin_of[is_injected] + len(parent.loads)
        return self.best_fit(bin_of)

    def founder(self, tighten: bool = True) -> Packing:
        """Build an initial packing. Without ``tighten``, this is equivalent to best-fit decreasing."""
        return self.best_fit(np.full(len(self.lengths), UNPLACED), tighten)

    def evolve(self, population: list[Packing], children: int) -> list[Packing]:
        """Run steady-state evolution and return the population, best first.

        Each child replaces the worst member if it is no worse and its cost differs from that of every other member.
        """
        population = sorted(population, key=Packing.cost)
        for _ in range(children):
            parent_index, donor_index = sorted(
                self.random.sample(range(len(population)), 2)
            )
            child = self.crossover(population[parent_index], population[donor_index])
            has_unique_cost = all(
                child.cost() != member.cost() for member in population[:-1]
            )
            if has_unique_cost and child.cost() <= population[-1].cost():
                population = sorted([*population[:-1], child], key=Packing.cost)
        return population
