"""One island of a grouping genetic algorithm for bin packing (Falkenauer 1996).

A *packing* is an array mapping each item to a bin id; ids are consecutive and start at 0. Genes
are whole bins, since a well-filled bin is worth inheriting regardless of its id.
"""

from bisect import bisect_left, insort

import numpy as np

POPULATION_SIZE = 4

# Per-child limits on bins injected by crossover and low-fill bins randomly removed by mutation.
INJECTED_BINS = 12
DISSOLVED_BINS = 6


class Island:
    """Evolves bin packings for the given item ``lengths``, which must be in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self._lengths = lengths
        self._capacity = capacity
        self._dice = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-lengths.sum() // capacity), np.sum(2 * lengths > capacity)
        )

    def fitness(self, packing: np.ndarray) -> float:
        """Score fewer bins higher, then uneven fills, as nearly empty bins are easy to remove."""
        fill_ratios = np.bincount(packing, self._lengths) / self._capacity
        return float(np.mean(fill_ratios**2) / 2 - len(fill_ratios))

    def evolve(self, packings: list[np.ndarray], generations: int) -> list[np.ndarray]:
        """Breed one child per generation, stopping at an optimum. Return packings fittest first."""
        population = {self.fitness(packing): packing for packing in packings}
        for child_idx in range(len(packings), len(packings) + generations):
            if population and population[max(population)].max() < self._fewest_bins:
                break
            if child_idx < POPULATION_SIZE:
                child = self._founder(child_idx)
            else:
                scores = sorted(population)
                recipient, donor = (
                    population[max(self._dice.choice(scores, n))] for n in (2, 1)
                )
                child = self._child(recipient, donor)
            population[self.fitness(child)] = child
            population = {
                score: population[score]
                for score in sorted(population)[-POPULATION_SIZE:]
            }
        return [population[score] for score in sorted(population, reverse=True)]

    def _founder(self, index: int) -> np.ndarray:
        """Build an initial packing: best-fit decreasing at index 0, else seeded with full bins."""
        return self._best_fit(
            self._full_bins() if index else np.full(len(self._lengths), -1)
        )

    def _child(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and remove recipient bins sharing items.

        As a mutation, also remove some of the recipient's least-filled bins. Displaced items are
        reinserted by best fit.
        """
        loads = np.bincount(donor, self._lengths)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_selected = np.zeros(len(loads), bool)
        is_selected[
            self._dice.choice(well_filled_bins, self._dice.integers(INJECTED_BINS) + 1)
        ] = True
        is_injected = is_selected[donor]

        loads = np.bincount(recipient, self._lengths)
        emptiest_bins = np.argsort(loads, kind="stable")[: 4 * DISSOLVED_BINS]
        is_removed = np.zeros(len(loads), bool)
        is_removed[recipient[is_injected]] = True
        is_removed[
            [emptiest_bins[0], *self._dice.choice(emptiest_bins, DISSOLVED_BINS)]
        ] = True

        partial_packing = np.where(is_removed[recipient], -1, recipient)
        return self._best_fit(
            np.where(is_injected, len(loads) + donor, partial_packing)
        )

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item (bin -1) in the tightest bin that fits, or open a new bin."""
        unassigned = np.flatnonzero(packing < 0)
        free_space = self._capacity - np.bincount(packing + 1, self._lengths)[
            1:
        ].astype(int)
        partial_bins = np.flatnonzero((free_space > 0) & (free_space < self._capacity))
        open_bins = sorted(
            zip(free_space[partial_bins].tolist(), partial_bins.tolist())
        )
        next_bin_id = len(free_space)
        assignments = []
        for length in self._lengths[unassigned].tolist():
            best_idx = bisect_left(open_bins, (length, 0))
            if best_idx < len(open_bins):
                remaining, bin_id = open_bins.pop(best_idx)
            else:
                remaining = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)

    def _full_bins(self) -> np.ndarray:
        """Try to match each item, longest first, with one or two others to fill a bin exactly."""
        packing = np.full(len(self._lengths), -1)
        length_counts = np.bincount(self._lengths, minlength=self._capacity + 1)
        end_offsets = len(self._lengths) - np.cumsum(length_counts) + length_counts
        for item, length in enumerate(self._lengths.tolist()):
            if packing[item] >= 0:
                continue
            length_counts[length] -= 1
            remaining = self._capacity - length
            fill_lengths = (
                [remaining]
                if length_counts[remaining]
                else self._pair_that_fills(length_counts[: remaining + 1])
            )
            for fill_length in fill_lengths:
                packing[item] = packing[
                    end_offsets[fill_length] - length_counts[fill_length]
                ] = item
                length_counts[fill_length] -= 1
        return packing

    def _pair_that_fills(self, length_counts: np.ndarray) -> list[int]:
        """Pick two available lengths summing to the last index, reserving short items for later."""
        shorter_lengths = np.flatnonzero(
            (length_counts * length_counts[::-1])[: len(length_counts) // 2]
        )[-8:]
        if not len(shorter_lengths):
            return []
        length = shorter_lengths[self._dice.integers(len(shorter_lengths))]
        return [length, len(length_counts) - 1 - length]
