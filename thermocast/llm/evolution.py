"""A single island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to its bin id. Items are sorted by size in descending order.
"""

from bisect import bisect_left, insort

import numpy as np

UNASSIGNED = -1

# Maximum number of bins injected per crossover and emptied per mutation.
INJECTED_BINS = 12
MUTATED_BINS = 6


class Island:
    """Evolves a population of packings for the given item ``sizes``."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost of a packing, where lower is better.

        Prefers fewer bins, then more uneven loads, which leave some bin closer to being emptied.
        """
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, n_packings: int) -> list[np.ndarray]:
        """Build the initial population with best-fit decreasing, adding progressively more noise to the item order."""
        empty_packing = np.full(len(self.sizes), UNASSIGNED)
        sigmas = np.linspace(0, 0.3, n_packings)
        noisy_sizes = [
            self.sizes * self.random.lognormal(0, sigma, len(self.sizes))
            for sigma in sigmas
        ]
        return [
            self._best_fit(empty_packing.copy(), np.argsort(-sizes, kind="stable"))
            for sizes in noisy_sizes
        ]

    def evolve(
        self, population: list[np.ndarray], n_children: int, n_survivors: int
    ) -> list[np.ndarray]:
        """Generate ``n_children`` one at a time and return the survivors by ascending cost, always keeping the best."""
        by_cost = {
            self.cost(packing): packing
            for packing in sorted(population, key=np.ndarray.tobytes)
        }
        for _ in range(n_children):
            best_costs = sorted(by_cost)[:n_survivors]
            receiver, donor = self.random.integers(len(best_costs), size=(2, 2)).min(
                axis=1
            )
            child = self.cross(
                by_cost[best_costs[receiver]], by_cost[best_costs[donor]]
            )
            by_cost = {cost: by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:n_survivors]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child packing by crossover, mutation and repair.

        Crossover injects well-filled donor bins intact and empties the receiver's bins that held their items.
        """
        loads = self.fills(donor)
        injected_bins = self._some(
            np.flatnonzero(loads >= np.median(loads)), INJECTED_BINS
        )
        is_injected = np.isin(donor, injected_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        child = self._mutate(self._renumber(child))
        self._trade_up(child)
        return self._best_fit(child, np.flatnonzero(child == UNASSIGNED))

    def _some(self, bins: np.ndarray, max_bins: int) -> np.ndarray:
        return self.random.choice(bins, self.random.integers(1, max_bins + 1))

    def _renumber(self, packing: np.ndarray) -> np.ndarray:
        """Reassign contiguous bin ids, removing the gaps left by emptied bins."""
        return np.append(np.cumsum(self.fills(packing) > 0) - 1, UNASSIGNED)[packing]

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items in a random sample of the least-filled bins."""
        least_filled = np.argsort(self.fills(packing), kind="stable")[
            : 2 * MUTATED_BINS
        ]
        return self._renumber(
            np.where(
                np.isin(packing, self._some(least_filled, MUTATED_BINS)),
                UNASSIGNED,
                packing,
            )
        )

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items with smaller assigned ones, which fills bins and leaves easier items to place."""
        free_space = np.append(self.capacity - self.fills(packing), 0)
        candidates = np.flatnonzero(free_space[packing])
        bins = packing[candidates]
        sizes = self.sizes[candidates]
        for item in np.flatnonzero(packing == UNASSIGNED) if len(candidates) else ():
            while True:
                gains = self.sizes[item] - sizes
                gains[gains > free_space[bins]] = 0
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                free_space[bins[best]] -= gains[best]
                packing[item], packing[candidates[best]] = bins[best], UNASSIGNED
                sizes[best] = self.sizes[item]
                candidates[best], item = item, candidates[best]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items`` in order to the fullest bin it fits in, opening a new bin if there is none."""
        free_space = self.capacity - self.fills(packing)
        usable = np.flatnonzero(
            free_space >= self.sizes[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        n_bins = len(free_space)
        assignments = []
        for size in self.sizes[items].tolist():
            position = bisect_left(open_bins, (size, 0))
            remaining, bin_id = (
                open_bins.pop(position)
                if position < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
        packing[items] = assignments
        return packing
