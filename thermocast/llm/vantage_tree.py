"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints, built and searched level by level."""

from collections.abc import Iterator

import numpy as np

# Approximate limit on the number of (query, node) pairs that a search holds at once.
MAX_FRONTIER_SIZE = 2**15

# Points are sorted by distance, then by a tie-breaking hash of this many bits, so equidistant points can be split.
_TIE_BITS = 24
_TIE_MASK = 2**_TIE_BITS - 1
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class VantageTree:
    """Partitions ``points`` over ``depth`` levels by Hamming distance to a vantage point, using the bits in ``mask``.

    The root is node 1. The children of node n are 2n (inside its boundary) and 2n + 1 (outside).
    """

    def __init__(self, points: np.ndarray, mask: int, depth: int):
        self.mask, self.depth = np.uint64(mask), depth
        self.vantages = np.zeros(2**depth, np.uint64)
        self.boundaries = np.zeros(2**depth, np.int64)
        nodes = np.ones(len(points), np.int64)
        rng = np.random.default_rng(0)
        points = np.sort(points)
        for _ in range(depth):
            level_nodes, starts, counts = np.unique(
                nodes, return_index=True, return_counts=True
            )
            self.vantages[level_nodes] = points[starts + rng.integers(counts)]
            keys = nodes << 32 | self._keys(points, nodes)
            order = np.argsort(keys, kind="stable")
            points, keys = points[order], keys[order]
            self.boundaries[level_nodes] = _find_median_splits(keys, starts, counts) - (
                level_nodes << 32
            )
            nodes = 2 * nodes + (keys - (nodes << 32) > self.boundaries[nodes])

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantages[nodes]) & self.mask).astype(
            np.int64
        )

    def _keys(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        tie_breakers = (points * _GOLDEN_RATIO_MULTIPLIER >> (64 - _TIE_BITS)).astype(
            np.int64
        )
        return self._distances(points, nodes) << _TIE_BITS | tie_breakers

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._keys(points, nodes) > self.boundaries[nodes])
        return nodes - 2**self.depth

    def leaves_near(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, leaf) pairs where the leaf may contain a point within ``radius`` of the query.

        By the triangle inequality, such a point's distance from a vantage point is within ``radius`` of the query's.
        """
        stack = [(np.arange(len(queries)), np.ones(len(queries), np.int64), 0)]
        while stack:
            query_indices, nodes, level = stack.pop()
            if len(query_indices) > MAX_FRONTIER_SIZE:
                stack += [
                    (*half, level)
                    for half in zip(
                        np.array_split(query_indices, 2), np.array_split(nodes, 2)
                    )
                ]
            elif level == self.depth:
                yield query_indices, nodes - 2**level
            else:
                distances = self._distances(queries[query_indices], nodes)
                boundaries = self.boundaries[nodes]
                inside = (distances - radius) << _TIE_BITS <= boundaries
                outside = (distances + radius) << _TIE_BITS | _TIE_MASK > boundaries
                children = np.concatenate([2 * nodes[inside], 2 * nodes[outside] + 1])
                stack.append(
                    (
                        np.concatenate([query_indices[inside], query_indices[outside]]),
                        children,
                        level + 1,
                    )
                )


def _find_median_splits(
    keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the split threshold for each group of sorted keys: the largest key assigned to the inside child.

    Fewer queries cross a split between two distances, so it is preferred if each side gets at least 25% of the keys.
    """
    medians = keys[starts + (counts - 1) // 2]
    lower_splits = (medians & ~_TIE_MASK) - 1
    upper_splits = medians | _TIE_MASK
    lower_imbalance, upper_imbalance = (
        abs(np.searchsorted(keys, splits, "right") - starts - counts / 2)
        for splits in (lower_splits, upper_splits)
    )
    distance_splits = np.where(
        lower_imbalance < upper_imbalance, lower_splits, upper_splits
    )
    return np.where(
        np.minimum(lower_imbalance, upper_imbalance) <= counts / 4,
        distance_splits,
        medians,
    )
