"""Test tree split selection, which screens candidates in single precision and picks the best in double precision."""

import numpy as np
import pytest

from thermocast.learners import cuts


@pytest.mark.parametrize("ridge", [0.0, 1e-9, 1.0, 50.0])
@pytest.mark.parametrize("offset, scale", [(0, 1), (1, 1e-3), (1, 0), (0, 1e-10)])
@pytest.mark.parametrize("n_rows", [3, 200, 15_000, 40_000])
def test_screening_retains_best_split(ridge, offset, scale, n_rows):
    rng = np.random.default_rng(0)
    n_nodes = 1 + 20_000 // n_rows
    weights = rng.integers(3, size=(n_rows, n_nodes))
    count_bits = int(weights.sum(axis=0).max()).bit_length()
    targets = offset + scale * rng.uniform(-1, 1, weights.shape)
    left_sums = cuts.pack_weighted_targets(
        targets / n_rows,
        weights,
        count_bits,
        cuts.count_quantization_steps(weights, count_bits),
    ).cumsum(axis=0)
    count, mean = cuts.approximate_node_stats(left_sums[-1], count_bits, ridge)
    gains = cuts.approximate_split_gains(
        left_sums, count, mean, count_bits, ridge, has_empty_sides=True
    )

    def select_best(indices):
        return list(
            cuts.select_best_splits(
                indices,
                indices % n_nodes,
                left_sums.take(indices),
                left_sums[-1],
                count_bits,
                ridge,
            )
        )

    candidate_indices = np.flatnonzero(
        gains >= cuts.min_candidate_gain(gains.max(axis=0), mean, ridge)
    )
    assert select_best(candidate_indices) == select_best(np.arange(left_sums.size))
