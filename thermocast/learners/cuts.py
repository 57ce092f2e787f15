"""Score candidate splits for regression tree nodes and select the best split per node.

A split is represented by the sum of the packed targets on its left side (see :func:`pack_weighted_targets`),
and a node by the sum of all its packed targets.
"""

import numpy as np

# Sentinel feature index that marks a leaf in packed trees.
LEAF = -1

# Splits are compared on targets quantized to this many steps of their node's spread. Integer sums
# are exact, so a tree never depends on the other series in its batch. Series with more than about
# 250,000 rows use fewer steps so that their sums fit in 64 bits.
_QUANTIZATION_STEPS = 2.0**40

# Epsilons that prevent division by zero where the numerator is also zero.
TINY = 1e-300
_WEIGHT_EPSILON = 1e-30

# If a node's weight fits in this many bits, float32 error stays below half of _MARGIN.
_APPROX_WEIGHT_BITS = 14
_MARGIN = 1e-4

# With ridge regularization, the weights in the low bits shift an approximate gain by less than this times ridge**2.
_RIDGE_MARGIN = 1e6


def take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid, avoiding the cost of bounds checking."""
    return values.take(indices, mode="wrap")


def integers(n_bits: int) -> type:
    """Return the narrowest integer dtype that holds ``n_bits`` bits and that NumPy sorts efficiently."""
    return np.uint16 if n_bits <= 16 else np.uint32 if n_bits <= 32 else np.int64


def count_quantization_steps(weights: np.ndarray, weight_bits: int) -> float:
    """Return the number of quantization steps for a node's spread, capped to avoid int64 overflow."""
    return min(
        _QUANTIZATION_STEPS, 2.0 ** (62 - weight_bits - int(weights.max()).bit_length())
    )


def pack_weighted_targets(
    normalized_targets: np.ndarray, weights: np.ndarray, weight_bits: int, steps: float
) -> np.ndarray:
    """Quantize and pack weighted targets into integers, with the weights in the low bits.

    A single cumulative sum then accumulates both. Overwrites ``normalized_targets`` in place.
    """
    normalized_targets *= steps
    packed = np.rint(normalized_targets, out=normalized_targets).astype(np.int64)
    packed <<= weight_bits
    packed += 1
    packed *= weights
    return packed


def _explained_sum_of_squares(
    packed_sums: np.ndarray, weight_bits: int, ridge: float
) -> np.ndarray:
    """Compute the sum of squares explained by the sample mean for each packed sum."""
    total = (packed_sums >> weight_bits).astype(float)
    count = (packed_sums & (1 << weight_bits) - 1).astype(float)
    total *= total
    count += ridge or _WEIGHT_EPSILON
    return np.divide(total, count, out=total)


def approximate_node_stats(
    node_sums: np.ndarray, weight_bits: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's weight and mean in the precision used to prefilter splits.

    The weight includes the ridge penalty for both children.
    """
    dtype = np.float32 if weight_bits <= _APPROX_WEIGHT_BITS else float
    count = (node_sums & (1 << weight_bits) - 1).astype(dtype)
    count += 2 * ridge
    return count, node_sums.astype(dtype) / np.maximum(count, 1)


def approximate_split_gains(
    left_sums, count, mean, weight_bits: int, ridge: float, has_empty_sides: bool
) -> np.ndarray:
    """Approximate each split's gain over predicting the node's ``mean``, divided by the node's ``count``."""
    low_bits = left_sums.astype(np.min_scalar_type((1 << weight_bits) - 1))
    low_bits &= (1 << weight_bits) - 1
    gains = left_sums.astype(mean.dtype)
    left_count = low_bits.astype(mean.dtype)
    if ridge:
        left_count += ridge
    scratch = left_count * mean
    gains -= scratch
    gains *= gains
    left_count *= np.subtract(count, left_count, out=scratch)
    gains /= np.maximum(left_count, 1) if has_empty_sides and ridge < 1 else left_count
    return gains


def min_candidate_gain(
    best_gain: np.ndarray, mean: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the approximate gain per node below which a split cannot have the best exact score."""
    return best_gain - _MARGIN * (best_gain + mean * mean) - _RIDGE_MARGIN * ridge**2


def select_best_splits(
    splits, node_indices, left_sums, node_sums, weight_bits, ridge
) -> np.ndarray:
    """Return the split with the best exact score per node, or -1 if none reduces the error.

    Ties are broken by the lowest value in ``splits``.
    """
    scores = _explained_sum_of_squares(
        take(node_sums, node_indices) - left_sums, weight_bits, ridge
    ) + _explained_sum_of_squares(left_sums, weight_bits, ridge)
    unsplit_scores = _explained_sum_of_squares(node_sums, weight_bits, ridge) * (
        1 + 1e-14
    )
    best_scores = unsplit_scores.copy()
    max_split = splits.max(initial=0)
    np.maximum.at(best_scores, node_indices, scores)
    best_splits = np.full(len(node_sums), max_split)
    np.minimum.at(
        best_splits,
        node_indices,
        splits + max_split * (scores < take(best_scores, node_indices)),
    )
    return np.where(best_scores > unsplit_scores, best_splits, -1)


def split_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of the values on either side of a split, or ``lower`` if no float lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)
