"""Least squares with an unpenalized intercept, using minimum-norm slopes for rank-deficient systems."""

from collections.abc import Iterable

import numpy as np

from thermocast.learners.blocks import safe_scale_factor
from thermocast.settings import FEATURES

# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-11

# Upper bound on how far a realistic year, month, CO2 reading or anomaly deviates from its mean.
_MAX_SCALE_RATIO = 1e4


def fit_rows(series: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fit an intercept and slopes for each series, given as a matrix whose last column is the target.

    Solves on the rows directly rather than through the normal equations, to stay accurate
    on the nearly singular systems produced by small samples.
    """
    intercepts, all_slopes = [], []
    for rows in series:
        scale = safe_scale_factor(np.abs(rows).max())
        rows = rows / scale
        # Subtract the first row before centering so that constant columns become exactly zero.
        centered = rows - rows[0]
        mean_offset = centered.sum(axis=0) / len(rows)
        centered -= mean_offset
        slopes = _solve_slopes(centered[:, :-1], centered[:, -1])
        mean = rows[0] + mean_offset
        intercepts.append((mean[-1] - mean[:-1] @ slopes) * scale)
        all_slopes.append(slopes)
    return np.array(intercepts), np.reshape(all_slopes, (-1, len(FEATURES)))


def _solve_slopes(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    slopes, _, rank, _ = np.linalg.lstsq(features, target, rcond=RANK_TOLERANCE)
    if rank == len(slopes):
        return slopes
    # A large fill value in one column can make the others look like rounding noise, so rescale and retry.
    column_scales = np.maximum(np.abs(features).max(axis=0) / _MAX_SCALE_RATIO, 1)
    scaled_slopes, _, scaled_rank, _ = np.linalg.lstsq(
        features / column_scales, target, rcond=RANK_TOLERANCE
    )
    return scaled_slopes / column_scales if scaled_rank > rank else slopes


def slopes_from_covariance(covariance: np.ndarray) -> np.ndarray:
    """Compute slopes from a stack of covariance matrices with the target in the last row and column.

    The rank is determined from the correlation matrix so that it is independent of feature scale.
    """
    stddev = np.sqrt(np.maximum(np.einsum("sii->si", covariance)[:, :-1], 0))
    scale = np.where(stddev > 0, stddev, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[:, :-1, :-1] / scale[:, :, None] / scale[:, None, :]
    )
    rank_mask = eigenvalues > RANK_TOLERANCE
    sqrt_eigenvalues = np.sqrt(np.where(rank_mask, eigenvalues, 1))
    design = (
        (rank_mask * sqrt_eigenvalues)[:, :, None]
        * eigenvectors.mT
        * stddev[:, None, :]
    )
    response = (rank_mask / sqrt_eigenvalues)[:, :, None] * (
        eigenvectors.mT @ (covariance[:, :-1, -1] / scale)[:, :, None]
    )
    return (np.linalg.pinv(design, rcond=RANK_TOLERANCE) @ response)[:, :, 0]
