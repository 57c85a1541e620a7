"""A multivariate normal distribution that handles missing values. Runs per batch on executors.

Rows are passed as NumPy matrices, with NaN marking a missing value.
"""

from typing import NamedTuple

import numpy as np

# Variance added to every field as regularization. Without it, a difference of one would look
# extreme in fields that are nearly always zero or nearly always equal to another field.
NOISE_FLOOR = 0.05


def pair_moments(rows: np.ndarray) -> np.ndarray:
    """Return the count, sum and sum of products per field pair, over pairwise-complete rows."""
    observed = (~np.isnan(rows)).astype(float)
    values = np.nan_to_num(rows)
    return np.stack([observed.T @ observed, values.T @ observed, values.T @ values])


class Assessment(NamedTuple):
    """Per-row anomaly score, index of the most anomalous field, and that field's expected value."""

    score: np.ndarray
    suspect: np.ndarray
    expected: np.ndarray


class Gaussian:
    """A multivariate normal distribution estimated from a table's summed ``pair_moments``."""

    def __init__(self, moments: np.ndarray):
        counts, sums, products = moments
        counts = np.maximum(counts, 1)
        means = sums / counts
        eigvals, eigvecs = np.linalg.eigh(products / counts - means * means.T)
        self.mean = np.diag(means)
        # A pairwise covariance matrix may not be positive semidefinite, so clip eigenvalues at 0.
        self.precision = (eigvecs / (np.maximum(eigvals, 0) + NOISE_FLOOR)) @ eigvecs.T

    def assess(self, rows: np.ndarray) -> Assessment:
        """Score each row on its observed fields.

        The score is the Mahalanobis distance converted to a z-score for the number of observed
        fields (the Wilson-Hilferty transformation). Typical and all-missing rows score 0.
        """
        empty = np.isnan(rows)
        deviations, cond_precision = self._complete(
            np.nan_to_num(rows - self.mean), empty
        )
        gradient = np.where(empty, 0, deviations @ self.precision)
        num_observed = np.maximum((~empty).sum(axis=1), 1)
        squared_distance = (gradient * deviations).sum(axis=1)
        variance = 2 / (9 * num_observed)
        score = (np.cbrt(squared_distance / num_observed) - 1 + variance) / np.sqrt(
            variance
        )
        residuals = gradient / np.where(empty, 1, cond_precision)
        suspect_idx = np.where(empty, -1, residuals * gradient).argmax(axis=1)
        expected = np.take_along_axis(rows - residuals, suspect_idx[:, None], axis=1)[
            :, 0
        ]
        return Assessment(np.maximum(score, 0), suspect_idx, expected)

    def _complete(
        self, deviations: np.ndarray, empty: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Impute missing deviations in place with their conditional means.

        Also returns each field's precision conditional on the other observed fields. Rows with the
        same number of missing values are solved together as a batch of small linear systems.
        """
        cond_precision = np.tile(np.diag(self.precision), (len(deviations), 1))
        missing_counts = empty.sum(axis=1)
        for count in np.unique(missing_counts[missing_counts > 0]):
            row_idx = np.flatnonzero(missing_counts == count)
            missing_idx = np.nonzero(empty[row_idx])[1].reshape(-1, count)
            coupling = self.precision[missing_idx]
            weights = (
                np.linalg.inv(
                    self.precision[missing_idx[:, :, None], missing_idx[:, None, :]]
                )
                @ coupling
            )
            imputed = -np.einsum("rgf,rf->rg", weights, deviations[row_idx])
            deviations[row_idx[:, None], missing_idx] = imputed
            cond_precision[row_idx] -= np.einsum("rgf,rgf->rf", weights, coupling)
        return deviations, cond_precision
