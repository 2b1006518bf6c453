"""A weighted mixture of two-dimensional Gaussians, fitted by expectation maximisation (EM).

MLlib's version has no variance floor, so a component can collapse onto a single heavily weighted
position, such as a taxi stand.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from hotcells.models.kmeans import Clusters, cluster_sums, spread_centres
from hotcells.models.observations import Observations

# For each initialisation, how many of the highest-weight positions get a minimum-variance component.
PINNED_PER_START = (0, 1, 2, 4, 7)


@dataclass(frozen=True)
class Mixture:
    """Component weights, means and 2x2 covariances, with variances floored at ``min_variance``.

    ``loss`` is the mean negative log-likelihood before the last EM step. The mixture has converged
    once a step reduces it by less than ``min_gain``.
    """

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    min_variance: float
    min_gain: float
    loss: float = np.inf
    is_settled: bool = False

    def sums(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """E-step: sum each component's log-likelihood contribution and moments about its mean."""
        dx, dy = (p - m[:, None] for p, m in zip(points.T, self.means.T))
        (a, b), (_, c) = self.covariances.transpose(1, 2, 0)[..., None]
        determinant = a * c - b * b
        log_peak = np.log(self.weights[:, None] / (2 * np.pi * np.sqrt(determinant)))
        log_density = log_peak - (c * dx * dx - 2 * b * dx * dy + a * dy * dy) / (
            2 * determinant
        )
        log_max = log_density.max(axis=0)
        rel_density = np.exp(np.maximum(log_density - log_max, -300))
        weighted_responsibilities = rel_density * (weights / rel_density.sum(axis=0))
        terms = [
            log_max + np.log(rel_density.sum(axis=0)),
            1.0,
            dx,
            dy,
            dx * dx,
            dx * dy,
            dy * dy,
        ]
        return np.array(
            [(weighted_responsibilities * term).sum(axis=1) for term in terms]
        )

    def advanced(self, sums: np.ndarray) -> Mixture:
        """M-step: return the mixture re-estimated from the statistics computed by :meth:`sums`."""
        log_likelihood, mass, *moments = sums.reshape(-1, len(self.weights))
        x, y, xx, xy, yy = np.array(moments) / mass
        raw_cov = np.array(
            [[xx - x * x, xy - x * y], [xy - x * y, yy - y * y]]
        ).transpose(2, 0, 1)
        variances, eigenvectors = np.linalg.eigh(raw_cov)
        # Clamp slightly above the floor so that rounding cannot take a variance below it.
        variances = np.maximum(variances, self.min_variance * (1 + 1e-6))
        covariances = (
            eigenvectors * variances[:, None, :] @ eigenvectors.transpose(0, 2, 1)
        )
        loss = -log_likelihood.sum() / mass.sum()
        return replace(
            self,
            weights=mass / mass.sum(),
            means=self.means + np.column_stack([x, y]),
            covariances=covariances,
            loss=loss,
            is_settled=self.loss - loss < self.min_gain,
        )


def fit_mixture(
    data: Observations,
    components: int,
    min_variance: float,
    min_gain: float = 1e-3,
    seed: int = 0,
) -> Mixture:
    """Run EM on all rows from several initialisations and return the best fit.

    The data must have more distinct points than there are components.
    """
    narrow_counts = [n_narrow for n_narrow in PINNED_PER_START if n_narrow < components]
    top_positions = data.heaviest(components)
    centre_sets = spread_centres(
        data, [np.empty(0)] * len(narrow_counts), components, seed
    )
    wide_means = [
        centres[: components - n] for centres, n in zip(centre_sets, narrow_counts)
    ]
    sums = data.totals([partial(cluster_sums, means) for means in wide_means])

    def init_mixture(clusters: Clusters, n_narrow: int) -> Mixture:
        pooled_variance = max(
            clusters.costs.sum() / clusters.weights.sum() / 2, min_variance
        )
        variances = np.repeat(
            [min_variance, pooled_variance], [n_narrow, components - n_narrow]
        )
        weights = np.full(components, 1 / components)
        means = np.vstack([top_positions[:n_narrow], clusters.means])
        return Mixture(
            weights, means, variances[:, None, None] * np.eye(2), min_variance, min_gain
        )

    clusterings = map(Clusters.from_sums, wide_means, sums)
    return data.best_fit(list(map(init_mixture, clusterings, narrow_counts)))
