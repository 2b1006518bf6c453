"""Weighted k-means that returns exactly k non-empty clusters given at least k distinct points.

MLlib's version ignores weights during initialisation and may leave clusters empty, which matters
here: a single position can account for a third of the total weight.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from hotcells.models.observations import WeightedSample, Observations

CANDIDATES_PER_CENTRE = 4


@dataclass(frozen=True)
class Clusters:
    """Cluster centres, with the total weight, cost and mean of the rows assigned to each."""

    centres: np.ndarray
    weights: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @classmethod
    def from_sums(cls, centres: np.ndarray, sums: np.ndarray) -> Clusters:
        weights, costs, *offsets = sums.reshape(-1, len(centres))
        means = centres + (np.array(offsets) / np.where(weights > 0, weights, 1)).T
        return cls(centres, weights, costs, means)

    @property
    def shifts(self) -> np.ndarray:
        """The Euclidean distance from each centre to its cluster mean."""
        return np.linalg.norm(self.means - self.centres, axis=1)


@dataclass(frozen=True)
class LloydRun:
    """State of one run of Lloyd's algorithm: the next ``centres`` and the latest ``clusters``.

    The run has converged once no cluster is empty, no centre would move further than ``max_shift``,
    and the relative cost reduction would be at most ``min_gain``.
    """

    centres: np.ndarray
    max_shift: float
    min_gain: float
    clusters: Clusters | None = None
    loss: float = np.inf
    is_settled: bool = False

    def sums(self, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return cluster_sums(_sort_centres(self.centres), vectors, weights)

    def advanced(self, sums: np.ndarray) -> LloydRun:
        stats = Clusters.from_sums(_sort_centres(self.centres), sums)
        nonempty = stats.weights > 0
        cost = stats.costs.sum()
        gain = stats.weights @ stats.shifts**2
        is_stable = (
            stats.shifts.max() <= self.max_shift and gain <= self.min_gain * cost
        )
        updates = {
            "clusters": stats,
            "loss": cost,
            "is_settled": nonempty.all() and is_stable,
        }
        return replace(self, centres=stats.means[nonempty], **updates)


def nearest(centres: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre index (lowest on ties) and squared distance to it."""
    columns = np.ascontiguousarray(vectors.T)
    labels = np.zeros(len(vectors), np.int64)
    min_distances = np.full(len(vectors), np.inf)
    for label, centre in enumerate(centres):
        distances = ((columns - centre[:, None]) ** 2).sum(axis=0)
        labels[distances < min_distances] = label
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def fit_kmeans(
    data: Observations,
    k: int,
    restarts: int,
    max_shift: float = np.inf,
    min_gain: float = 1e-4,
    seed: int = 0,
) -> Clusters | None:
    """Return the best of ``restarts`` fits, with sorted centres, or None if there are no rows."""
    if data.rows.isEmpty():
        return None

    def seed_missing_centres(runs: list[LloydRun]) -> list[LloydRun]:
        seeded_centres = spread_centres(data, [run.centres for run in runs], k, seed)
        return [
            replace(run, centres=centres) for run, centres in zip(runs, seeded_centres)
        ]

    initial_run = LloydRun(np.empty(0), max_shift, min_gain)
    return data.best_fit([initial_run] * restarts, seed_missing_centres).clusters


def spread_centres(
    data: Observations, starts: list[np.ndarray], k: int, seed: int
) -> list[np.ndarray]:
    """Extend each of ``starts`` to ``k`` centres with k-means++, or until every vector is a centre.

    Once a set has its first centre, each pass over the data can add several more.
    """
    centre_sets = [list(start) for start in starts]
    rng = np.random.default_rng(seed)
    pending = [centres for centres in centre_sets if len(centres) < k]
    while pending:
        weight_fns = [
            partial(_seeding_weights, np.array(centres)) for centres in pending
        ]
        sample_size = CANDIDATES_PER_CENTRE * k if all(pending) else 1
        samples = data.draw(weight_fns, rng.integers(2**31), sample_size)
        for index, sample in samples.items():
            cutoff = sample.times[-1] if len(sample.times) == sample_size else np.inf
            _add_sampled_centres(pending[index], k, sample, cutoff)
        pending = [
            pending[index] for index in sorted(samples) if len(pending[index]) < k
        ]
    return [np.array(centres) for centres in centre_sets]


def cluster_sums(
    centres: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and offsets."""
    labels, distances = nearest(centres, vectors)
    terms = [1.0, distances, *(vectors - centres.take(labels, axis=0)).T]
    return np.array(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def _add_sampled_centres(
    centres: list[np.ndarray], k: int, sample: WeightedSample, cutoff: float
) -> None:
    """Append centres from ``sample`` by exponential-clock sampling, updating rates after each pick.

    Unsampled rows cannot have arrival times before ``cutoff``, so sampling is exact up to then.
    """
    vectors, times = sample
    residuals = times * _seeding_weights(np.array(centres), vectors)
    while (
        len(centres) < k
        and (rates := _seeding_weights(np.array(centres), vectors)).any()
    ):
        wait_times = np.divide(
            residuals, rates, out=np.full(len(times), np.inf), where=rates > 0
        )
        if wait_times.min() > cutoff:
            return
        centres.append(vectors[wait_times.argmin()])
        residuals = residuals - wait_times.min() * rates
        cutoff = cutoff - wait_times.min()


def _seeding_weights(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return nearest(centres, vectors)[1] if len(centres) else np.ones(len(vectors))


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]
