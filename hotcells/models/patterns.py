"""Decompose demand into a few patterns, each the product of spatial loadings and a weekly profile.

This is non-negative matrix factorisation by alternating least squares. Per-square data stays
distributed; only the profiles, a few values per hour of the week, are transferred between
iterations. MLlib's ALS would treat an hour without pickups as missing instead of as zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.grid import CITY_GRID, HOUR_OF_WEEK, Grid
from hotcells.models.observations import (
    Observations,
    map_feature_vectors,
    time_profiles,
)
from hotcells.operators.cube import all_cells, count_cells
from hotcells.sources.tables import create_empty_df, create_small_df

LOADING_SCHEMA = "pattern int, axis string, item int, loading double"
RESTARTS = 3

# A fit has converged once an iteration reduces its error by at most this fraction.
MIN_GAIN = 1e-3

# An error within this fraction of the total sum of squares counts as a perfect fit.
NEGLIGIBLE_ERROR = 1e-9


@dataclass(frozen=True)
class Factorisation:
    """State of one alternating least squares run.

    ``proposal`` holds the weekly profiles to evaluate next. ``rhythms`` holds those last evaluated,
    by descending volume, and ``loss`` is their squared reconstruction error.
    """

    proposal: np.ndarray
    rhythms: np.ndarray | None = None
    loss: float = np.inf
    is_settled: bool = False

    def sums(self, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the sum of squares, total loadings and normal equations for the profile update."""
        loadings = _solve_loadings(self.proposal, counts)
        weighted = loadings.T * weights
        parts = [
            weights @ (counts**2).sum(axis=1),
            weighted.sum(axis=1),
            weighted @ loadings,
        ]
        return np.concatenate([*parts, weighted @ counts], axis=None)

    def advanced(self, sums: np.ndarray) -> Factorisation:
        profiles = self.proposal
        n_patterns = len(self.proposal)
        (sum_sq,), volumes, gram, cross = np.split(
            sums, np.cumsum([1, n_patterns, n_patterns**2])
        )
        gram = gram.reshape(n_patterns, -1)
        cross = cross.reshape(n_patterns, -1)
        error = sum_sq - np.sum(profiles * (2 * cross - gram @ profiles))
        return Factorisation(
            proposal=_normalise_profiles(_solve_non_negative(gram, cross.T).T),
            rhythms=profiles[np.argsort(-volumes, kind="stable")],
            loss=error,
            is_settled=error <= NEGLIGIBLE_ERROR * sum_sq
            or self.loss - error <= MIN_GAIN * error,
        )


def demand_patterns(
    points: DataFrame, grid: Grid = CITY_GRID, patterns: int = 4, seed: int = 0
) -> DataFrame:
    """Return the ``loading`` of every square and every hour of the week in each pattern.

    Patterns are numbered by descending volume. A pattern's hour loadings sum to 1, so its square
    loadings are in units of pickups.
    """
    spark = points.sparkSession
    lattice = grid.flat.lattice
    counts = time_profiles(
        count_cells(points, grid.over(HOUR_OF_WEEK)), HOUR_OF_WEEK.size
    )
    squares = Observations(
        counts.selectExpr("cx", "cy", "counts AS features", "1 AS weight")
    )
    if squares.rows.isEmpty():
        return create_empty_df(spark, LOADING_SCHEMA)
    starts = np.random.default_rng(seed).random((RESTARTS, patterns, HOUR_OF_WEEK.size))
    profiles = squares.best_fit(
        [Factorisation(_normalise_profiles(start)) for start in starts]
    ).rhythms
    loadings = map_feature_vectors(
        lambda x: _solve_loadings(profiles, x).tolist(), "array<double>"
    )
    square_loadings = (
        all_cells(spark, lattice)
        .join(
            squares.rows.select("cx", "cy", loadings.alias("loadings")),
            lattice.keys,
            "left",
        )
        .select(lattice.cell_id().alias("item"), "loadings")
        .selectExpr("*", f"explode(sequence(0, {patterns - 1})) AS pattern")
        .selectExpr(
            "pattern",
            "'square' AS axis",
            "int(item)",
            "nvl(loadings[pattern], 0) AS loading",
        )
    )
    hour_columns = [
        values.ravel() for values in (*np.indices(profiles.shape), profiles)
    ]
    hour_loadings = create_small_df(
        spark, hour_columns, "pattern int, item int, loading double"
    )
    return square_loadings.unionByName(
        hour_loadings.withColumn("axis", F.lit("week_hour"))
    )


def _normalise_profiles(profiles: np.ndarray) -> np.ndarray:
    """Scale each profile to sum to 1, resetting all-zero ones to uniform so they can recover."""
    nonzero_profiles = np.where(profiles.any(axis=1, keepdims=True), profiles, 1.0)
    return nonzero_profiles / nonzero_profiles.sum(axis=1, keepdims=True)


def _solve_loadings(profiles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _solve_non_negative(profiles @ profiles.T, counts @ profiles.T)


def _solve_non_negative(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares exactly from the normal equations for each target row.

    The optimum solves the unconstrained problem on its own support, so enumerating every support
    finds it. This is practical only with few unknowns.
    """
    best = np.zeros_like(targets)
    best_gain = np.zeros(len(targets))
    for size in range(1, len(gram) + 1):
        for support in map(list, combinations(range(len(gram)), size)):
            candidate = np.zeros_like(targets)
            inverse = np.linalg.pinv(
                gram[np.ix_(support, support)], rcond=1e-12, hermitian=True
            )
            candidate[:, support] = targets[:, support] @ inverse
            gain = np.sum(candidate * (2 * targets - candidate @ gram), axis=1)
            improved = (candidate >= 0).all(axis=1) & (gain > best_gain)
            best[improved], best_gain[improved] = candidate[improved], gain[improved]
    return best
