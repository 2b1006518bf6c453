"""Spatial clustering of pickups from exact coordinates, without a grid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.models.kmeans import fit_kmeans
from hotcells.models.mixture import fit_mixture
from hotcells.models.observations import Observations
from hotcells.sources.tables import create_empty_df, create_small_df

CENTRE_SCHEMA = "centre_id int, lon double, lat double, n bigint, cost double"
COMPONENT_SCHEMA = (
    "component int, weight double, lon double, lat double,"
    " var_lon double, var_lat double, cov_lon_lat double"
)


def pickup_centres(
    points: DataFrame, k: int = 20, max_shift: float = 0.001
) -> DataFrame:
    """Return ``k`` k-means centres, or one per distinct position if there are fewer than ``k``.

    ``n`` and ``cost`` are exact, and each centre is within ``max_shift`` of its cluster mean.
    """
    fit = fit_kmeans(
        _weighted_positions(points), k, restarts=8, max_shift=max_shift, min_gain=1e-3
    )
    if fit is None:
        return create_empty_df(points.sparkSession, CENTRE_SCHEMA)
    columns = [np.arange(len(fit.centres)), *fit.centres.T, fit.weights, fit.costs]
    return create_small_df(points.sparkSession, columns, CENTRE_SCHEMA)


def pickup_mixture(
    points: DataFrame,
    components: int = 8,
    min_variance: float = 1e-8,
    min_positions: int = 100,
) -> DataFrame:
    """Fit a Gaussian mixture and return its components by descending weight.

    The result is empty given fewer distinct positions than ``min_positions`` or ``components``.
    """
    data = _weighted_positions(points)
    if data.rows.count() < max(min_positions, components):
        return create_empty_df(points.sparkSession, COMPONENT_SCHEMA)
    fit = fit_mixture(data, components, min_variance)
    (var_lon, cov), (_, var_lat) = fit.covariances.transpose(1, 2, 0)
    order = np.argsort(-fit.weights, kind="stable")
    columns = (
        column[order] for column in (fit.weights, *fit.means.T, var_lon, var_lat, cov)
    )
    return create_small_df(
        points.sparkSession, [np.arange(components), *columns], COMPONENT_SCHEMA
    )


def _weighted_positions(points: DataFrame) -> Observations:
    counts = points.groupBy("lon", "lat").agg(F.expr("count(*) AS weight"))
    return Observations(counts.selectExpr("array(lon, lat) AS features", "weight"))
