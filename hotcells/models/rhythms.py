"""Clustering of grid squares by their hour-of-day pickup profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.grid import CITY_GRID, HOUR_OF_DAY, Grid
from hotcells.models.kmeans import fit_kmeans, nearest
from hotcells.models.observations import (
    Observations,
    map_feature_vectors,
    time_profiles,
)
from hotcells.operators.cube import count_cells
from hotcells.runtime import checkpoint
from hotcells.sources.tables import create_empty_df

GROUP_SCHEMA = "cx int, cy int, n bigint, peak_hour int, group_id int, distance double"


def cluster_hourly_profiles(
    points: DataFrame, grid: Grid = CITY_GRID, groups: int = 4, min_points: int = 30
) -> DataFrame:
    """Cluster squares with at least ``min_points`` pickups by their hour-of-day distribution.

    Groups are numbered in order of their lowest cell ID. ``distance`` is the Euclidean distance to
    the group's mean profile.
    """
    counts = time_profiles(
        count_cells(points, grid.over(HOUR_OF_DAY)), HOUR_OF_DAY.size
    )
    squares = Observations(
        counts.where(f"n >= {min_points:d}").selectExpr(
            "cx",
            "cy",
            "n",
            "int(array_position(counts, array_max(counts))) - 1 AS peak_hour",
            "transform(counts, count -> count / n) AS features",
            "1 AS weight",
        )
    )
    fit = fit_kmeans(squares, groups, restarts=32)
    if fit is None:
        return create_empty_df(points.sparkSession, GROUP_SCHEMA)

    def predict(profiles: np.ndarray) -> np.ndarray:
        return nearest(fit.centres, profiles)[0]

    def compute_distance(profiles: np.ndarray) -> np.ndarray:
        return np.linalg.norm(profiles - fit.means[predict(profiles)], axis=1)

    columns = {
        "label": map_feature_vectors(predict, "long"),
        "distance": map_feature_vectors(compute_distance, "double"),
    }
    labelled = checkpoint(squares.rows.withColumns(columns).drop("features"))
    # One row per group, which keeps both the unpartitioned window and the broadcast small.
    group_ids = (
        labelled.groupBy("label")
        .agg(F.min(grid.flat.lattice.cell_id()).alias("first_square"))
        .selectExpr(
            "label", "row_number() OVER (ORDER BY first_square) - 1 AS group_id"
        )
    )
    return labelled.join(F.broadcast(group_ids), "label").select(
        "cx", "cy", "n", "peak_hour", "group_id", "distance"
    )
