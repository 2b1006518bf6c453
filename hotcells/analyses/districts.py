"""Counts and hot spots over irregular district polygons instead of squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.grid import DAY_OF_MONTH, TimeAxis
from hotcells.lattice import Lattice
from hotcells.operators.cube import with_all_cells
from hotcells.operators.neighbourhood import box_kernel, explode_to_neighbours
from hotcells.operators.polygons import (
    points_in_polygons,
    adjacent_polygons,
    valid_polygons,
    with_area,
)
from hotcells.operators.scoring import observed_scores
from hotcells.runtime import checkpoint

DISTRICT_KEY = "district_id"


def count_points_by_district(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Return point count, area and points per square degree for each district with a valid ring."""
    polygons = valid_polygons(districts.select(DISTRICT_KEY, "ring"))
    matched_points = points_in_polygons(
        points.select("lon", "lat"), polygons, DISTRICT_KEY
    )
    counts = matched_points.groupBy(DISTRICT_KEY).agg(F.expr("sum(copies) AS n"))
    return (
        with_area(polygons)
        .drop("ring")
        .join(counts, DISTRICT_KEY, "left")
        .selectExpr(DISTRICT_KEY, "coalesce(n, 0) AS n", "area")
        .selectExpr("*", "try_divide(n, area) AS density")
    )


def score_districts(
    points: DataFrame, districts: DataFrame, time: TimeAxis = DAY_OF_MONTH
) -> DataFrame:
    """Compute Gi* per district and time step. Districts are neighbours if they share a vertex."""
    polygons = valid_polygons(districts.select(DISTRICT_KEY, "ring"))
    time_lattice = Lattice((time,))
    binned_points = points.selectExpr("lon", "lat", f"{time.position} AS t").where(
        time_lattice.contains()
    )
    zero_counts = with_all_cells(
        polygons.select(DISTRICT_KEY), time_lattice
    ).selectExpr("*", "0L AS copies")
    counts = checkpoint(
        points_in_polygons(binned_points, polygons, DISTRICT_KEY)
        .select(*zero_counts.columns)
        .unionByName(zero_counts)
        .groupBy(DISTRICT_KEY, "t")
        .agg(F.expr("sum(copies) AS n"))
    )
    sums = (
        explode_to_neighbours(counts, time_lattice, box_kernel(time_lattice))
        .join(adjacent_polygons(polygons, DISTRICT_KEY), DISTRICT_KEY)
        .groupBy("neighbour", "t")
        .agg(
            F.expr(
                f"sum(n) FILTER (WHERE neighbour = {DISTRICT_KEY} AND d_t = 0) AS n"
            ),
            F.expr("sum(n) AS s"),
            F.expr("int(count(*)) AS w"),
        )
        .withColumnRenamed("neighbour", DISTRICT_KEY)
    )
    return observed_scores(sums, counts, "n")
