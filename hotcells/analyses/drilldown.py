"""Drill down from hot cells to the underlying trips and their destinations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.analyses.hotspots import TOP_K
from hotcells.functions.parsing import parse_number
from hotcells.grid import CITY_GRID, Grid
from hotcells.lattice import Lattice
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.cube import assign_cells, build_cube
from hotcells.operators.lookup import broadcast_if_small
from hotcells.operators.neighbourhood import box_kernel, explode_to_neighbours
from hotcells.operators.points import DROPOFF
from hotcells.operators.ranking import top_k, weighted_median
from hotcells.operators.scoring import hot_cells, sparse_scores, top_cells, top_scores
from hotcells.runtime import checkpoint


def profile_hotspot_trips(
    points: DataFrame, grid: Grid = CITY_GRID, k: int = TOP_K
) -> DataFrame:
    """Return volume, revenue, median fare, mean distance and peak hour per hot spot neighbourhood.

    Trips are pre-aggregated per cell before the join to the overlapping neighbourhoods.
    """
    lattice, keys = grid.lattice, grid.lattice.keys
    top = checkpoint(
        top_cells(build_cube(points, grid), lattice, k).select("rank", *keys)
    )
    neighbourhoods = broadcast_if_small(
        explode_to_neighbours(top, lattice, box_kernel(lattice)).select("rank", *keys)
    )
    trips = with_expensive_columns(
        assign_cells(points, grid).join(neighbourhoods, keys, "left_semi"),
        fare=parse_number("fare_amount"),
        amount=parse_number("total_amount"),
        miles=parse_number("trip_distance"),
    )
    measures = {
        "trips": "count(*)",
        "amount": "sum(amount)",
        "miles": "sum(miles)",
        "measured": "count(miles)",
    }
    summary = checkpoint(
        trips.groupBy(*keys, F.expr("hour(ts) AS hour"), "fare")
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .join(neighbourhoods, keys)
        .groupBy("rank", "hour", "fare")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
    )
    totals = summary.groupBy("rank").agg(
        F.expr("sum(trips) AS pickups"),
        F.expr("sum(amount) AS revenue"),
        F.expr("try_divide(sum(miles), sum(measured)) AS mean_distance"),
    )
    hourly_counts = summary.groupBy("rank", "hour").agg(F.expr("sum(trips) AS trips"))
    peak_hours = hourly_counts.groupBy("rank").agg(
        F.expr("max_by(hour, struct(trips, -hour)) AS busiest_hour")
    )
    by_fare = summary.where("fare IS NOT NULL").groupBy("rank", "fare")
    medians = weighted_median(
        by_fare.agg(F.expr("sum(trips) AS trips")), "fare", "trips", ["rank"]
    )
    return (
        top.join(totals, "rank", "left")
        .join(medians, "rank", "left")
        .join(peak_hours, "rank", "left")
        .selectExpr(
            *top.columns,
            "coalesce(pickups, 0) AS pickups",
            "revenue",
            "median AS median_fare",
            "mean_distance",
            "busiest_hour",
        )
    )


def find_top_destinations(
    points: DataFrame, grid: Grid = CITY_GRID, k: int = 5
) -> DataFrame:
    """Return the top ``k`` destination squares per origin square for trips starting in hot cells.

    Cell-to-square flows are counted in one pass, then summed by origin to derive the pickup cube.
    """
    lattice, keys = grid.lattice, grid.lattice.keys
    flows = _count_flows(points, grid)
    hot_origins = hot_cells(flows.groupBy(*keys).agg(F.expr("sum(n) AS n")), lattice)
    routes = (
        flows.where("to_cx IS NOT NULL")
        .join(hot_origins, keys, "left_semi")
        .groupBy("cx", "cy", "to_cx", "to_cy")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY cx, cy) AS share")
    )
    top = top_k(routes, [F.desc("n"), "to_cx", "to_cy"], k, by=["cx", "cy"])
    return top.select("cx", "cy", "rank", "to_cx", "to_cy", "n", "share")


def find_hot_corridors(
    points: DataFrame, grid: Grid = CITY_GRID, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` routes by Gi*. Routes are neighbours if both their endpoints are.

    See Berglund and Karlström, Journal of Geographical Systems 1, 1999.
    """
    origin_axes = grid.flat.lattice.axes
    route_lattice = Lattice(
        (*origin_axes, *(replace(axis, name=f"to_{axis.name}") for axis in origin_axes))
    )
    scores = sparse_scores(
        _count_flows(points, grid.flat).where("to_cx IS NOT NULL"), route_lattice
    )
    return top_scores(scores, route_lattice, k).select(
        "rank", *route_lattice.keys, "n", "s", "z"
    )


def _count_flows(points: DataFrame, grid: Grid) -> DataFrame:
    """Count trips per pickup cell and drop-off square (null if unknown or outside the grid)."""
    trips = with_expensive_columns(
        assign_cells(points, grid),
        to_lon=parse_number(DROPOFF.lon),
        to_lat=parse_number(DROPOFF.lat),
    )
    dropoff_in_grid = grid.area.contains("to_lon", "to_lat")
    destination = (
        F.when(dropoff_in_grid, index).alias(f"to_{name}")
        for name, index in grid.square_of("to_lon", "to_lat").items()
    )
    return checkpoint(
        trips.groupBy(*grid.lattice.keys, *destination).agg(F.expr("count(*) AS n"))
    )
