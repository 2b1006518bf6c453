"""Check the sensitivity of hot spots to faulty meters and grid alignment."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.analyses.hotspots import TOP_K, to_geo_coordinates
from hotcells.analyses.profiling import find_frequent_positions
from hotcells.grid import CITY_GRID, Grid
from hotcells.lattice import Axis, Lattice
from hotcells.operators.cube import assign_cells, count_cells
from hotcells.operators.lookup import broadcast_if_small
from hotcells.operators.scoring import hot_cells, top_cells
from hotcells.runtime import checkpoint

CORNERS = "inline(array(struct(0, 0), struct(0, 1), struct(1, 0), struct(1, 1)))"


def find_hotspots_excluding_heavy_hitters(
    points: DataFrame,
    grid: Grid = CITY_GRID,
    k: int = TOP_K,
    share_denominator: int = 1_000,
) -> DataFrame:
    """Return the top ``k`` hot spots after excluding heavy hitters.

    A heavy hitter is an exact position with at least 1/``share_denominator`` of the points. A
    sketch identifies candidates, which are then counted exactly in the same pass as the cube.
    """
    keys = grid.lattice.keys
    binned = assign_cells(points, grid)
    candidates = find_frequent_positions(binned, 1 / share_denominator).selectExpr(
        "lon", "lat", "struct(lon, lat) AS suspect"
    )
    counts = checkpoint(
        binned.join(broadcast_if_small(candidates), ["lon", "lat"], "left")
        .groupBy(*keys, "suspect")
        .agg(F.expr("count(*) AS n"))
    )
    heavy_hitters = (
        counts.groupBy("suspect")
        .agg(F.expr("sum(n) AS n"))
        .where(F.col("n") * share_denominator >= counts.select(F.sum("n")).scalar())
    )
    filtered_counts = counts.join(heavy_hitters, "suspect", "left_anti")
    cube = checkpoint(filtered_counts.groupBy(*keys).agg(F.expr("sum(n) AS n")))
    return to_geo_coordinates(top_cells(cube, grid.lattice, k), grid)


def compute_grid_shift_agreement(
    points: DataFrame, grid: Grid = CITY_GRID
) -> DataFrame:
    """Count how many of four grids, offset by half a cell, classify each cell quadrant as hot.

    A quadrant that is hot in all four is not an artefact of grid alignment. ``qx`` and ``qy`` index
    the quadrants, whose counts are computed once and then rolled up to each grid.
    """
    quadrant_grid = replace(grid, step=grid.cell_width / 2, step_y=grid.cell_height / 2)
    shift_keys = ["shift_x", "shift_y"]
    lattice = Lattice(
        (
            Axis("cx", f"int(({quadrant_grid.nx + 1} + shift_x) DIV 2)"),
            Axis("cy", f"int(({quadrant_grid.ny + 1} + shift_y) DIV 2)"),
            grid.time,
        )
    )
    cubes = checkpoint(
        count_cells(points, quadrant_grid)
        .selectExpr("*", f"{CORNERS} AS (shift_x, shift_y)")
        .groupBy(
            *shift_keys,
            F.expr("shiftright(cx + shift_x, 1) AS cx"),
            F.expr("shiftright(cy + shift_y, 1) AS cy"),
            "t",
        )
        .agg(F.expr("sum(n) AS n"))
    )
    return (
        hot_cells(cubes, lattice, by=shift_keys)
        .selectExpr("*", f"{CORNERS} AS (east, north)")
        .selectExpr(
            "2 * cx - shift_x + east AS cx", "2 * cy - shift_y + north AS cy", "t", "z"
        )
        .where(quadrant_grid.lattice.contains())
        .groupBy(F.expr("cx AS qx"), F.expr("cy AS qy"), "t")
        .agg(F.expr("int(count(*)) AS hot_in"), F.expr("max(z) AS peak_z"))
    )
