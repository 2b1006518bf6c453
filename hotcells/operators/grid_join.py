"""Represent grids as rectangles and build count cubes by spatially joining points to them.

Unlike binning, the join includes a rectangle's entire boundary, so a point on a grid line is
counted in the cells on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.functions.geometry import all_finite, rectangle_ring, square_edge
from hotcells.grid import CITY_GRID, Grid
from hotcells.lattice import Axis, Lattice
from hotcells.operators.box_join import BoxJoin, Span
from hotcells.operators.cube import all_cells, filter_to_grid, with_all_cells

# Lattice for saved grids, with dimensions read from each row's nx and ny columns.
SAVED_GRID_LATTICE = Lattice((Axis("cx", "nx"), Axis("cy", "ny")))

# A rectangle intersects at most 3 x 3 tiles of its own size, with a six-number entry in each.
MAX_BYTES_PER_RECTANGLE = 9 * 220


def valid_grids(saved_grids: DataFrame) -> DataFrame:
    """Filter to valid grid definitions and add their column and row counts, ``nx`` and ``ny``."""
    is_valid = all_finite("x1", "x2", "y1", "y2", "cell_size") & F.expr(
        "x1 < x2 AND y1 < y2 AND cell_size > 0"
    )
    return saved_grids.where(is_valid).selectExpr(
        "*",
        "int(ceil(try_divide(x2 - x1, cell_size))) AS nx",
        "int(ceil(try_divide(y2 - y1, cell_size))) AS ny",
    )


def saved_grid_rectangles(saved_grids: DataFrame) -> DataFrame:
    """Return the rectangles of each valid grid. The last row and column may exceed its bounds."""
    bounds = {
        "west": square_edge("cx", "x1", "cell_size"),
        "south": square_edge("cy", "y1", "cell_size"),
        "east": square_edge("cx + 1", "x1", "cell_size"),
        "north": square_edge("cy + 1", "y1", "cell_size"),
    }
    return (
        with_all_cells(valid_grids(saved_grids), SAVED_GRID_LATTICE)
        .withColumns(bounds)
        .select(
            "grid_id",
            "cx",
            "cy",
            "nx",
            "ny",
            *bounds,
            rectangle_ring(*bounds).alias("ring"),
        )
    )


def grid_rectangles(spark: SparkSession, grid: Grid = CITY_GRID) -> DataFrame:
    """Return one rectangle ``(cx, cy, x1, y1, x2, y2)`` per spatial grid cell."""
    bounds = {
        "x1": grid.lon_at("cx"),
        "y1": grid.lat_at("cy"),
        "x2": grid.lon_at("cx + 1"),
        "y2": grid.lat_at("cy + 1"),
    }
    return all_cells(spark, grid.flat.lattice).withColumns(bounds)


def rectangle_join(spark: SparkSession, grid: Grid) -> BoxJoin:
    """Build a box join over a grid's rectangles. Tiles are cell-sized, so all are on level 0."""
    spans = [
        Span("lon", "x1", "x2", grid.cell_width),
        Span("lat", "y1", "y2", grid.cell_height),
    ]
    max_bytes_by_tier = {(0,): grid.nx * grid.ny * MAX_BYTES_PER_RECTANGLE}
    return BoxJoin(grid_rectangles(spark, grid), spans, tier_bounds=max_bytes_by_tier)


def match_squares(points: DataFrame, grid: Grid, by: Sequence[str]) -> DataFrame:
    """Count points per group and cell by join (``n_joined``) and by binning (``n_binned``).

    Both counts are computed in one pass. Rows without coordinates are counted in ``n_binned``
    under a null cell.
    """
    box_join = rectangle_join(points.sparkSession, grid)
    pairs = box_join.pairs(points.select(*by, "lon", "lat"), keep_points=True)
    cell_keys = (
        F.coalesce(name, F.when(F.expr("lon IS NOT NULL"), bin_index)).alias(name)
        for name, bin_index in grid.square_of().items()
    )
    return pairs.groupBy(*cell_keys, *by).agg(
        F.expr("sum(IF(x1 IS NOT NULL, copies, 0)) AS n_joined"),
        F.expr("sum(IF(x1 IS NULL, copies, 0)) AS n_binned"),
    )


def reconciled_cube(points: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Build a cube of joined and binned counts, which differ only for points on grid lines."""
    return match_squares(filter_to_grid(points, grid), grid, ["t"])


def joined_counts(reconciled: DataFrame) -> DataFrame:
    """Extract the joined counts from :func:`reconciled_cube` as a count cube."""
    return reconciled.where("n_joined > 0").selectExpr("cx", "cy", "t", "n_joined AS n")


def step_summary(cube: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Count non-empty ``rectangles``, their ``matches`` and cumulative rectangles per time step."""
    steps = all_cells(cube.sparkSession, Lattice((grid.time,))).selectExpr(
        "t", "0L AS n"
    )
    step_counts = (
        cube.select("t", "n")
        .unionByName(steps)
        .groupBy("t")
        .agg(F.expr("count_if(n > 0) AS rectangles"), F.expr("sum(n) AS matches"))
    )
    # The unpartitioned window only processes one row per time step.
    return step_counts.selectExpr(
        "*", "sum(rectangles) OVER (ORDER BY t) AS running_rectangles"
    )
