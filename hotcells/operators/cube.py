"""Sparse cubes: DataFrames of lattice coordinates and a value ``n``, where a missing row means 0.

With ``by`` columns, one DataFrame holds an independent cube for each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.grid import CITY_GRID, Grid
from hotcells.lattice import Lattice
from hotcells.operators.points import filter_to_area
from hotcells.runtime import checkpoint, core_count


class Moments(NamedTuple):
    """The mean and the population standard deviation of a cube, empty cells included."""

    mean: float
    sd: float


def filter_to_grid(points: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Filter points to the grid's area and time range, and add their time step ``t``."""
    in_area = filter_to_area(points, grid.area)
    if grid.time is None:
        return in_area
    return in_area.where(grid.time.covers).withColumn("t", F.expr(grid.time.position))


def assign_cells(points: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Filter points to the grid and add their cell coordinates."""
    return filter_to_grid(points, grid).withColumns(grid.square_of())


def time_slice(
    points: DataFrame, steps: Sequence[int], grid: Grid = CITY_GRID
) -> DataFrame:
    """Filter points to the given time steps. Cubes of disjoint slices union to the full cube."""
    return points.where(F.expr(grid.time.position).isin(*steps))


def count_cells(
    points: DataFrame, grid: Grid = CITY_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Count points per cell. Map-side aggregation keeps dense cells from skewing the shuffle."""
    return (
        assign_cells(points, grid)
        .groupBy(*by, *grid.lattice.keys)
        .agg(F.expr("count(*) AS n"))
    )


def build_cube(
    points: DataFrame, grid: Grid = CITY_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly checkpoint :func:`count_cells` so that the points are scanned only once."""
    return checkpoint(count_cells(points, grid, by))


def all_cells(spark: SparkSession, lattice: Lattice) -> DataFrame:
    """Return the coordinates of every cell in a fixed lattice."""
    return spark.range(lattice.size).select(*lattice.cell_at("id"))


def with_all_cells(groups: DataFrame, lattice: Lattice) -> DataFrame:
    """Explode each row into one row per cell, repartitioning so large lattices use all cores."""
    first, *others = (
        f"explode(sequence({a.first}, {a.last})) AS {a.name}" for a in lattice.axes
    )
    cells = groups.selectExpr("*", first).repartition(core_count(groups.sparkSession))
    for axis_expr in others:
        cells = cells.selectExpr("*", axis_expr)
    return cells


def with_counts(cells: DataFrame, cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the cube's ``n`` onto ``cells``, filling missing counts with 0."""
    return cells.join(cube, list(keys), "left").withColumn(
        "n", F.expr("coalesce(n, 0)")
    )


def moment_columns(lattice: Lattice) -> list[Column]:
    """Return aggregates for the ``mean`` and population ``sd`` of ``n``, empty cells included."""
    mean = f"(double(coalesce(sum(n), 0)) / {lattice.size_sql})"
    mean_square = f"coalesce(sum(double(n) * double(n)), 0) / {lattice.size_sql}"
    sd = f"sqrt(greatest({mean_square} - {mean} * {mean}, 0))"
    return [F.expr(f"{mean} AS mean"), F.expr(f"{sd} AS sd")]


def moments(cube: DataFrame, lattice: Lattice, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``mean`` and ``sd`` of each cube."""
    return cube.groupBy(*by).agg(*moment_columns(lattice))


def totals(cube: DataFrame) -> DataFrame:
    """Return one row with the total count, exact sum of squares and number of non-empty cells.

    ``sum_squares`` is a decimal, since one cell of 3 billion points would overflow a bigint.
    """
    n_squared = "CAST(n AS decimal(19, 0)) * CAST(n AS decimal(19, 0))"
    return cube.selectExpr(
        "coalesce(sum(n), 0) AS pickups",
        f"coalesce(sum({n_squared}), 0) AS sum_squares",
        "count_if(n > 0) AS occupied",
    )
