"""Statistics that complement Gi*: local outliers and global spatial autocorrelation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.lattice import Axis, Lattice
from hotcells.operators.columns import with_summary
from hotcells.operators.cube import moments
from hotcells.operators.neighbourhood import (
    box,
    neighbourhood_sums,
    explode_to_neighbours,
    total_weight,
)


def find_local_moran_outliers(cube: DataFrame, lattice: Lattice) -> DataFrame:
    """Return cells with a negative local Moran's I (high-low and low-high outliers).

    An empty cell with only empty neighbours cannot be an outlier, so it is skipped.
    """
    cells = neighbourhood_sums(cube, lattice).selectExpr(
        *lattice.keys, "n", "try_divide(s - n, w - 1) AS neighbour_mean"
    )
    return (
        with_summary(cells, moments(cube, lattice))
        .selectExpr(
            *cells.columns,
            "try_divide((n - mean) * (neighbour_mean - mean), sd * sd) AS local_i",
            "IF(n > mean, 'high_low', 'low_high') AS kind",
        )
        .where("local_i < 0")
    )


def autocorrelation_by_distance(
    cube: DataFrame, lattice: Lattice, max_radius: int = 8
) -> DataFrame:
    """Compute Moran's I and General G for neighbours within each ``radius`` and one time step."""
    radii = range(1, max_radius + 1)
    neighbour_counts = (total_weight(lattice, box(cx=r, cy=r, t=1)) - 1 for r in radii)
    totals = cube.agg(
        F.expr("double(sum(n)) AS total"),
        F.expr("sum(double(n) * n) AS squares"),
        F.array(
            *(F.sum(F.expr("double(n)") * count) for count in neighbour_counts)
        ).alias("linked"),
    )
    sums = with_summary(_sum_neighbour_products(cube, lattice, radii), totals)
    pair_counts = ", ".join(
        f"{_count_neighbour_pairs(lattice, radius)}L" for radius in radii
    )
    return (
        with_summary(sums, moments(cube, lattice))
        .selectExpr("*", f"posexplode(array({pair_counts})) AS (i, pairs)")
        .selectExpr("*", "products[i] - squares AS crossed")
        .selectExpr(
            "*", "crossed - mean * (2 * linked[i] - mean * pairs) AS covariation"
        )
        .selectExpr(
            "i + 1 AS radius",
            "pairs",
            "try_divide(covariation, pairs * sd * sd) AS moran_i",
            "try_divide(crossed, total * total - squares) AS general_g",
            f"try_divide(pairs, double({lattice.size}) * {lattice.size - 1}) AS expected_g",
        )
    )


def _sum_neighbour_products(
    cube: DataFrame, lattice: Lattice, radii: range
) -> DataFrame:
    """Return one row of ``n_a * n_b`` sums over neighbour pairs per radius, including self-pairs.

    Each pair maps to exactly one cell, at the row of ``a`` and the column of ``b``. Exploding
    counts along rows and columns separately and multiplying at the intersections makes the cost
    linear in the radius instead of quadratic.
    """
    temporal_sums = neighbourhood_sums(cube, lattice, kernel=box(t=1))
    along_rows = explode_to_neighbours(
        temporal_sums.where("n != 0"), lattice, box(cx=radii[-1])
    ).selectExpr(
        *lattice.keys, "abs(d_cx) AS distance", "n AS from_row", "0L AS from_column"
    )
    along_columns = explode_to_neighbours(
        temporal_sums, lattice, box(cy=radii[-1])
    ).selectExpr(
        *lattice.keys, "abs(d_cy) AS distance", "0L AS from_row", "s AS from_column"
    )
    products = {
        f"product_{radius}": F.expr(
            f"double(sum(IF(distance <= {radius}, from_row, 0)))"
            f" * sum(IF(distance <= {radius}, from_column, 0))"
        )
        for radius in radii
    }
    return (
        along_rows.unionByName(along_columns)
        .groupBy(*lattice.keys)
        .agg(*(product.alias(name) for name, product in products.items()))
        .agg(F.array(*map(F.sum, products)).alias("products"))
    )


def _count_neighbour_pairs(lattice: Lattice, radius: int) -> int:
    """Count ordered pairs of distinct cells within ``radius`` and one time step of each other."""

    def count_axis_pairs(axis: Axis, max_offset: int) -> int:
        out_of_bounds = (
            0 if axis.wraps else abs(offset)
            for offset in range(-max_offset, max_offset + 1)
        )
        return sum(max(axis.size - cells, 0) for cells in out_of_bounds)

    return (
        math.prod(map(count_axis_pairs, lattice.axes, (radius, radius, 1)))
        - lattice.size
    )
