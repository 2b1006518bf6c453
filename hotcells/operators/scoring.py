"""Getis-Ord Gi* scoring over a cube.

Every function here scans its cube more than once, so pass one that is materialised or was built by
:func:`hotcells.operators.cube.build_cube`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.literals import double
from hotcells.functions.statistics import HOT_Z, gi_star_z
from hotcells.lattice import Lattice
from hotcells.operators.columns import with_summary
from hotcells.operators.cube import Moments, all_cells, moments, with_all_cells
from hotcells.operators.neighbourhood import (
    Kernel,
    box_kernel,
    neighbourhood_sums,
    total_weight,
)
from hotcells.operators.ranking import Order, top_k, top_k_variable
from hotcells.runtime import stored


def sparse_scores(
    cube: DataFrame,
    lattice: Lattice,
    by: Sequence[str] = (),
    kernel: Kernel | None = None,
    also: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n``, ``s``, ``w`` and ``z`` for cells in or neighbouring ``cube`` or ``also``.

    The mean and standard deviation always cover the whole lattice, so a cell's score does not
    depend on which other cells are scored. ``z`` is null where it is undefined.
    """
    kernel = kernel or box_kernel(lattice)
    values = (
        cube if also is None else _with_empty_cells(cube, also, [*by, *lattice.keys])
    )
    sums = neighbourhood_sums(values, lattice, by, kernel)
    stats = with_summary(sums, moments(cube, lattice, by), by)
    z = gi_star_z(lattice.size_sql, squared_weights="q").alias("z")
    return stats.withColumn("q", total_weight(lattice, kernel, power=2)).select(
        *sums.columns, z
    )


def score_blocks(sums: DataFrame, lattice: Lattice, cube_moments: Moments) -> DataFrame:
    """Add ``z`` to neighbourhood sums using precomputed moments, without scanning the cube."""
    stats = sums.selectExpr(
        "*", f"{double(cube_moments.mean)} AS mean", f"{double(cube_moments.sd)} AS sd"
    )
    return stats.select(*sums.columns, gi_star_z(lattice.size_sql).alias("z"))


def dense_scores(
    cube: DataFrame, lattice: Lattice, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`sparse_scores`, but score every cell of the lattice."""
    if by:
        cells = with_all_cells(cube.select(*by).distinct(), lattice)
    else:
        cells = all_cells(cube.sparkSession, lattice)
    return sparse_scores(cube, lattice, by, also=cells)


def hot_cells(
    cube: DataFrame, lattice: Lattice, by: Sequence[str] = (), min_z: float = HOT_Z
) -> DataFrame:
    """Return the cells of a count cube that score at least ``min_z``, which must be positive."""
    return sparse_scores(cube, lattice, by).where(F.col("z") >= min_z)


def observed_scores(
    sums: DataFrame, units: DataFrame, value_col: str, min_sd: float = 0.0
) -> DataFrame:
    """Add ``z`` to neighbourhood sums ``(s, w)``, using the rows of ``units`` as the population.

    Use this for irregular areas and for rates, where a unit without data is missing, not zero.
    """
    sd = F.stddev_pop(value_col)
    stats = units.agg(
        F.count("*").alias("units"),
        F.avg(value_col).alias("mean"),
        F.when(sd >= min_sd, sd).alias("sd"),
    )
    return with_summary(sums, stats).select(
        *sums.columns, gi_star_z("units").alias("z")
    )


def score_ranking_order(lattice: Lattice) -> Order:
    """Return the sort order for all rankings: descending score, with ties broken by cell key."""
    return [F.desc("z"), *lattice.keys]


def top_scores(
    scores: DataFrame, lattice: Lattice, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` highest non-null scores of each group, with their ``rank``."""
    # Nulls sort last, so filtering them out afterwards avoids evaluating every score twice.
    return top_k(scores, score_ranking_order(lattice), k, by).where("z IS NOT NULL")


def top_cells(
    cube: DataFrame, lattice: Lattice, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` cells of a count cube, including empty ones, without densifying it."""
    groups = (
        cube.select(*by).distinct()
        if by
        else cube.sparkSession.range(1, numPartitions=1)
    )
    scores = sparse_scores(cube, lattice, by, also=_boundary_cells(groups, lattice, k))
    return top_scores(scores, lattice, k, by)


def candidate_blocks(cube: DataFrame, lattice: Lattice, k: int) -> DataFrame:
    """Compute neighbourhood sums for every cell of a count cube that can rank in the top ``k``."""
    boundary = _boundary_cells(cube.sparkSession.range(1, numPartitions=1), lattice, k)
    return neighbourhood_sums(_with_empty_cells(cube, boundary, lattice.keys), lattice)


def top_cells_variable_k(
    cube: DataFrame, lattice: Lattice, k_col: str, by: Sequence[str]
) -> DataFrame:
    """Like :func:`top_cells`, but read each group's limit from ``k_col``, a column in ``by``."""
    boundary = _boundary_cells(cube.select(*by).distinct(), lattice, k_col)
    scores = stored(sparse_scores(cube, lattice, by, also=boundary))
    return top_k_variable(
        scores.where("z IS NOT NULL"), score_ranking_order(lattice), k_col, by
    )


def _with_empty_cells(
    cube: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return cube.select(*keys, "n").union(cells.selectExpr(*keys, "0L AS n"))


def _boundary_cells(groups: DataFrame, lattice: Lattice, k: int | str) -> DataFrame:
    """Generate the only cells that can rank in the top ``k`` with an empty neighbourhood.

    Such a cell scores lower the more neighbours it has, and counts only raise a score. Cells on
    the lattice's edges have the fewest neighbours, so if one edge has at least ``k`` cells, empty
    neighbourhoods off the edges can be pruned. Otherwise all cells are candidates.
    """
    edges_too_short = " AND ".join(f"{axis.size} < {k}" for axis in lattice.axes)
    on_boundary = "true"
    for axis in lattice.axes:
        bounds = f"{axis.first}, {axis.last}"
        use_full_axis = (
            "true" if axis.wraps else f"({on_boundary}) OR ({edges_too_short})"
        )
        positions = f"IF({use_full_axis}, sequence({bounds}), array({bounds}))"
        groups = groups.selectExpr("*", f"explode({positions}) AS {axis.name}")
        if not axis.wraps:
            on_boundary += f" AND {axis.name} IN ({bounds})"
    return groups
