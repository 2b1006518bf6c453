"""Region analyses: connected components, patch lineage, density clusters and peak basins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.grid import CITY_GRID, STREET_GRID, Grid, Period
from hotcells.lattice import Lattice
from hotcells.operators.columns import with_summary
from hotcells.operators.cube import build_cube, count_cells
from hotcells.operators.graphs import resolve_roots, label_components, touching
from hotcells.operators.neighbourhood import (
    box_kernel,
    neighbourhood_sums,
    explode_to_neighbours,
)
from hotcells.operators.scoring import hot_cells
from hotcells.runtime import checkpoint

SAME_SQUARE_FILTER = "FILTER (WHERE d_cx = 0 AND d_cy = 0)"


def find_hot_regions(
    points: DataFrame, period: Period, grid: Grid = CITY_GRID
) -> DataFrame:
    """Summarise each space-time connected component of hot cells, keyed by its earliest cell."""
    hotspots, lattice = _find_hot_cells_by_date(points, period, grid)
    return (
        label_components(hotspots, lattice, touching(lattice))
        .groupBy(F.expr("component AS region_id"))
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("int(count(DISTINCT cx, cy)) AS squares"),
            F.expr("sum(n) AS pickups"),
            period.date_at("min(t)").alias("first_date"),
            period.date_at("max(t)").alias("last_date"),
            F.expr("max(z) AS peak_z"),
        )
    )


def track_patch_lineage(
    points: DataFrame, period: Period, grid: Grid = CITY_GRID
) -> DataFrame:
    """Return each date's connected hot patches with their parent and child counts and origin.

    A patch's main parent is the previous day's patch with which it shares the most squares.
    """
    hotspots, lattice = _find_hot_cells_by_date(points, period, grid)
    spatial_offsets = touching(lattice, along=("cx", "cy"))
    cells = label_components(hotspots.select(*lattice.keys), lattice, spatial_offsets)
    previous_day_cells = cells.selectExpr(
        "t + 1 AS t", "cx", "cy", "component AS parent"
    )
    overlaps = checkpoint(
        cells.join(previous_day_cells, lattice.keys, "left")
        .groupBy(F.expr("component AS node"), "parent")
        .agg(F.expr("count(*) AS shared"))
    )
    patches = overlaps.groupBy("node").agg(
        F.expr("int(sum(shared)) AS squares"),
        F.expr("int(count(parent)) AS parents"),
        F.expr(
            "max_by(parent, struct(shared, -parent)) FILTER (WHERE parent IS NOT NULL) AS main"
        ),
    )
    child_counts = overlaps.groupBy(F.expr("parent AS node")).agg(
        F.expr("count(*) AS children")
    )
    lineage = resolve_roots(patches.selectExpr("*", "coalesce(main, node) AS parent"))
    cells_per_date = grid.flat.lattice.size
    return lineage.join(child_counts, "node", "left").select(
        period.date_at(f"node DIV {cells_per_date}").alias("pickup_date"),
        F.expr(f"int(node % {cells_per_date}) AS patch_id"),
        "squares",
        "parents",
        F.expr("int(coalesce(children, 0)) AS children"),
        F.expr(f"int(main % {cells_per_date}) AS main_parent"),
        period.date_at(f"root DIV {cells_per_date}").alias("origin_date"),
        F.expr(f"int(root % {cells_per_date}) AS origin_patch"),
    )


def find_density_clusters(
    points: DataFrame,
    grid: Grid = STREET_GRID,
    min_points: int = 4,
    share_denominator: int = 5_000,
) -> DataFrame:
    """Cluster occupied squares with grid-based DBSCAN, labelling each as core, border or noise.

    A square is core if its 3x3 neighbourhood contains at least ``min_points`` and at least
    1/``share_denominator`` of all points.
    """
    lattice = grid.flat.lattice
    counts = build_cube(points, grid.flat)
    core_threshold = counts.selectExpr(
        f"greatest({min_points:d}, sum(n) / {share_denominator:d}) AS needed"
    )
    squares = checkpoint(
        with_summary(
            neighbourhood_sums(counts, lattice).where("n > 0"), core_threshold
        ).selectExpr("cx", "cy", "n", "s >= needed AS is_core")
    )
    core_squares = label_components(
        squares.where("is_core").select("cx", "cy"), lattice, touching(lattice)
    )
    core_neighbours = explode_to_neighbours(
        core_squares, lattice, box_kernel(lattice)
    ).groupBy("cx", "cy")
    clusters = core_neighbours.agg(F.expr("min(component) AS cluster_id"))
    role_expr = "CASE WHEN is_core THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END"
    return squares.join(clusters, ["cx", "cy"], "left").selectExpr(
        "cx", "cy", "n", f"{role_expr} AS role", "cluster_id"
    )


def find_peak_basins(points: DataFrame, grid: Grid = STREET_GRID) -> DataFrame:
    """Assign each occupied square to a local peak by steepest-ascent hill climbing.

    A square's ``height`` is its 3x3 neighbourhood sum. Ties are broken by lowest cell ID.
    """
    lattice = grid.flat.lattice
    heights = neighbourhood_sums(count_cells(points, grid.flat), lattice)
    parent_pointers = (
        explode_to_neighbours(
            heights.withColumn("source", lattice.cell_id()),
            lattice,
            box_kernel(lattice),
        )
        .groupBy(lattice.cell_id().alias("node"))
        .agg(
            F.expr(f"max(n) {SAME_SQUARE_FILTER} AS n"),
            F.expr(f"max(s) {SAME_SQUARE_FILTER} AS height"),
            F.expr("max_by(source, struct(s, -source)) AS parent"),
        )
        .where("height IS NOT NULL")
    )
    return (
        resolve_roots(parent_pointers)
        .where("n > 0")
        .select(
            *lattice.cell_at("node"),
            "n",
            "height",
            *lattice.cell_at("root", prefix="peak_"),
            F.expr("depth AS moves"),
        )
    )


def _find_hot_cells_by_date(
    points: DataFrame, period: Period, grid: Grid
) -> tuple[DataFrame, Lattice]:
    """Return a period's hot cells and their lattice, with the date as the leading axis."""
    daily_grid = grid.over(period.daily)
    hotspots = hot_cells(build_cube(points, daily_grid), daily_grid.lattice)
    return hotspots.drop("s", "w"), Lattice((period.daily, *grid.flat.lattice.axes))
