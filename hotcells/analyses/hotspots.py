"""The standard hot spot ranking and its variants by group, time axis and measure."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.functions.geometry import square_edge, square_index
from hotcells.functions.parsing import parse_amount, parse_code, parse_number
from hotcells.functions.statistics import HOT_Z
from hotcells.grid import CITY_GRID, DAY_OF_MONTH, Grid
from hotcells.lattice import Lattice
from hotcells.operators.box_join import BoxJoin, spatial_spans
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.cube import assign_cells, build_cube, count_cells
from hotcells.operators.grid_join import (
    SAVED_GRID_LATTICE,
    joined_counts,
    reconciled_cube,
    valid_grids,
)
from hotcells.operators.neighbourhood import Kernel, box_kernel, explode_to_neighbours
from hotcells.operators.points import valid_points
from hotcells.operators.ranking import top_k, with_rank
from hotcells.operators.scoring import (
    dense_scores,
    score_ranking_order,
    observed_scores,
    sparse_scores,
    top_cells,
    top_cells_variable_k,
    top_scores,
)
from hotcells.runtime import checkpoint

# Default number of hot spots in a report.
TOP_K = 50


def hotspots(
    points: DataFrame,
    grid: Grid = CITY_GRID,
    k: int = TOP_K,
    domain: Literal["dense", "sparse"] = "dense",
    counting: Literal["bin", "join"] = "bin",
    day_base: int = 0,
) -> DataFrame:
    """Return the ``k`` cells with the highest Gi* score as ``(rank, lat, lon, day, z)``.

    The ``dense`` domain ranks all cells; ``sparse`` ranks only those with a point in their
    neighbourhood. ``bin`` counting assigns each point to one cell; ``join`` counts it in every
    rectangle that contains it, boundary included.
    """
    if domain not in ("dense", "sparse") or counting not in ("bin", "join"):
        raise ValueError(f"unknown domain {domain!r} or counting {counting!r}")
    if counting == "bin":
        cube = build_cube(points, grid)
    else:
        cube = checkpoint(joined_counts(reconciled_cube(points, grid)))
    if domain == "dense":
        top = top_cells(cube, grid.lattice, k)
    else:
        top = top_scores(sparse_scores(cube, grid.lattice), grid.lattice, k)
    return to_geo_coordinates(top, grid, day_base)


def to_geo_coordinates(
    ranked: DataFrame, grid: Grid = CITY_GRID, day_base: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Convert ranked cells to their south-west corner and a day index starting at ``day_base``."""
    return ranked.select(*by, "rank", *geo_coordinate_columns(grid, day_base), "z")


def geo_coordinate_columns(grid: Grid = CITY_GRID, day_base: int = 0) -> list[Column]:
    """Return the ``lat``, ``lon`` and ``day`` columns used by :func:`to_geo_coordinates`."""
    day = F.expr(f"t - {grid.time.first} + {day_base:d} AS day")
    return [grid.lat_at().alias("lat"), grid.lon_at().alias("lon"), day]


def rank_all_cells(cube: DataFrame, lattice: Lattice) -> DataFrame:
    """Rank every cell that has a point in its neighbourhood and a non-null score."""
    scores = checkpoint(sparse_scores(cube, lattice))
    return with_rank(scores.where("z IS NOT NULL"), score_ranking_order(lattice))


def find_hotspots_per_group(
    points: DataFrame, by: Sequence[str], grid: Grid = CITY_GRID, k: int = TOP_K
) -> DataFrame:
    """Return each group's top ``k`` cells, scored against its own mean and standard deviation."""
    return top_cells(build_cube(points, grid, by), grid.lattice, k, by)


def find_hotspots_per_slot(
    points: DataFrame,
    grid: Grid,
    k: int = TOP_K,
    steps: int = 1,
    kernel: Kernel | None = None,
) -> DataFrame:
    """Return the top ``k`` cells per ``slot`` of ``steps`` time steps, all scored in one cube.

    Only cells with a point in their neighbourhood are ranked, so the cube can be very fine-grained.
    """
    scores = sparse_scores(build_cube(points, grid), grid.lattice, kernel=kernel)
    slot_scores = scores.selectExpr(
        "*", f"int((t - {grid.time.first}) DIV {steps:d}) AS slot"
    )
    return top_scores(slot_scores, grid.lattice, k, by=["slot"])


def find_saved_grid_hotspots(
    points: DataFrame, saved_grids: DataFrame, default_k: int = TOP_K
) -> DataFrame:
    """Find the hot spots of every valid saved grid in a single pass over the points."""
    grids = (
        valid_grids(
            saved_grids.select("grid_id", "x1", "x2", "y1", "y2", "cell_size", "top_k")
        )
        .withColumn("top_k", F.expr(f"coalesce(top_k, {default_k:d})"))
        .where("top_k > 0")
    )
    grid_keys = ["grid_id", "nx", "ny", "top_k"]
    cube = checkpoint(
        BoxJoin(grids, spatial_spans())
        .pairs(points.selectExpr("lon", "lat", f"{DAY_OF_MONTH.position} AS t"))
        .groupBy(
            *grid_keys,
            square_index("lon", "x1", "cell_size", "nx").alias("cx"),
            square_index("lat", "y1", "cell_size", "ny").alias("cy"),
            "t",
        )
        .agg(F.expr("sum(copies) AS n"))
    )
    top = top_cells_variable_k(
        cube, Lattice((*SAVED_GRID_LATTICE.axes, DAY_OF_MONTH)), "top_k", grid_keys
    )
    return top.join(grids, grid_keys).select(
        "grid_id",
        "rank",
        square_edge("cy", "y1", "cell_size").alias("lat"),
        square_edge("cx", "x1", "cell_size").alias("lon"),
        F.expr("t - 1 AS day"),
        "z",
    )


def preview_hotspots(
    trips: DataFrame,
    grid: Grid = CITY_GRID,
    k: int = TOP_K,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate hot spots from a 1/``downsample_factor`` sample of the trips.

    Neighbourhood sums are scaled up to ``s_estimate``. ``trips`` are raw records with a
    ``record_key``; records outside the sample are never parsed.
    """
    sample = trips.where(
        f"pmod(xxhash64(record_key, {seed:d}), {downsample_factor:d}) = 0"
    )
    top = top_cells(build_cube(valid_points(sample), grid), grid.lattice, k)
    return top.selectExpr(
        "rank", *grid.lattice.keys, f"s * {downsample_factor:d} AS s_estimate", "z"
    )


def find_revenue_hotspots(
    points: DataFrame, grid: Grid = CITY_GRID, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` cells by Gi* of revenue, summed in exact cents."""
    lattice = grid.lattice
    revenue = F.sum(F.coalesce(parse_amount("total_amount"), F.lit(0))).alias("n")
    cube = checkpoint(assign_cells(points, grid).groupBy(*lattice.keys).agg(revenue))
    # Refunds can make a neighbourhood score below an empty one, so every cell must be scored.
    return top_scores(dense_scores(cube, lattice), lattice, k).selectExpr(
        "rank", *lattice.keys, "double(n) AS revenue", "double(s) AS block_revenue", "z"
    )


def find_imbalance_hotspots(
    pickups: DataFrame, dropoffs: DataFrame, grid: Grid, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` cells where each ``side`` most exceeds the other; ``n`` is net pickups."""
    lattice = grid.lattice
    negated_dropoffs = count_cells(dropoffs, grid).withColumn("n", F.expr("-n"))
    by_cell = (
        count_cells(pickups, grid).unionByName(negated_dropoffs).groupBy(*lattice.keys)
    )
    side_scores = dense_scores(
        checkpoint(by_cell.agg(F.expr("sum(n) AS n"))), lattice
    ).selectExpr("*", "explode(map('pickups', z, 'dropoffs', -z)) AS (side, excess)")
    return top_k(side_scores, [F.desc("excess"), *lattice.keys], k, by=["side"]).where(
        "z IS NOT NULL"
    )


def find_card_tip_spots(
    points: DataFrame, grid: Grid = CITY_GRID, min_trips: int = 5
) -> DataFrame:
    """Label hot and cold spots of card tip rate in squares with ``min_trips`` or more card trips."""
    lattice = grid.flat.lattice
    card_trips = assign_cells(points, grid.flat).where(
        F.lower(parse_code("payment_type")) == "card"
    )
    squares = checkpoint(
        with_expensive_columns(
            card_trips, fare=parse_number("fare_amount"), tip=parse_number("tip_amount")
        )
        .where("fare > 0 AND tip >= 0")
        .groupBy("cx", "cy")
        .agg(F.expr("count(*) AS n"), F.expr("sum(tip) / sum(fare) AS tip_rate"))
        .where(f"n >= {min_trips:d}")
    )
    neighbourhoods = (
        explode_to_neighbours(squares, lattice, box_kernel(lattice))
        .groupBy("cx", "cy")
        .agg(
            F.expr("max(n) FILTER (WHERE d_cx = 0 AND d_cy = 0) AS n"),
            F.expr("max(tip_rate) FILTER (WHERE d_cx = 0 AND d_cy = 0) AS tip_rate"),
            F.expr("sum(tip_rate) AS s"),
            F.expr("int(count(*)) AS w"),
        )
        .where("n IS NOT NULL")
    )
    # Set min_sd so floating-point error between equal rates is not treated as real variance.
    scores = observed_scores(neighbourhoods, squares, "tip_rate", min_sd=1e-9)
    label = f"CASE WHEN z >= {HOT_Z} THEN 'hot' WHEN z <= -{HOT_Z} THEN 'cold' ELSE 'neither' END"
    return scores.selectExpr("cx", "cy", "n", "tip_rate", "w", "z", f"{label} AS label")
