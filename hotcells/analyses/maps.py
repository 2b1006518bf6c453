"""Demand map layers: heat map tiles, kernel density, adaptive quadtrees and sampled points."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.literals import double
from hotcells.grid import CITY_GRID, STREET_GRID, STUDY_AREA, Envelope, Grid
from hotcells.operators.cube import assign_cells, count_cells
from hotcells.operators.points import filter_to_area
from hotcells.operators.ranking import top_k
from hotcells.runtime import checkpoint


def build_heatmap_pyramid(points: DataFrame, grid: Grid = STREET_GRID) -> DataFrame:
    """Count points per tile at every zoom ``level``, from single grid squares to the whole map."""
    top_level = (max(grid.nx, grid.ny) - 1).bit_length()
    return (
        count_cells(points, grid.flat)
        .selectExpr("*", f"explode(sequence(0, {top_level})) AS level")
        .groupBy(
            "level",
            F.expr("shiftright(cx, level) AS tile_x"),
            F.expr("shiftright(cy, level) AS tile_y"),
        )
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS occupied"),
            F.expr("max(n) AS peak"),
        )
    )


def estimate_kernel_density(
    points: DataFrame,
    grid: Grid = STREET_GRID,
    bandwidth: float = 0.0025,
    min_weight: float = 0.001,
) -> DataFrame:
    """Estimate quartic kernel density, in points per square degree, at each grid square's centre.

    Each point contributes to a whole row of grid nodes in one aggregate update. The weight arrays
    are exploded only after aggregation, when their number is bounded by the grid size.
    """
    cell_sizes = (grid.cell_width, grid.cell_height)
    radius_x, radius_y = (math.ceil(bandwidth / size - 0.5) for size in cell_sizes)
    offsets = range(-radius_x, radius_x + 1)
    step = double(grid.cell_width)
    radius_squared = double(bandwidth**2)
    node_rows = (
        assign_cells(points.select("lon", "lat"), grid.flat)
        .selectExpr("*", f"explode(sequence({-radius_y}, {radius_y})) AS d_cy")
        .select(
            "cx",
            F.expr("cy + d_cy AS cy"),
            (grid.lon_at("cx + 0.5D") - F.col("lon")).alias("east"),
            (grid.lat_at("cy + d_cy + 0.5D") - F.col("lat")).alias("north"),
        )
    )
    weight_exprs = []
    for offset in offsets:
        dx = f"(east + {offset} * {step})"
        kernel_base = (
            f"greatest(1 - ({dx} * {dx} + north * north) / {radius_squared}, 0)"
        )
        weight_exprs.append(f"sum({kernel_base} * {kernel_base})")
    return (
        node_rows.groupBy("cx", "cy")
        .agg(F.expr(f"array({', '.join(weight_exprs)}) AS weights"))
        .selectExpr("cx", "cy", "posexplode(weights) AS (place, weight)")
        .withColumn("cx", F.expr(f"cx + place - {radius_x}"))
        .where(grid.flat.lattice.contains() & F.expr("weight > 0"))
        .groupBy("cx", "cy")
        .agg(F.expr("sum(weight) AS weight"))
        .where(F.col("weight") >= min_weight)
        .selectExpr("cx", "cy", f"weight * 3 / (pi() * {radius_squared}) AS density")
    )


def build_adaptive_quadtree(
    points: DataFrame,
    area: Envelope = STUDY_AREA,
    max_depth: int = 12,
    min_points: int = 20,
    share_denominator: int = 2_000,
) -> DataFrame:
    """Return the non-empty leaves of a quadtree whose nodes split when over capacity.

    Capacity is the greater of ``min_points`` and 1/``share_denominator`` of all points. Counts
    never decrease toward the root, so leaves can be identified from node and parent counts without
    a traversal. The deep levels, which contain nearly all the nodes, are aggregated only under the
    few upper nodes that are still over capacity.
    """
    cells_per_side = 2**max_depth
    deep_levels = max_depth // 3
    upper_depth = max_depth - deep_levels
    normalised_x = f"(lon - {double(area.x1)}) / {double(area.width)}"
    normalised_y = f"(lat - {double(area.y1)}) / {double(area.height)}"
    finest_counts = checkpoint(
        filter_to_area(points, area)
        .groupBy(
            F.expr(
                f"int(least({cells_per_side - 1}, floor({normalised_x} * {cells_per_side}))) AS qx"
            ),
            F.expr(
                f"int(least({cells_per_side - 1}, floor({normalised_y} * {cells_per_side}))) AS qy"
            ),
        )
        .agg(F.expr("count(*) AS n"))
    )
    upper_counts = checkpoint(
        _roll_up_counts(finest_counts, max_depth, [upper_depth]).drop("depth")
    )
    capacity = upper_counts.selectExpr(
        f"greatest({min_points:d}, sum(n) / {share_denominator:d})"
    ).scalar()
    over_capacity = upper_counts.where(F.col("n") > capacity).selectExpr(
        "qx AS ux", "qy AS uy"
    )
    is_descendant = F.expr(
        f"shiftright(qx, {deep_levels}) = ux AND shiftright(qy, {deep_levels}) = uy"
    )
    # The broadcast is bounded: fewer than share_denominator nodes per depth can exceed capacity.
    dense_counts = finest_counts.join(
        F.broadcast(over_capacity), is_descendant, "left_semi"
    )
    nodes = (
        _roll_up_counts(upper_counts, upper_depth, range(upper_depth + 1))
        .unionByName(
            _roll_up_counts(
                dense_counts, max_depth, range(upper_depth + 1, max_depth + 1)
            )
        )
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY depth, qx DIV 2, qy DIV 2) AS parent_n"
        )
    )
    is_reachable = F.expr("depth = 0") | (F.col("parent_n") > capacity)
    is_terminal = F.expr(f"depth = {max_depth}") | (F.col("n") <= capacity)
    return nodes.where(is_reachable & is_terminal).drop("parent_n")


def stratified_sample(
    points: DataFrame, grid: Grid = CITY_GRID, per_square: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_square`` points per grid square, with ``weight`` summing to its count.

    Requires a ``record_key`` column.
    """
    order_by = [F.expr(f"xxhash64(record_key, {seed:d})")]
    sampled = top_k(
        assign_cells(points, grid.flat), order_by, per_square, by=["cx", "cy"]
    )
    return (
        sampled.join(count_cells(points, grid.flat), ["cx", "cy"])
        .withColumn("weight", F.expr(f"n / least(n, {per_square:d})"))
        .drop("rank", "n", "record_key")
    )


def _roll_up_counts(
    nodes: DataFrame, source_depth: int, target_depths: Sequence[int]
) -> DataFrame:
    """Roll up node counts from ``source_depth`` to each of ``target_depths``."""
    levels = nodes.select(
        "*", F.explode(F.lit(list(target_depths)).cast("array<int>")).alias("depth")
    )
    ancestor_keys = (
        F.expr(f"shiftright({name}, {source_depth} - depth) AS {name}")
        for name in ("qx", "qy")
    )
    return levels.groupBy("depth", *ancestor_keys).agg(F.expr("sum(n) AS n"))
