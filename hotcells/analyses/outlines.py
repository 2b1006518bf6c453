"""Dissolve hot grid squares into polygons with holes."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.literals import double
from hotcells.grid import STREET_GRID, Grid
from hotcells.operators.graphs import label_components
from hotcells.operators.scoring import hot_cells
from hotcells.sources.folders import Folder

# Bit flags for the four squares around a corner, in clockwise order.
NORTH_EAST = 1
SOUTH_EAST = 2
SOUTH_WEST = 4
NORTH_WEST = 8

# Maps the heading of an edge leaving a corner to the squares on its right and left.
HEADINGS = {
    (0, 1): (NORTH_EAST, NORTH_WEST),
    (1, 0): (SOUTH_EAST, NORTH_EAST),
    (0, -1): (SOUTH_WEST, SOUTH_EAST),
    (-1, 0): (NORTH_WEST, SOUTH_WEST),
}

RINGS_TYPE = "array<struct<squares: int, corners: array<array<int>>>>"
RING_FIELDS = pa.struct(
    {"squares": pa.int32(), "corners": pa.list_(pa.list_(pa.int32()))}
)

Corner = tuple[int, int]


def trace_hot_area_outlines(cube: DataFrame, grid: Grid = STREET_GRID) -> DataFrame:
    """Trace the boundary rings of each 4-connected area of hot squares, per time step.

    ``area_id`` is the ID of the area's first square. Ring 0 is the clockwise exterior ring, and the
    others are anticlockwise interior rings (holes). Each ``ring`` starts and ends at its
    lexicographically smallest vertex, and ``squares`` counts all the squares it encloses. Only
    corners where the boundary changes direction are collected.
    """
    hot_squares = hot_cells(cube, grid.lattice).select(*grid.lattice.keys)
    areas = label_components(
        hot_squares, grid.lattice, [(*heading, 0) for heading in HEADINGS]
    )
    corners_expr = f"""stack(4, cx, cy, {NORTH_EAST}, cx, cy + 1, {SOUTH_EAST},
        cx + 1, cy + 1, {SOUTH_WEST}, cx + 1, cy, {NORTH_WEST}) AS (i, j, square)"""
    straight_masks = [right + left for right, left in HEADINGS.values()]

    @F.arrow_udf(RINGS_TYPE)
    def trace_rings_udf(vertices: pa.Array) -> pa.Array:
        masks = ({(i, j): mask for i, j, mask in area} for area in vertices.to_pylist())
        return pa.array(map(trace_rings, masks), pa.list_(RING_FIELDS))

    x = f"{double(grid.area.x1)} + {double(grid.cell_width)} * corner[0]"
    y = f"{double(grid.area.y1)} + {double(grid.cell_height)} * corner[1]"
    return (
        areas.selectExpr(
            "t", f"int(component DIV {grid.time.size}) AS area_id", corners_expr
        )
        .groupBy("t", "area_id", "i", "j")
        .agg(F.expr("bit_or(square) AS mask"))
        .where(~F.col("mask").isin(*straight_masks, 0b1111))
        .groupBy("t", "area_id")
        .agg(F.expr("collect_list(array(i, j, mask)) AS turns"))
        .select(
            "t",
            "area_id",
            F.posexplode(trace_rings_udf("turns")).alias("ring_no", "outline"),
        )
        .selectExpr(
            "t",
            "area_id",
            "ring_no",
            "outline.squares",
            f"transform(outline.corners, corner -> named_struct('x', {x}, 'y', {y})) AS ring",
        )
    )


def trace_rings(masks: dict[Corner, int]) -> list[dict]:
    """Trace each boundary ring from its smallest vertex, keeping the interior on the right.

    A vertex where the area touches itself has two outgoing edges. Turning left stays on the same
    hole or on the exterior, which prevents self-touching rings.
    """
    outgoing_edges = {
        (corner, heading)
        for corner, mask in masks.items()
        for heading, (right, left) in HEADINGS.items()
        if mask & right and not mask & left
    }
    rings, visited = [], set()
    for (i, j), (dx, dy) in sorted(outgoing_edges):
        corners = [(i, j)]
        while (edge := ((i, j), (dx, dy))) not in visited:
            visited.add(edge)
            i, j = i + dx, j + dy
            while (i, j) not in masks:
                i, j = i + dx, j + dy
            corners.append((i, j))
            dx, dy = (-dy, dx) if ((i, j), (-dy, dx)) in outgoing_edges else (dy, -dx)
        if len(corners) > 1:
            shoelace_sum = sum(
                ax * by - bx * ay for (ax, ay), (bx, by) in pairwise(corners)
            )
            rings.append({"squares": abs(shoelace_sum) // 2, "corners": corners})
    return rings


def write_polygon_layer(outlines: DataFrame, path: str) -> None:
    """Publish outlines as newline-delimited GeoJSON, one polygon feature per time step and area.

    GeoJSON requires anticlockwise exterior rings, so all rings are reversed.
    """
    positions_expr = (
        "transform(reverse(ring), vertex -> array(vertex.x, vertex.y)) AS positions"
    )
    features = (
        outlines.groupBy("t", "area_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(ring_no, {positions_expr}))) AS rings"
            ),
            F.expr("sum(IF(ring_no = 0, squares, -squares)) AS squares"),
        )
        .selectExpr(
            "'Feature' AS type",
            "struct(t, area_id, squares) AS properties",
            "struct('Polygon' AS type, rings.positions AS coordinates) AS geometry",
        )
    )
    with Folder(outlines.sparkSession, path).publishing() as staging_dir:
        features.write.json(staging_dir.path)
