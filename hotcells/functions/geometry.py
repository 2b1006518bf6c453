"""Planar geometry on plain double columns. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The west, south, east and north bounds of a rectangle.
BOUNDS = ["x1", "y1", "x2", "y2"]


def square_index(
    coordinate: str, origin: str, step: str, num_cells: int | str
) -> Column:
    """Return the cell index of a coordinate, clamping the upper boundary to the last cell.

    Do not reorder the operations: subtracting and then dividing in double precision determines
    which side of a grid line a point falls on.
    """
    return F.expr(
        f"int(least(floor(({coordinate} - {origin}) / {step}), {num_cells} - 1))"
    )


def square_edge(index: str, origin: str, step: str) -> Column:
    """Return a cell's lower edge, computed so that adjacent cells share it bit for bit."""
    return F.expr(f"{origin} + {step} * ({index})")


def point(x: str, y: str) -> Column:
    """Build a point as a ``struct<x, y>``."""
    return F.expr(f"named_struct('x', {x}, 'y', {y})")


def rectangle_ring(west: str, south: str, east: str, north: str) -> Column:
    """Build the closed ring of a rectangle, clockwise from its south-west corner."""
    corners = [
        point(west, south),
        point(west, north),
        point(east, north),
        point(east, south),
    ]
    return F.array(*corners, corners[0])


def ring_anchor(ring: str) -> Column:
    """Return the first vertex of a ring, or null if it is empty."""
    return F.expr(f"get({ring}, 0)")


def all_finite(*values: str) -> Column:
    """Check that no value is null, NaN or infinite. Spark orders NaN above infinity."""
    checks = " AND ".join(f"abs({value}) < double('inf')" for value in values)
    return F.expr(f"({checks}) IS TRUE")


def is_rectangle() -> Column:
    """Check that ``x1, y1, x2, y2`` are finite and ordered. Degenerate rectangles are allowed."""
    return all_finite(*BOUNDS) & F.expr("x1 <= x2 AND y1 <= y2")


def is_ring(ring: str) -> Column:
    """Check that a ring has at least three vertices, all of them finite."""
    is_finite = "(abs(v.x) < double('inf') AND abs(v.y) < double('inf')) IS TRUE"
    return F.expr(f"size({ring}) >= 3 AND forall({ring}, v -> {is_finite})")


def ring_edges(ring: str) -> Column:
    """Return the edges ``(ax, ay, bx, by)`` of a ring, which is implicitly closed."""
    next_vertices = f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"
    edge = "named_struct('ax', a.x, 'ay', a.y, 'bx', b.x, 'by', b.y)"
    return F.expr(f"zip_with({ring}, {next_vertices}, (a, b) -> {edge})")


def enclosed_area(edges: str, x0: str, y0: str) -> Column:
    """Compute a ring's shoelace area relative to a nearby point to preserve precision.

    Positive and negative terms are summed separately in order of magnitude, so the result is
    bit-identical for any winding order or starting vertex, and a retraced line has exactly zero area.
    """
    term = f"(e.ax - {x0}) * (e.by - {y0}) - (e.bx - {x0}) * (e.ay - {y0})"

    def sum_terms(sign: str) -> str:
        sorted_terms = (
            f"sort_array(transform({edges}, e -> greatest({sign}({term}), 0D)))"
        )
        return f"aggregate({sorted_terms}, 0D, (area, part) -> area + part)"

    return F.expr(f"abs({sum_terms('+')} - {sum_terms('-')}) / 2")


def covers(upward_edges: str, x: str, y: str) -> Column:
    """Check whether a point is on a polygon's boundary or inside it by the even-odd rule.

    Every edge must have ``ay <= by``. Edges that do not span ``y`` may be omitted.
    """
    cross_product = f"(e.bx - e.ax) * ({y} - e.ay) - (e.by - e.ay) * ({x} - e.ax)"
    crosses_ray = f"e.ay <= {y} AND {y} < e.by AND {cross_product} > 0"
    on_edge = (
        f"e.ay <= {y} AND {y} <= e.by AND {cross_product} = 0"
        f" AND least(e.ax, e.bx) <= {x} AND {x} <= greatest(e.ax, e.bx)"
    )
    return F.expr(
        f"size(filter({upward_edges}, e -> {crosses_ray})) % 2 = 1"
        f" OR exists({upward_edges}, e -> {on_edge})"
    )


def z_order(*values: str, bits: int) -> Column:
    """Interleave the low ``bits`` of bigints into a Z-order key, which mostly preserves locality."""
    shifted_bits = (
        f"shiftleft({value} & {1 << bit}L, {bit * (len(values) - 1) + dimension})"
        for bit in range(bits)
        for dimension, value in enumerate(reversed(values))
    )
    return F.expr(" | ".join(shifted_bits))
