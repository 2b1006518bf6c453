"""Operations on polygons without holes, represented as a ``ring`` of ``(x, y)`` vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.geometry import covers, enclosed_area, is_ring, ring_edges
from hotcells.operators.box_join import BoxJoin, spatial_spans
from hotcells.operators.columns import with_expensive_columns
from hotcells.runtime import checkpoint

# Band height as a multiple of the ring's mean edge height. An edge spans 1.5 bands on average.
BAND_HEIGHT_IN_EDGES = 2


def valid_polygons(polygons: DataFrame) -> DataFrame:
    """Filter to polygons whose ring has at least three vertices, all finite."""
    return polygons.where(is_ring("ring"))


def with_area(polygons: DataFrame) -> DataFrame:
    """Add ``area`` in square degrees."""
    with_edges = polygons.withColumns(
        {
            "edges": ring_edges("ring"),
            "x0": F.array_min("ring.x"),
            "y0": F.array_min("ring.y"),
        }
    )
    return with_edges.select(
        *polygons.columns, enclosed_area("edges", "x0", "y0").alias("area")
    )


def points_in_polygons(points: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """Join each point to the ``key`` of every covering polygon; ``copies`` counts duplicate rows.

    Polygons are split into horizontal bands. Each point is joined to the band at its latitude and
    tested against only the few edges in that band, even if the full ring has thousands.
    """
    bands = checkpoint(_split_into_bands(polygons, key))
    candidates = (
        BoxJoin(bands, spatial_spans())
        .pairs(points)
        .where("floor(lat / height) = band")
    )
    flagged = with_expensive_columns(candidates, covered=covers("edges", "lon", "lat"))
    return flagged.where("covered").select(*points.columns, "copies", key)


def adjacent_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Return ``(key, neighbour)`` pairs that share a vertex, in both directions, plus self-pairs.

    A border can have thousands of vertices shared by the same polygons, so the polygon sets are
    deduplicated before pairing.
    """
    vertices = polygons.selectExpr(key, "inline(ring)")
    keys_by_vertex = vertices.groupBy("x", "y").agg(
        F.sort_array(F.collect_set(key)).alias("owners")
    )
    return (
        keys_by_vertex.select("owners")
        .distinct()
        .selectExpr(f"explode(owners) AS {key}", "owners")
        .selectExpr(key, "explode(owners) AS neighbour")
        .distinct()
    )


def _split_into_bands(polygons: DataFrame, key: str) -> DataFrame:
    """Return the bounding box and intersecting edges, oriented upward, per polygon and band."""
    total_dy = "aggregate(edges, 0D, (total, e) -> total + abs(e.by - e.ay))"
    min_height = "1e-9D * (1 + abs(edges[0].ay))"
    height = (
        f"greatest({BAND_HEIGHT_IN_EDGES} * {total_dy} / size(edges), {min_height})"
    )
    reversed_edge = "named_struct('ax', e.bx, 'ay', e.by, 'bx', e.ax, 'by', e.ay)"
    return (
        polygons.select(key, ring_edges("ring").alias("edges"))
        .selectExpr(key, "edges", f"{height} AS height")
        .selectExpr(key, "height", "explode(edges) AS e")
        .selectExpr(key, "height", f"IF(e.ay <= e.by, e, {reversed_edge}) AS e")
        .selectExpr(
            "*", "explode(sequence(floor(e.ay / height), floor(e.by / height))) AS band"
        )
        .groupBy(key, "height", "band")
        .agg(
            F.expr("collect_list(e) AS edges"),
            F.expr("min(least(e.ax, e.bx)) AS x1"),
            F.expr("max(greatest(e.ax, e.bx)) AS x2"),
            # Pad the box vertically so rounding cannot drop a point on the band's boundary.
            F.expr("greatest(min(e.ay), (band - 0.01D) * height) AS y1"),
            F.expr("least(max(e.by), (band + 1.01D) * height) AS y2"),
        )
    )
