"""Spatial joins of points and hot cells to rectangular zones that may overlap, nest or be global."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.geometry import BOUNDS, is_rectangle
from hotcells.functions.literals import double
from hotcells.grid import CITY_GRID, Envelope, Grid
from hotcells.operators.box_join import BoxJoin, Span, spatial_spans
from hotcells.operators.points import filter_to_area
from hotcells.operators.scoring import hot_cells
from hotcells.runtime import checkpoint

WORLD = Envelope(x1=-180, x2=180, y1=-90, y2=90)

# Tolerance in degrees: rectangles that overlap by less are treated as only sharing an edge.
MIN_OVERLAP = 1e-9


def filter_valid_zones(zones: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the id, bounds and ``extra_cols`` of zones whose bounds are finite and ordered."""
    return zones.where(is_rectangle()).select("zone_id", *BOUNDS, *extra_cols)


def count_points_by_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Count points per zone with both closed and half-open (east and north exclusive) bounds.

    Zones are deduplicated by bounds before the spatial join, so each count is computed once.
    """
    valid_zones = filter_valid_zones(zones)
    distinct_bounds = checkpoint(
        valid_zones.groupBy(*BOUNDS).agg(F.expr("min(zone_id) AS outline"))
    )
    counts = (
        BoxJoin(distinct_bounds, spatial_spans())
        .pairs(points.select("lon", "lat"))
        .groupBy("outline")
        .agg(
            F.expr("sum(copies) AS n_closed"),
            F.expr("sum(IF(lon < x2 AND lat < y2, copies, 0)) AS n_half_open"),
        )
    )
    return valid_zones.join(distinct_bounds.join(counts, "outline"), BOUNDS).drop(
        *BOUNDS, "outline"
    )


def tag_with_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the number of zones containing each point, and the id and kind of the smallest one."""
    distinct_bounds = checkpoint(
        filter_valid_zones(zones, "zone_kind")
        .groupBy(*BOUNDS)
        .agg(
            F.expr("(x2 - x1) * (y2 - y1) AS area"),
            F.expr("min(struct(zone_id, zone_kind)) AS zone"),
            F.expr("count(*) AS zones"),
        )
    )
    tagged = BoxJoin(distinct_bounds, spatial_spans()).first_match(
        points, ["area", "zone"], weight="zones"
    )
    return tagged.selectExpr(*points.columns, "int(matches) AS n_zones", "first.zone.*")


def join_tiles_to_zones(
    points: DataFrame, zones: DataFrame, tile_size: float = 0.01
) -> DataFrame:
    """Join non-empty global tiles to intersecting zones, plus one null-zone row per tile."""
    size_sql = double(tile_size)
    tiles = (
        filter_to_area(points, WORLD)
        .selectExpr(
            f"int(floor(lon / {size_sql})) AS tile_x",
            f"int(floor(lat / {size_sql})) AS tile_y",
        )
        .groupBy("tile_x", "tile_y")
        .agg(F.expr("count(*) AS n_points"))
    )
    tile_ranges = filter_valid_zones(zones).selectExpr(
        "zone_id", *(f"floor({b} / {size_sql}) AS {b}" for b in BOUNDS)
    )
    join = BoxJoin(
        tile_ranges,
        [Span("tile_x", "x1", "x2", tile=1), Span("tile_y", "y1", "y2", tile=1)],
    )
    return join.pairs(tiles, keep_points=True).select(*tiles.columns, "zone_id")


def count_join_pairs_by_tile(
    points: DataFrame, zones: DataFrame, tile_size: float = 0.01
) -> DataFrame:
    """Count the candidate pairs per non-empty tile for a spatial join at ``tile_size``."""
    return (
        join_tiles_to_zones(points, zones, tile_size)
        .groupBy("tile_x", "tile_y", "n_points")
        .agg(F.expr("count(zone_id) AS n_zones"))
        .selectExpr("*", "n_points * n_zones AS candidate_pairs")
    )


def summarise_hot_cells_by_zone(
    cube: DataFrame, zones: DataFrame, grid: Grid = CITY_GRID
) -> DataFrame:
    """Aggregate hot cells, hot days, peak z-score and coverage per zone overlapping a hot cell."""
    cell_width = double(grid.cell_width)
    cell_height = double(grid.cell_height)
    hotspots = hot_cells(cube, grid.lattice).select(
        "t", "z", grid.lon_at().alias("west"), grid.lat_at().alias("south")
    )
    # A cell intersects a zone when its south-west corner is in the zone extended one cell south and west.
    extended_zones = filter_valid_zones(zones).selectExpr(
        "*", f"x1 - {cell_width} AS x0", f"y1 - {cell_height} AS y0"
    )
    spans = [
        Span("west", "x0", "x2", grid.cell_width),
        Span("south", "y0", "y2", grid.cell_height),
    ]
    overlaps = (
        BoxJoin(extended_zones, spans)
        .pairs(hotspots)
        .selectExpr(
            "*",
            f"least(x2, west + {cell_width}) - greatest(x1, west) AS width",
            f"least(y2, south + {cell_height}) - greatest(y1, south) AS height",
        )
        .where(F.least("width", "height") > MIN_OVERLAP)
    )
    return overlaps.groupBy("zone_id").agg(
        F.expr("count(*) AS hot_cells"),
        F.expr("int(count(DISTINCT t)) AS hot_days"),
        F.expr("max(z) AS peak_z"),
        F.expr(
            f"sum(width * height) / ({grid.time.size} * max((x2 - x1) * (y2 - y1))) AS hot_share"
        ),
    )
