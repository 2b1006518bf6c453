"""Range queries and spatial joins of points with the zone and district layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.analyses import districts, range_search, zones
from hotcells.grid import STUDY_AREA, Envelope
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import city_cube, read_pickups, read_points
from hotcells.runtime import create_scratch_folder
from hotcells.sources.point_store import read_range, write_clustered
from hotcells.sources.tables import read_table

NAMED_RANGES = {
    "area": STUDY_AREA,
    "core": Envelope(x1=-74.0, x2=-73.98, y1=40.75, y2=40.77),
}


def spatial_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all points clustered by location and read them back."""
    return spark.read.parquet(_write_point_store(spark, data_dir))


SPATIAL_CLUSTER_SQL = f"WITH {sql.POINTS} SELECT trip_id, ts, lon, lat FROM points"


def spatial_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the clustered store for the points in the study area."""
    return read_range(spark, _write_point_store(spark, data_dir), STUDY_AREA)


SPATIAL_RANGE_QUERY_SQL = f"{SPATIAL_CLUSTER_SQL} WHERE {sql.in_study_area_sql()}"


def clustered_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the clustered store for the points in each named range."""
    store_path = _write_point_store(spark, data_dir)
    range_dfs = (
        read_range(spark, store_path, envelope).select(
            F.lit(name).alias("range_name"), "*"
        )
        for name, envelope in NAMED_RANGES.items()
    )
    return reduce(DataFrame.unionByName, range_dfs)


CLUSTERED_RANGE_QUERY_SQL = f"""
SELECT 'area' AS range_name, * FROM ({SPATIAL_RANGE_QUERY_SQL})
UNION ALL
SELECT 'core', * FROM ({SPATIAL_CLUSTER_SQL})
WHERE lon BETWEEN -74e0 AND -73.98e0 AND lat BETWEEN 40.75e0 AND 40.77e0"""


def spatial_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile points and zones on one grid and join each occupied tile to the zones it intersects."""
    zones_df = read_table(spark, data_dir, "zones")
    return zones.join_tiles_to_zones(read_points(spark, data_dir), zones_df).where(
        "zone_id IS NOT NULL"
    )


TILE_ZONES = f"""{sql.POINTS}, {sql.VALID_ZONES},
tiles AS (
    SELECT floor(lon / 1e-2)::INT AS tile_x, floor(lat / 1e-2)::INT AS tile_y, count(*) AS n_points
    FROM points WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL),
tile_zones AS (
    SELECT tiles.*, zone_id FROM tiles LEFT JOIN valid_zones
      ON tile_x BETWEEN floor(x1 / 1e-2) AND floor(x2 / 1e-2)
     AND tile_y BETWEEN floor(y1 / 1e-2) AND floor(y2 / 1e-2))"""

SPATIAL_TILES_SQL = (
    f"WITH {TILE_ZONES} SELECT * FROM tile_zones WHERE zone_id IS NOT NULL"
)


def spatial_tile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points, zones and candidate pairs per map tile, to size a spatial join."""
    return zones.count_join_pairs_by_tile(
        read_points(spark, data_dir), read_table(spark, data_dir, "zones")
    )


SPATIAL_TILE_LOADS_SQL = f"""
WITH {TILE_ZONES}
SELECT tile_x, tile_y, n_points, count(zone_id) AS n_zones,
       n_points * count(zone_id) AS candidate_pairs
FROM tile_zones GROUP BY tile_x, tile_y, n_points"""


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per zone, with both closed and half-open bounds."""
    return zones.count_points_by_zone(
        read_points(spark, data_dir), read_table(spark, data_dir, "zones")
    )


ZONE_COUNTS_SQL = f"""
WITH {sql.POINTS}, {sql.VALID_ZONES}
SELECT zone_id, count(*) AS n_closed, count(*) FILTER (lon < x2 AND lat < y2) AS n_half_open
FROM points JOIN valid_zones ON {sql.CONTAINS_POINT} GROUP BY ALL"""


def tag_pickups_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each point with the smallest zone that contains it."""
    points = read_points(spark, data_dir).select("trip_id", "lon", "lat")
    return zones.tag_with_zone(points, read_table(spark, data_dir, "zones"))


TAG_PICKUPS_WITH_ZONE_SQL = f"""
WITH {sql.POINTS}, {sql.VALID_ZONES},
tags AS (
    SELECT lon, lat, count(*) OVER (PARTITION BY lon, lat) AS n_zones, zone_id, zone_kind
    FROM (SELECT DISTINCT lon, lat FROM points) JOIN valid_zones ON {sql.CONTAINS_POINT}
    QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY (x2 - x1) * (y2 - y1), zone_id) = 1)
SELECT trip_id, lon, lat, coalesce(n_zones, 0)::INT AS n_zones, zone_id, zone_kind
FROM points LEFT JOIN tags USING (lon, lat)"""


def hot_cells_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hot cells per zone: cell count, day count, peak z-score and share covered."""
    return zones.summarise_hot_cells_by_zone(
        city_cube(spark, data_dir), read_table(spark, data_dir, "zones")
    )


HOT_CELLS_BY_ZONE_SQL = f"""
WITH {sql.SCORES}, {sql.VALID_ZONES},
pieces AS (
    SELECT zone_id, t, z, (x2 - x1) * (y2 - y1) AS area,
           least(x2, lon + 1e-2) - greatest(x1, lon) AS width,
           least(y2, lat + 1e-2) - greatest(y1, lat) AS height
    FROM ranked, valid_zones WHERE z >= 1.96)
SELECT zone_id, count(*) AS hot_cells, count(DISTINCT t)::INT AS hot_days, max(z) AS peak_z,
       sum(width * height) / (31 * area) AS hot_share
FROM pieces WHERE width > 1e-9 AND height > 1e-9 GROUP BY zone_id, area"""


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each saved space-time search window."""
    windows = read_table(spark, data_dir, "search_windows")
    return range_search.count_points_by_window(read_points(spark, data_dir), windows)


WINDOW_COUNTS_SQL = f"""
WITH {sql.POINTS},
matches AS (
    SELECT window_id, ts FROM points JOIN search_windows ON {sql.CONTAINS_POINT}
    WHERE {sql.IS_VALID_RECTANGLE} AND coalesce(from_ts <= ts, true) AND coalesce(ts < to_ts, true))
SELECT window_id, count(ts) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM search_windows LEFT JOIN matches USING (window_id) GROUP BY ALL"""


def nearest_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten pickups nearest to each search window's centre, within its time range."""
    windows = read_table(spark, data_dir, "search_windows")
    return range_search.find_nearest_points(read_pickups(spark, data_dir), windows)


NEAREST_PICKUPS_SQL = f"""
WITH {sql.PICKUPS},
centres AS (
    SELECT *, (x1 + x2) / 2 AS x, (y1 + y2) / 2 AS y FROM search_windows WHERE {sql.IS_VALID_RECTANGLE}),
candidates AS (
    SELECT window_id, trip_id, ts, lon, lat, (lon - x) * (lon - x) + (lat - y) * (lat - y) AS d2
    FROM centres JOIN pickups ON coalesce(from_ts <= ts, true) AND coalesce(ts < to_ts, true))
SELECT window_id, (row_number() OVER nearest - 1)::INT AS rank, trip_id, ts, lon, lat,
       sqrt(d2) AS distance
FROM candidates WINDOW nearest AS (PARTITION BY window_id ORDER BY d2, ts, trip_id, lon, lat)
QUALIFY rank < 10"""


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickup count, area and density of each district polygon."""
    districts_df = read_table(spark, data_dir, "districts")
    return districts.count_points_by_district(
        read_pickups(spark, data_dir), districts_df
    )


DISTRICT_PICKUPS = f"""{sql.PICKUPS},
polygons AS (
    SELECT district_id, ring FROM districts
    WHERE len(ring) >= 3
      AND len(ring) = len(list_filter(ring, lambda v: isfinite(v.x) AND isfinite(v.y)))),
edges AS (
    SELECT district_id, o.x AS ox, o.y AS oy, p.x AS px, p.y AS py, q.x AS qx, q.y AS qy
    FROM (SELECT district_id, ring[1] AS o, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
          FROM polygons)),
sides AS (
    SELECT *, IF(py <= qy, (qx - px) * (lat - py) - (qy - py) * (lon - px),
                           (px - qx) * (lat - qy) - (py - qy) * (lon - qx)) AS side
    FROM (SELECT DISTINCT lon, lat FROM pickups)
    JOIN edges ON lat >= least(py, qy) AND lat <= greatest(py, qy)),
covered AS (
    SELECT district_id, lon, lat FROM sides GROUP BY ALL
    HAVING count(*) FILTER ((py > lat) != (qy > lat) AND side > 0) % 2 = 1
        OR bool_or(side = 0 AND lon BETWEEN least(px, qx) AND greatest(px, qx))),
district_pickups AS (SELECT district_id, t FROM pickups JOIN covered USING (lon, lat))"""

DISTRICT_COUNTS_SQL = f"""
WITH {DISTRICT_PICKUPS},
areas AS (
    SELECT district_id, abs(sum((px - ox) * (qy - oy) - (qx - ox) * (py - oy))) / 2 AS area
    FROM edges GROUP BY ALL)
SELECT district_id, count(t) AS n, area, count(t) / nullif(area, 0) AS density
FROM areas LEFT JOIN district_pickups USING (district_id) GROUP BY district_id, area"""


def district_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* per district and day of the month, with neighbours defined by shared borders."""
    districts_df = read_table(spark, data_dir, "districts")
    return districts.score_districts(read_pickups(spark, data_dir), districts_df)


DISTRICT_HOTSPOTS_SQL = f"""
WITH {DISTRICT_PICKUPS},
counts AS (
    SELECT district_id, t, coalesce(n, 0) AS n
    FROM (SELECT district_id, t::INT AS t FROM polygons, range(1, 32) days(t))
    LEFT JOIN (SELECT district_id, t, count(*) AS n FROM district_pickups GROUP BY ALL)
    USING (district_id, t)),
stats AS (SELECT count(*) AS cells, {sql.mean_and_stddev_sql()} FROM counts),
borders AS (
    SELECT DISTINCT a.district_id, b.district_id AS neighbour
    FROM edges a JOIN edges b USING (px, py)),
blocks AS (
    SELECT a.*, sum(b.n)::BIGINT AS s, count(*)::INT AS w
    FROM counts a JOIN borders USING (district_id)
    JOIN counts b ON b.district_id = neighbour AND abs(a.t - b.t) <= 1 GROUP BY ALL)
SELECT blocks.*, {sql.gi_star_sql()} AS z FROM blocks, stats"""


def _write_point_store(spark: SparkSession, data_dir: str) -> str:
    path = f"{create_scratch_folder(spark)}/points"
    write_clustered(
        read_points(spark, data_dir).select("trip_id", "ts", "lon", "lat"), path
    )
    return path
