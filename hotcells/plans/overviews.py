"""Maps and approximate summaries of overall demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses import maps, profiling, proximity, work_areas
from hotcells.operators.points import valid_points
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import read_points, read_trips
from hotcells.runtime import create_scratch_folder
from hotcells.sources.tables import with_record_key, write_partitioned


def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write heat map pickup counts partitioned by zoom level and read them back."""
    pyramid = maps.build_heatmap_pyramid(read_points(spark, data_dir))
    path = f"{create_scratch_folder(spark)}/pyramid"
    write_partitioned(pyramid, path, ["level"])
    return spark.read.schema(pyramid.schema).parquet(path).select(*pyramid.columns)


HEATMAP_PYRAMID_SQL = f"""
WITH {sql.STREET_PICKUPS},
squares AS (SELECT cx, cy, count(*) AS n FROM pickups GROUP BY ALL)
SELECT level::INT AS level, floor(cx / 2 ** level)::INT AS tile_x,
       floor(cy / 2 ** level)::INT AS tile_y,
       sum(n)::BIGINT AS n, count(*) AS occupied, max(n) AS peak
FROM squares, range(11) levels(level) GROUP BY ALL"""


def density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel density, in pickups per square degree, from exact pickup positions."""
    return maps.estimate_kernel_density(read_points(spark, data_dir))


DENSITY_SURFACE_SQL = f"""
WITH {sql.STREET_PICKUPS},
nodes AS (
    SELECT (cx + dx)::INT AS x, (cy + dy)::INT AS y,
           sqrt((-74.25e0 + 1e-3 * (x + 5e-1) - lon) ** 2
                + (40.5e0 + 1e-3 * (y + 5e-1) - lat) ** 2) / 25e-4 AS d
    FROM pickups, range(-3, 4) a(dx), range(-3, 4) b(dy))
SELECT x AS cx, y AS cy, sum((1 - d * d) ** 2) * 3 / (pi() * 25e-4 * 25e-4) AS density
FROM nodes WHERE d < 1 AND x BETWEEN 0 AND 549 AND y BETWEEN 0 AND 399
GROUP BY ALL HAVING sum((1 - d * d) ** 2) >= 1e-3"""


def adaptive_quadtree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per leaf of a quadtree that subdivides where demand is dense."""
    return maps.build_adaptive_quadtree(read_points(spark, data_dir))


ADAPTIVE_QUADTREE_SQL = f"""
WITH RECURSIVE {sql.PICKUPS},
boxes AS (
    SELECT depth::INT AS depth,
           (least(4095, floor((lon + 74.25e0) / 55e-2 * 4096))::INT >> (12 - depth))::INT AS qx,
           (least(4095, floor((lat - 40.5e0) / 4e-1 * 4096))::INT >> (12 - depth))::INT AS qy,
           count(*) AS n
    FROM pickups, range(13) depths(depth) GROUP BY ALL),
tested AS (
    SELECT *, depth < 12 AND n > greatest(20, (SELECT count(*) FROM pickups) / 2000) AS splits
    FROM boxes),
reached AS (
    SELECT * FROM tested WHERE depth = 0
    UNION ALL
    SELECT child.* FROM reached parent JOIN tested child
      ON child.depth = parent.depth + 1 AND child.qx // 2 = parent.qx AND child.qy // 2 = parent.qy
    WHERE parent.splits)
SELECT depth, qx, qy, n FROM reached WHERE NOT splits"""


def close_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street-level square, count pickups with another trip's pickup nearby within a minute."""
    return proximity.count_nearby_pickups(read_points(spark, data_dir))


CLOSE_PICKUP_COUNTS_SQL = f"""
WITH {sql.STREET_PICKUPS},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, trip_id, cx, cy, ts FROM pickups),
companions AS (
    SELECT a.id, count(*) AS k
    FROM numbered a JOIN numbered b
      ON b.ts >= a.ts - INTERVAL 60 SECOND AND b.ts <= a.ts + INTERVAL 60 SECOND
    WHERE abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 AND a.trip_id - b.trip_id != 0
    GROUP BY ALL)
SELECT cx, cy, count(*) AS n, count(k) AS accompanied, coalesce(sum(k), 0)::BIGINT AS links
FROM numbered LEFT JOIN companions USING (id) GROUP BY ALL"""


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 weighted pickups per square, for plotting."""
    points = valid_points(with_record_key(read_trips(spark, data_dir)))
    return maps.stratified_sample(
        points.select("trip_id", "ts", "lon", "lat", "record_key")
    )


def balanced_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the study area into 32 rectangles with near-equal pickup counts."""
    return work_areas.balanced_tiles(read_points(spark, data_dir))


def approx_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cube's size at nine resolutions, to choose one before building it."""
    return profiling.estimate_occupied_cells(read_points(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quantiles for each square."""
    return profiling.estimate_fare_quantiles(read_points(spark, data_dir))


def frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact positions frequent enough to cause false hot spots, e.g. from stuck meters."""
    return profiling.find_frequent_positions(read_points(spark, data_dir))
