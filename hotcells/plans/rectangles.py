"""Grids as rectangle layers, and the count cube built by spatially joining points to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.functions.geometry import rectangle_ring, ring_anchor
from hotcells.grid import CITY_GRID
from hotcells.operators import grid_join
from hotcells.operators.box_join import BoxJoin, spatial_spans
from hotcells.operators.cube import time_slice, with_counts
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import read_pickups, read_points
from hotcells.sources.tables import read_table


def grid_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, rows, cells and covered points (``n``) of each valid saved grid."""
    grids = grid_join.valid_grids(
        read_table(spark, data_dir, "study_grids").drop("grid_name")
    )
    matches = BoxJoin(grids, spatial_spans()).pairs(
        read_points(spark, data_dir).select("lon", "lat")
    )
    dimensions = grids.selectExpr(
        "grid_id", "nx", "ny", f"{CITY_GRID.time.size}L * nx * ny AS cells"
    )
    point_counts = matches.groupBy("grid_id").agg(F.expr("sum(copies) AS n"))
    return with_counts(dimensions, point_counts, ["grid_id"])


GRID_DIMENSIONS_SQL = f"""
WITH {sql.POINTS}, {sql.VALID_GRIDS}
SELECT grid_id, nx, ny, 31::BIGINT * nx * ny AS cells, count(ts) AS n
FROM grids LEFT JOIN points ON {sql.CONTAINS_POINT} GROUP BY ALL"""


def grid_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rectangle layer that covers each saved study area at its cell size."""
    return grid_join.saved_grid_rectangles(read_table(spark, data_dir, "study_grids"))


GRID_RECTANGLES_SQL = f"""
WITH {sql.VALID_GRIDS}
SELECT grid_id, cx::INT AS cx, cy::INT AS cy, nx, ny,
       x1 + cell_size * cx AS west, y1 + cell_size * cy AS south,
       x1 + cell_size * (cx + 1) AS east, y1 + cell_size * (cy + 1) AS north,
       [{{x: west, y: south}}, {{x: west, y: north}}, {{x: east, y: north}}, {{x: east, y: south}},
        {{x: west, y: south}}] AS ring
FROM grids, range(nx) a(cx), range(ny) b(cy)"""


def spatial_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per non-empty grid rectangle over all dates, boundaries included."""
    matched = grid_join.match_squares(read_pickups(spark, data_dir), CITY_GRID, by=[])
    return matched.where("n_joined > 0").selectExpr("cx", "cy", "n_joined AS n")


SPATIAL_JOIN_COUNT_SQL = f"""
WITH {sql.JOIN_CUBE} SELECT cx, cy, sum(n)::BIGINT AS n FROM counts GROUP BY ALL"""


def rectangle_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spatial join counts, keyed by the first vertex of each rectangle's ring."""
    rectangles = grid_join.grid_rectangles(spark)
    return (
        rectangles.withColumn("ring", rectangle_ring("x1", "y1", "x2", "y2"))
        .join(spatial_join_count(spark, data_dir), ["cx", "cy"])
        .select(ring_anchor("ring").alias("anchor"), "n")
        .select("anchor.*", "n")
    )


RECTANGLE_ANCHORS_SQL = f"""
WITH {sql.JOIN_CUBE}
SELECT x1 AS x, y1 AS y, sum(n)::BIGINT AS n
FROM counts JOIN rectangles USING (cx, cy) GROUP BY ALL"""


def daily_join_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare joined and binned counts per cell, to show the effect of points on grid lines."""
    return grid_join.reconciled_cube(read_points(spark, data_dir)).select(
        "cx",
        "cy",
        "t",
        CITY_GRID.lon_at().alias("lon"),
        CITY_GRID.lat_at().alias("lat"),
        "n_joined",
        "n_binned",
    )


DAILY_JOIN_CUBE_SQL = f"""
WITH {sql.JOIN_CUBE},
binned AS (SELECT cx, cy, t, count(*) AS n FROM pickups GROUP BY ALL)
SELECT cx, cy, t, -74.25e0 + 1e-2 * cx AS lon, 40.5e0 + 1e-2 * cy AS lat,
       coalesce(counts.n, 0) AS n_joined, coalesce(binned.n, 0) AS n_binned
FROM counts FULL JOIN binned USING (cx, cy, t)"""


def union_day_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spatial join cube separately for each half of the month and union the results."""
    points = read_points(spark, data_dir)
    first_half, second_half = (
        grid_join.joined_counts(grid_join.reconciled_cube(time_slice(points, days)))
        for days in (range(1, 16), range(16, 32))
    )
    return first_half.unionByName(second_half)


UNION_DAY_SLICES_SQL = f"WITH {sql.JOIN_CUBE} SELECT cx, cy, t, n FROM counts"


def daily_join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched rectangles, join matches and cumulative cube rows per day of the month."""
    reconciled = grid_join.reconciled_cube(read_points(spark, data_dir))
    return grid_join.step_summary(grid_join.joined_counts(reconciled))


DAILY_JOIN_SUMMARY_SQL = f"""
WITH {sql.JOIN_CUBE}
SELECT t::INT AS t, count(n) AS rectangles, coalesce(sum(n), 0)::BIGINT AS matches,
       (sum(count(n)) OVER (ORDER BY t))::BIGINT AS running_rectangles
FROM range(1, 32) days(t) LEFT JOIN counts USING (t) GROUP BY t"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched rectangles and join matches per day of the month."""
    return daily_join_summary(spark, data_dir).select("t", "rectangles", "matches")


DAILY_SUMMARY_SQL = f"SELECT t, rectangles, matches FROM ({DAILY_JOIN_SUMMARY_SQL})"


def running_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative row count of the spatial join cube by day of the month."""
    return daily_join_summary(spark, data_dir).select("t", "running_rectangles")


RUNNING_CELL_COUNT_SQL = f"SELECT t, running_rectangles FROM ({DAILY_JOIN_SUMMARY_SQL})"
