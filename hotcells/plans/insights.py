"""Score diagnostics: significance tests, autocorrelation, trip drill-downs and robustness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses import autocorrelation, drilldown, robustness, significance
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import CELLS, city_cube, read_points


def significant_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot and cold cells at 90%, 95% and 99% confidence, corrected for multiple testing."""
    return significance.find_significant_cells(city_cube(spark, data_dir), CELLS)


def permutation_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each occupied cell's permutation p-value, which is robust to skewed counts."""
    return significance.compute_permutation_p_values(city_cube(spark, data_dir), CELLS)


def local_moran_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use local Moran's I to find the spatial outliers that Gi* smooths out."""
    return autocorrelation.find_local_moran_outliers(city_cube(spark, data_dir), CELLS)


LOCAL_MORAN_OUTLIERS_SQL = f"""
WITH {sql.SCORES}
SELECT cx, cy, t, n, (s - n) / (w - 1) AS neighbour_mean,
       (n - mean) * (neighbour_mean - mean) / nullif(sd * sd, 0) AS local_i,
       IF(n > mean, 'high_low', 'low_high') AS kind
FROM blocks JOIN stats USING (g) WHERE local_i < 0"""


def autocorrelation_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global autocorrelation at radii of 1 to 8 squares, to choose a neighbourhood size."""
    return autocorrelation.autocorrelation_by_distance(
        city_cube(spark, data_dir), CELLS
    )


AUTOCORRELATION_BY_DISTANCE_SQL = f"""
WITH {sql.SCORES},
rings AS (
    SELECT distance, count(*) AS pairs, sum(a.n * b.n) AS products,
           sum((a.n - mean) * (b.n - mean)) AS covariation
    FROM (SELECT n, mean, cx + dx AS cx, cy + dy AS cy, t + dt AS t,
                 greatest(abs(dx), abs(dy)) AS distance
          FROM cells JOIN stats USING (g),
               range(-8, 9) x(dx), range(-8, 9) y(dy), range(-1, 2) z(dt)
          WHERE dx != 0 OR dy != 0 OR dt != 0) a
    JOIN cells b USING (cx, cy, t) GROUP BY ALL),
totals AS (SELECT sum(n) * sum(n) - sum(n * n) AS all_products FROM cells)
SELECT radius::INT AS radius, sum(pairs)::BIGINT AS pairs,
       sum(covariation) / nullif(sum(pairs) * sd * sd, 0) AS moran_i,
       sum(products) / nullif(all_products, 0) AS general_g,
       sum(pairs) / (cells * (cells - 1)) AS expected_g
FROM range(1, 9) radii(radius) JOIN rings ON distance <= radius, stats, totals
GROUP BY radius, sd, cells, all_products"""


def hotspot_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, revenue, median fare and busiest hour around each of the top 50 hotspots."""
    return drilldown.profile_hotspot_trips(read_points(spark, data_dir))


HOTSPOT_TRIP_PROFILE_SQL = f"""
WITH {sql.SCORES},
top AS (SELECT rank, cx, cy, t FROM ranked WHERE rank < 50),
nearby AS (
    SELECT rank, hour(ts)::INT AS hour, {sql.parse_number_sql("total_amount")} AS amount,
           {sql.parse_number_sql("fare_amount")} AS fare, {sql.parse_number_sql("trip_distance")} AS miles
    FROM top JOIN pickups p
      ON abs(top.cx - p.cx) <= 1 AND abs(top.cy - p.cy) <= 1 AND abs(top.t - p.t) <= 1),
busiest AS (
    SELECT rank, hour AS busiest_hour FROM nearby GROUP BY rank, hour
    QUALIFY row_number() OVER (PARTITION BY rank ORDER BY count(*) DESC, hour) = 1)
SELECT top.*, count(hour) AS pickups, sum(amount) AS revenue, median(fare) AS median_fare,
       avg(miles) AS mean_distance, busiest_hour
FROM top LEFT JOIN nearby USING (rank) LEFT JOIN busiest USING (rank) GROUP BY ALL"""


def hotspot_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five destination squares for trips from each hot square."""
    return drilldown.find_top_destinations(read_points(spark, data_dir))


JOURNEYS = f"""journeys AS (
    SELECT cx, cy, t, floor((to_lon + 74.25e0) / 1e-2)::INT AS to_cx,
           floor((to_lat - 40.5e0) / 1e-2)::INT AS to_cy
    FROM (SELECT *, {sql.parse_number_sql("dropoff_longitude")} AS to_lon,
                 {sql.parse_number_sql("dropoff_latitude")} AS to_lat FROM pickups)
    WHERE {sql.in_study_area_sql("to_lon", "to_lat")})"""

HOTSPOT_DESTINATIONS_SQL = f"""
WITH {sql.SCORES}, {JOURNEYS},
routes AS (
    SELECT cx, cy, to_cx, to_cy, count(*) AS n
    FROM journeys JOIN scores USING (cx, cy, t) WHERE z >= 1.96 GROUP BY ALL)
SELECT cx, cy,
       (row_number() OVER (PARTITION BY cx, cy ORDER BY n DESC, to_cx, to_cy) - 1)::INT AS rank,
       to_cx, to_cy, n, n / sum(n) OVER (PARTITION BY cx, cy) AS share
FROM routes QUALIFY rank < 5"""


def hot_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 50 origin-destination pairs by Gi* score, e.g. to plan shuttle routes."""
    return drilldown.find_hot_corridors(read_points(spark, data_dir))


HOT_CORRIDORS_SQL = f"""
WITH {sql.PICKUPS}, {JOURNEYS},
counts AS (SELECT cx, cy, to_cx, to_cy, count(*) AS n FROM journeys GROUP BY ALL),
stats AS (SELECT 4840000::BIGINT AS cells, {sql.mean_and_stddev_sql("4840000")} FROM counts),
sums AS (
    SELECT (cx + a)::INT AS cx, (cy + b)::INT AS cy,
           (to_cx + c)::INT AS to_cx, (to_cy + d)::INT AS to_cy, sum(n)::BIGINT AS s
    FROM counts, range(-1, 2) p(a), range(-1, 2) q(b), range(-1, 2) r(c), range(-1, 2) u(d)
    GROUP BY ALL),
blocks AS (
    SELECT *, IF(cx IN (0, 54), 2, 3) * IF(cy IN (0, 39), 2, 3)
              * IF(to_cx IN (0, 54), 2, 3) * IF(to_cy IN (0, 39), 2, 3) AS w
    FROM sums LEFT JOIN counts USING (cx, cy, to_cx, to_cy)
    WHERE least(cx, cy, to_cx, to_cy) >= 0
      AND greatest(cx, to_cx) <= 54 AND greatest(cy, to_cy) <= 39),
scores AS (SELECT *, {sql.gi_star_sql()} AS z FROM blocks, stats)
SELECT (row_number() OVER (ORDER BY z DESC, cx, cy, to_cx, to_cy) - 1)::INT AS rank,
       cx, cy, to_cx, to_cy, coalesce(n, 0) AS n, s, z
FROM scores QUALIFY rank < 50"""


def hotspots_without_fixed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 50 hotspots of street demand, excluding taxi stands and stuck meters."""
    return robustness.find_hotspots_excluding_heavy_hitters(
        read_points(spark, data_dir)
    )


HOTSPOTS_WITHOUT_FIXED_POSITIONS_SQL = f"""
WITH {sql.POINTS},
pickups AS (
    {sql.bin_points_sql("points")}
    QUALIFY 1000 * count(*) OVER (PARTITION BY lon, lat) < count(*) OVER ()),
{sql.counts()}, {sql.scores_sql()}
SELECT rank, lat, lon, t - 1 AS day, z FROM ranked WHERE rank < 50"""


def grid_shift_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which locations remain hotspots when the grid is shifted by half a square."""
    return robustness.compute_grid_shift_agreement(read_points(spark, data_dir))


GRID_SHIFT_AGREEMENT_SQL = f"""
WITH {sql.POINTS},
quarters AS (
    SELECT sx, sy, qx::INT AS qx, qy::INT AS qy, t::INT AS t,
           (qx + sx) // 2 AS cx, (qy + sy) // 2 AS cy
    FROM range(2) a(sx), range(2) b(sy), range(110) c(qx), range(80) d(qy), range(1, 32) e(t)),
cells AS (
    SELECT sx, sy, q.cx, q.cy, q.t, count(ts) AS n
    FROM quarters q LEFT JOIN ({sql.bin_points_sql("points", "5e-3")}) p
      ON p.cx = qx AND p.cy = qy AND p.t = q.t GROUP BY ALL),
stats AS (SELECT sx, sy, count(*) AS cells, {sql.mean_and_stddev_sql()} FROM cells GROUP BY sx, sy),
blocks AS (
    SELECT sx, sy, cx + dx AS cx, cy + dy AS cy, t + dt AS t, sum(n) AS s, count(*) AS w
    FROM cells, {sql.NEIGHBOUR_OFFSETS} GROUP BY ALL),
scores AS (SELECT *, {sql.gi_star_sql()} AS z FROM blocks JOIN stats USING (sx, sy))
SELECT qx, qy, quarters.t, count(*)::INT AS hot_in, max(z) AS peak_z
FROM quarters JOIN scores USING (sx, sy, cx, cy, t) WHERE z >= 1.96 GROUP BY ALL"""
