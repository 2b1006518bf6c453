"""Hotspot query variants: alternative grids and time axes, segments, and non-count metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.analyses.hotspots import (
    TOP_K,
    find_imbalance_hotspots,
    find_card_tip_spots,
    find_hotspots_per_group,
    find_hotspots_per_slot,
    preview_hotspots,
    find_revenue_hotspots,
    find_saved_grid_hotspots,
)
from hotcells.functions.parsing import parse_code
from hotcells.grid import CITY_GRID, HOUR_OF_DAY, HOUR_OF_WEEK, STREET_GRID
from hotcells.operators.cube import build_cube
from hotcells.operators.neighbourhood import triangular_kernel
from hotcells.operators.points import DROPOFF, valid_points
from hotcells.operators.scoring import top_cells
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import QUARTER, read_points, read_trips
from hotcells.sources.tables import read_table, with_record_key


def hotspots_per_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspots for each saved study area and cell size."""
    study_grids = read_table(spark, data_dir, "study_grids")
    return find_saved_grid_hotspots(read_points(spark, data_dir), study_grids)


HOTSPOTS_PER_GRID_SQL = f"""
WITH {sql.POINTS}, {sql.VALID_GRIDS},
counts AS (
    SELECT grid_id, least(floor((lon - x1) / cell_size), nx - 1)::INT AS cx,
           least(floor((lat - y1) / cell_size), ny - 1)::INT AS cy, day(ts) AS t, count(*) AS n
    FROM points JOIN grids ON {sql.CONTAINS_POINT} GROUP BY ALL),
stats AS (
    SELECT grid_id, cells, {sql.mean_and_stddev_sql("cells")}
    FROM counts JOIN (SELECT grid_id, 31::BIGINT * nx * ny AS cells FROM grids) USING (grid_id)
    GROUP BY grid_id, cells),
sums AS (
    SELECT grid_id, cx + dx AS cx, cy + dy AS cy, t + dt AS t, sum(n) AS s
    FROM counts, {sql.NEIGHBOUR_OFFSETS} GROUP BY ALL),
blocks AS (
    SELECT * REPLACE (coalesce(s, 0) AS s),
           (least(cx + 1, nx - 1) - greatest(cx - 1, 0) + 1)
           * (least(cy + 1, ny - 1) - greatest(cy - 1, 0) + 1) * IF(t IN (1, 31), 2, 3) AS w
    FROM (SELECT * FROM grids, range(nx) x(cx), range(ny) y(cy), range(1, 32) d(t))
    LEFT JOIN sums USING (grid_id, cx, cy, t)),
scores AS (SELECT *, {sql.gi_star_sql()} AS z FROM blocks JOIN stats USING (grid_id))
SELECT grid_id,
       (row_number() OVER (PARTITION BY grid_id ORDER BY z DESC, cx, cy, t) - 1)::INT AS rank,
       cy * cell_size + y1 AS lat, cx * cell_size + x1 AS lon, (t - 1)::INT AS day, z
FROM scores WHERE z IS NOT NULL QUALIFY rank < coalesce(top_k, 50)"""


def hotspots_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's top 50 hotspots, using calendar dates as the time axis."""
    grid = CITY_GRID.over(QUARTER.daily)
    top = top_cells(build_cube(read_points(spark, data_dir), grid), grid.lattice, TOP_K)
    return top.select(
        "rank", "cx", "cy", QUARTER.date_at("t").alias("pickup_date"), "s", "z"
    )


HOTSPOTS_CALENDAR_SQL = f"""
WITH {sql.QUARTER_SCORES}
SELECT rank, cx, cy, {sql.FIRST_DATE} + t AS pickup_date, s, z FROM ranked WHERE rank < 50"""


def hotspots_fine_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots per date from a street-level, hourly cube of 475 million cells."""
    top = find_hotspots_per_slot(
        read_points(spark, data_dir), STREET_GRID.over(QUARTER.hourly), steps=24
    )
    pickup_date = QUARTER.date_at("slot").alias("pickup_date")
    return top.select(
        pickup_date, "rank", "cx", "cy", F.expr("t % 24 AS hour"), "s", "z"
    )


HOTSPOTS_FINE_HOURLY_SQL = f"""
WITH {sql.STREET_PICKUPS}, {sql.counts(f"24 * {sql.DAY_OF_QUARTER} + hour(ts)", steps=(0, 2159))},
stats AS (SELECT 475200000::BIGINT AS cells, {sql.mean_and_stddev_sql("475200000")} FROM counts),
sums AS (
    SELECT (cx + dx)::INT AS cx, (cy + dy)::INT AS cy, (t + dt)::INT AS t, sum(n)::BIGINT AS s
    FROM counts, {sql.NEIGHBOUR_OFFSETS} GROUP BY ALL),
blocks AS (
    SELECT *, IF(cx IN (0, 549), 2, 3) * IF(cy IN (0, 399), 2, 3) * IF(t IN (0, 2159), 2, 3) AS w
    FROM sums WHERE cx BETWEEN 0 AND 549 AND cy BETWEEN 0 AND 399 AND t BETWEEN 0 AND 2159),
scores AS (SELECT *, {sql.gi_star_sql()} AS z FROM blocks, stats)
SELECT {sql.FIRST_DATE} + t // 24 AS pickup_date,
       (row_number() OVER (PARTITION BY t // 24 ORDER BY z DESC, cx, cy, t) - 1)::INT AS rank,
       cx, cy, t % 24 AS hour, s, z
FROM scores QUALIFY rank < 50"""


def hotspots_week_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 recurring hotspots per hour of the week; Sunday wraps around to Monday."""
    top = find_hotspots_per_slot(
        read_points(spark, data_dir), CITY_GRID.over(HOUR_OF_WEEK), k=10
    )
    return top.selectExpr("t AS week_hour", "rank", "cx", "cy", "s", "z")


HOTSPOTS_WEEK_HOURS_SQL = f"""
WITH {sql.PICKUPS}, {sql.counts("24 * (isodow(ts) - 1) + hour(ts)", steps=(0, 167))},
{sql.scores_sql((0, 167), wraps=True)}
SELECT t AS week_hour,
       (row_number() OVER (PARTITION BY t ORDER BY z DESC, cx, cy) - 1)::INT AS rank, cx, cy, s, z
FROM scores WHERE s > 0 AND z IS NOT NULL QUALIFY rank < 10"""


def hotspots_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 revenue hotspots."""
    return find_revenue_hotspots(read_points(spark, data_dir))


HOTSPOTS_BY_REVENUE_SQL = f"""
WITH {sql.PICKUPS},
counts AS (
    SELECT 0 AS g, cx, cy, t,
           sum(round(TRY_CAST(total_amount AS DECIMAL(38, 20)), 2) * 100) AS n
    FROM pickups WHERE {sql.parse_number_sql("total_amount")} IS NOT NULL GROUP BY ALL),
{sql.scores_sql()}
SELECT rank, cx, cy, t, n / 100 AS revenue, s / 100 AS block_revenue, z
FROM ranked WHERE rank < 50"""


def hotspots_per_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hotspots per payment type, scored against that type's mean and stddev."""
    points = read_points(spark, data_dir).withColumn(
        "payment", F.lower(parse_code("payment_type"))
    )
    top = find_hotspots_per_group(points, ["payment"])
    return top.select("payment", "rank", "cx", "cy", "t", "s", "z")


HOTSPOTS_PER_PAYMENT_TYPE_SQL = f"""
WITH {sql.PICKUPS},
{sql.counts(group="coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown')")},
{sql.scores_sql(groups=sql.DISTINCT_GROUPS)}
SELECT g AS payment, rank, cx, cy, t, s, z FROM ranked WHERE rank < 50"""


def daily_spatial_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's top 10 cells, scored per date so quiet and busy days are comparable."""
    points = read_points(spark, data_dir).withColumn("pickup_date", F.expr("date(ts)"))
    top = find_hotspots_per_group(points, ["pickup_date"], CITY_GRID.flat, k=10)
    return top.select("pickup_date", "rank", "cx", "cy", "s", "z")


DAILY_SPATIAL_HOTSPOTS_SQL = f"""
WITH {sql.PICKUPS}, {sql.counts("0", "ts::DATE", (0, 0))},
{sql.scores_sql((0, 0), groups=sql.DISTINCT_GROUPS)}
SELECT g AS pickup_date, rank, cx, cy, s, z FROM ranked WHERE rank < 10"""


def hotspots_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 street-level hotspots per day, using a 7x7x3 distance-decay kernel."""
    kernel = triangular_kernel(t=1, cx=3, cy=3)
    top = find_hotspots_per_slot(
        read_points(spark, data_dir), STREET_GRID, kernel=kernel
    )
    return top.select("t", "rank", "cx", "cy", "s", "z")


HOTSPOTS_DISTANCE_WEIGHTED_SQL = f"""
WITH {sql.STREET_PICKUPS}, {sql.counts()},
stats AS (SELECT 6820000::BIGINT AS cells, {sql.mean_and_stddev_sql("6820000")} FROM counts),
sums AS (
    SELECT (cx + dx)::INT AS cx, (cy + dy)::INT AS cy, (t + dt)::INT AS t,
           sum(n * (4 - abs(dx)) * (4 - abs(dy)) * (2 - abs(dt)))::BIGINT AS s
    FROM counts, range(-3, 4) x(dx), range(-3, 4) y(dy), range(-1, 2) z(dt) GROUP BY ALL),
weights AS (
    SELECT axis, i, sum(reach + 1 - abs(d)) AS w, sum((reach + 1 - abs(d)) ** 2)::BIGINT AS q
    FROM (VALUES ('x', 0, 549, 3), ('y', 0, 399, 3), ('t', 1, 31, 1)) a(axis, low, high, reach),
         range(low, high + 1) b(i), range(-reach, reach + 1) c(d)
    WHERE i + d BETWEEN low AND high GROUP BY ALL),
blocks AS (
    SELECT sums.*, x.w * y.w * d.w AS w, x.q * y.q * d.q AS q
    FROM sums JOIN weights x ON x.axis = 'x' AND x.i = cx
              JOIN weights y ON y.axis = 'y' AND y.i = cy
              JOIN weights d ON d.axis = 't' AND d.i = t),
scores AS (SELECT *, {sql.gi_star_sql(squared_weights="q")} AS z FROM blocks, stats)
SELECT t, (row_number() OVER (PARTITION BY t ORDER BY z DESC, cx, cy) - 1)::INT AS rank,
       cx, cy, s, z
FROM scores QUALIFY rank < 50"""


def pickup_dropoff_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top net-pickup and net-drop-off hotspots by cell and hour of day."""
    trips = read_trips(spark, data_dir)
    top = find_imbalance_hotspots(
        valid_points(trips), valid_points(trips, DROPOFF), CITY_GRID.over(HOUR_OF_DAY)
    )
    return top.selectExpr("side", "rank", "cx", "cy", "t AS hour", "n AS net", "z")


PICKUP_DROPOFF_BALANCE_SQL = f"""
WITH {sql.PICKUPS},
arrivals AS ({sql.parse_trips_sql("trips", "dropoff")}),
dropoffs AS ({sql.bin_points_sql("arrivals")}),
counts AS (
    SELECT 0 AS g, cx, cy, hour(ts) AS t, sum(change) AS n
    FROM (SELECT *, 1 AS change FROM pickups UNION ALL SELECT *, -1 FROM dropoffs) GROUP BY ALL),
{sql.scores_sql((0, 23), wraps=True)}
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY z * way, cx, cy, t) - 1)::INT AS rank,
       cx, cy, t AS hour, n AS net, z
FROM scores, (VALUES ('pickups', -1), ('dropoffs', 1)) sides(side, way)
WHERE z IS NOT NULL QUALIFY rank < 50"""


def tip_rate_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot and cold spots in the tip-to-fare ratio of card payments."""
    return find_card_tip_spots(read_points(spark, data_dir))


TIP_RATE_SPOTS_SQL = f"""
WITH {sql.PICKUPS},
squares AS (
    SELECT cx, cy, count(*) AS n, sum(tip) / sum(fare) AS tip_rate
    FROM (SELECT *, {sql.parse_number_sql("fare_amount")} AS fare, {sql.parse_number_sql("tip_amount")} AS tip
          FROM pickups)
    WHERE lower(trim(payment_type, ' ')) = 'card' AND fare > 0 AND tip >= 0
    GROUP BY ALL HAVING n >= 5),
stats AS (SELECT count(*) AS cells, avg(tip_rate) AS mean, stddev_pop(tip_rate) AS sd FROM squares),
blocks AS (
    SELECT a.*, count(*)::INT AS w, sum(b.tip_rate) AS s
    FROM squares a JOIN squares b ON abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 GROUP BY ALL)
SELECT cx, cy, n, tip_rate, w, CASE WHEN sd >= 1e-9 THEN {sql.gi_star_sql()} END AS z,
       CASE WHEN z >= 1.96 THEN 'hot' WHEN z <= -1.96 THEN 'cold' ELSE 'neither' END AS label
FROM blocks, stats"""


def sampled_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 50 hotspots from a 10% sample of trips."""
    return preview_hotspots(with_record_key(read_trips(spark, data_dir)))
