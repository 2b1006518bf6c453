"""Temporal hotspot queries over the quarter: streaks, trends, monthly changes and surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses import backtest, change_points, trends
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import QUARTER, read_points


def hot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streaks of consecutive dates on which a grid square is a hotspot."""
    return trends.find_hot_streaks(read_points(spark, data_dir), QUARTER)


HOT_STREAKS_SQL = f"""
WITH {sql.QUARTER_SCORES},
runs AS (
    SELECT *, {sql.FIRST_DATE} + t AS pickup_date,
           count(*) FILTER (z < 1.96) OVER (PARTITION BY cx, cy ORDER BY t) AS breaks
    FROM scores)
SELECT cx, cy, min(pickup_date) AS first_date, max(pickup_date) AS last_date,
       count(*)::INT AS days, sum(n)::BIGINT AS pickups, max(z) AS peak_z,
       first(pickup_date ORDER BY z DESC, t) AS peak_date
FROM runs WHERE z >= 1.96 GROUP BY cx, cy, breaks"""


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each square that is ever hot as new, rising, fading, persistent or sporadic."""
    return trends.classify_emerging_hotspots(read_points(spark, data_dir), QUARTER)


EMERGING_HOTSPOTS_SQL = f"""
WITH {sql.QUARTER_SCORES},
hot AS (
    SELECT cx, cy, count(*)::INT AS hot_days, min(t) AS first_hot
    FROM scores WHERE z >= 1.96 GROUP BY ALL),
series AS (SELECT * FROM scores SEMI JOIN hot USING (cx, cy)),
moves AS (
    SELECT cx, cy, sum(sign(b.z - a.z))::INT AS trend_s
    FROM series a JOIN series b USING (cx, cy) WHERE a.t < b.t GROUP BY ALL),
variances AS (
    SELECT cx, cy, (90 * 89 * 185 - sum(k * (k - 1) * (2 * k + 5))) / 18 AS v
    FROM (SELECT cx, cy, z, count(*) AS k FROM series GROUP BY ALL) GROUP BY ALL)
SELECT cx, cy, hot_days, trend_s, IF(v = 0, 0, (trend_s - sign(trend_s)) / sqrt(v)) AS trend_z,
       CASE WHEN first_hot >= 83 THEN 'new' WHEN trend_z >= 1.96 THEN 'rising'
            WHEN trend_z <= -1.96 THEN 'fading' WHEN hot_days >= 81 THEN 'persistent'
            ELSE 'sporadic' END AS category
FROM hot JOIN moves USING (cx, cy) JOIN variances USING (cx, cy)"""


def hotspot_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hotspots appeared, vanished or stayed month over month."""
    return trends.compare_monthly_hotspots(read_points(spark, data_dir))


HOTSPOT_MONTH_CHANGES_SQL = f"""
WITH {sql.PICKUPS}, {sql.counts("0", "date_trunc('month', ts)::DATE", (0, 0))},
{sql.scores_sql((0, 0), groups=sql.DISTINCT_GROUPS)}
SELECT b.g AS month_start, cx, cy, a.z AS z_before, b.z AS z_now,
       CASE WHEN coalesce(a.z, 0) < 1.96 THEN 'appeared'
            WHEN coalesce(b.z, 0) < 1.96 THEN 'vanished' ELSE 'stayed' END AS change
FROM scores a JOIN scores b USING (cx, cy)
WHERE b.g = a.g + INTERVAL 1 MONTH AND (a.z >= 1.96 OR b.z >= 1.96)"""


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the squares and dates with pickups far above the baseline for that weekday."""
    return trends.detect_demand_surges(read_points(spark, data_dir), QUARTER)


DEMAND_SURGES_SQL = f"""
WITH {sql.QUARTER_CUBE}
SELECT a.cx, a.cy, {sql.FIRST_DATE} + a.t AS pickup_date, a.n,
       coalesce(sum(b.n), 0) / 4 AS baseline, (a.n - baseline) / sqrt(baseline + 1) AS score
FROM counts a LEFT JOIN counts b ON a.cx = b.cx AND a.cy = b.cy AND a.t - b.t IN (7, 14, 21, 28)
WHERE a.t >= 28 GROUP BY a.cx, a.cy, a.t, a.n HAVING score >= 3"""


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely cluster around each square, adjusted for location and period volume."""
    return trends.space_time_scan(read_points(spark, data_dir), QUARTER)


SPACE_TIME_SCAN_SQL = f"""
WITH {sql.QUARTER_CUBE},
places AS (
    SELECT (cx + dx)::INT AS x, (cy + dy)::INT AS y, radius::INT AS radius, t, sum(n) AS n
    FROM counts, range(-2, 3) a(dx), range(-2, 3) b(dy), range(3) c(radius)
    WHERE abs(dx) <= radius AND abs(dy) <= radius AND x BETWEEN 0 AND 54 AND y BETWEEN 0 AND 39
    GROUP BY ALL),
periods AS (
    SELECT start::INT AS start, length::INT AS length, t
    FROM range(90) a(start), range(1, 8) b(length), range(90) c(t)
    WHERE start + length <= 90 AND t BETWEEN start AND start + length - 1),
windows AS (
    SELECT x, y, radius, start, length, sum(n)::BIGINT AS n
    FROM places JOIN periods USING (t) GROUP BY ALL),
expectations AS (
    SELECT *, in_place * in_period / total AS expected
    FROM windows
    JOIN (SELECT x, y, radius, sum(n) AS in_place FROM places GROUP BY ALL) USING (x, y, radius)
    JOIN (SELECT start, length, sum(n) AS in_period FROM counts JOIN periods USING (t) GROUP BY ALL)
    USING (start, length),
    (SELECT sum(n) AS total FROM counts))
SELECT x AS cx, y AS cy, radius, {sql.FIRST_DATE} + start AS first_date, length AS days,
       n, expected,
       n * ln(n / expected) + (total - n) * ln((total - n) / (total - expected)) AS llr
FROM expectations WHERE n > expected
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY llr DESC, radius, length, start) = 1"""


def hotspot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how much daily demand the top 50 squares of the previous four weeks capture."""
    return backtest.backtest(read_points(spark, data_dir), QUARTER)


HOTSPOT_BACKTEST_SQL = f"""
WITH {sql.PICKUPS},
daily AS (SELECT cx, cy, {sql.DAY_OF_QUARTER} AS g, count(*) AS own FROM pickups GROUP BY ALL),
counts AS (
    SELECT later AS g, cx, cy, 0 AS t, sum(own) AS n
    FROM daily JOIN range(28, 90) dates(later) ON daily.g BETWEEN later - 28 AND later - 1
    GROUP BY ALL),
{sql.scores_sql((0, 0), groups="FROM range(28, 90)")},
rated AS (
    SELECT g, cx, cy, coalesce(own, 0) AS today,
           unnest(['gi_star', 'count', 'hindsight']) AS method,
           unnest([coalesce(z, 0), n, today]) AS score
    FROM scores LEFT JOIN daily USING (g, cx, cy)),
choices AS (
    SELECT *, row_number() OVER (PARTITION BY g, method ORDER BY score DESC, cx, cy) <= 50 AS chosen
    FROM rated),
turns AS (SELECT *, lag(chosen) OVER (PARTITION BY method, cx, cy ORDER BY g) AS held FROM choices)
SELECT {sql.FIRST_DATE} + g::INT AS pickup_date, method, sum(today)::BIGINT AS pickups,
       sum(today * chosen::INT)::BIGINT AS captured, captured / nullif(sum(today), 0) AS hit_rate,
       CASE WHEN g > 28 THEN count(*) FILTER (chosen AND NOT held) END::INT AS changed
FROM turns GROUP BY g, method"""


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each square's demand into stable periods, net of weekday and citywide effects."""
    return change_points.detect_demand_change_points(
        read_points(spark, data_dir), QUARTER
    )
