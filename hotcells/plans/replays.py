"""The streaming jobs, run by replaying the stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import read_trips
from hotcells.plans.reports import HOTSPOTS_DENSE_SQL
from hotcells.runtime import create_scratch_folder
from hotcells.sources.tables import read_table
from hotcells.streaming.feed import arrival_time_bucket, replay_table
from hotcells.streaming.job import StreamJob
from hotcells.streaming.tables import CubeFixes, DeduplicatingIngest, LiveHotspots
from hotcells.streaming.windows import (
    BusySpells,
    HourlyCounts,
    SurgeAlerts,
    ZoneWindows,
)

DELIVERIES = 3

ON_TIME = "received_at BETWEEN ts AND ts + INTERVAL 24 HOUR"


def stream_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the stream, keeping the first valid record of each trip."""
    return _replay_trip_feed(
        DeduplicatingIngest(spark, create_scratch_folder(spark)), data_dir
    )


STREAM_INGEST_ONCE_SQL = f"""
WITH {sql.POINTS}
SELECT trip_id, ts, lon, lat, received_at FROM points
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at, ts, lon, lat) = 1"""


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hot spots published after the last micro-batch."""
    return _replay_trip_feed(
        LiveHotspots(spark, create_scratch_folder(spark)), data_dir
    )


STREAM_HOTSPOTS_SQL = HOTSPOTS_DENSE_SQL


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per square and hour, for records received within 24 hours of pickup."""
    return _replay_trip_feed(
        HourlyCounts(spark, create_scratch_folder(spark)), data_dir
    )


STREAM_HOURLY_COUNTS_SQL = f"""
WITH {sql.PICKUPS}
SELECT cx, cy, date_trunc('hour', ts) AS hour_start, count(*) AS n
FROM pickups WHERE {ON_TIME} GROUP BY ALL"""


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a square's count exceeds four times its trailing 24-hour mean."""
    return _replay_trip_feed(SurgeAlerts(spark, create_scratch_folder(spark)), data_dir)


STREAM_SURGE_ALERTS_SQL = f"""
WITH hours AS ({STREAM_HOURLY_COUNTS_SQL})
SELECT a.*, coalesce(sum(b.n), 0)::BIGINT AS previous
FROM hours a LEFT JOIN hours b ON a.cx = b.cx AND a.cy = b.cy
 AND b.hour_start >= a.hour_start - INTERVAL 24 HOUR AND b.hour_start < a.hour_start
GROUP BY a.cx, a.cy, a.hour_start, a.n HAVING a.n >= 3 AND 6 * a.n > previous"""


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per zone in 24-hour windows that slide every six hours."""
    zones = read_table(spark, data_dir, "zones")
    return _replay_trip_feed(
        ZoneWindows(spark, create_scratch_folder(spark), zones), data_dir
    )


STREAM_ZONE_WINDOWS_SQL = f"""
WITH {sql.POINTS}, {sql.VALID_ZONES}
SELECT zone_id, time_bucket(INTERVAL 6 HOUR, ts) - back * INTERVAL 6 HOUR AS window_start,
       count(*) AS n
FROM points JOIN valid_zones ON {sql.CONTAINS_POINT}, range(4) steps(back)
WHERE {ON_TIME} GROUP BY ALL"""


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each square's pickups into session windows with gaps of at most ten minutes."""
    return _replay_trip_feed(BusySpells(spark, create_scratch_folder(spark)), data_dir)


STREAM_BUSY_SPELLS_SQL = f"""
WITH {sql.PICKUPS},
pauses AS (
    SELECT cx, cy, ts, epoch(ts - lag(ts) OVER (PARTITION BY cx, cy ORDER BY ts)) AS pause
    FROM pickups WHERE {ON_TIME}),
spells AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY cx, cy ORDER BY ts) AS spell
    FROM pauses)
SELECT cx, cy, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM spells GROUP BY cx, cy, spell"""


def stream_cube_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count cube after replaying all corrections out of order."""
    job = CubeFixes(spark, create_scratch_folder(spark), read_trips(spark, data_dir))
    hash_bucket = F.pmod(F.xxhash64("fix_id"), F.lit(DELIVERIES))
    replay_table(read_table(spark, data_dir, "trip_fixes"), hash_bucket, job)
    return job.result()


STREAM_CUBE_FIXES_SQL = f"""
WITH {sql.CORRECTED_PICKUPS} SELECT cx, cy, t, count(*) AS n FROM fixed_pickups GROUP BY ALL"""


def _replay_trip_feed(job: StreamJob, data_dir: str) -> DataFrame:
    trips = read_trips(job.spark, data_dir)
    replay_table(trips, arrival_time_bucket(trips, DELIVERIES), job)
    return job.result()
