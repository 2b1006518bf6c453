"""Origin-destination queries: through traffic, service regions and empty cab repositioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses import communities, traffic
from hotcells.analyses.repositioning import plan_repositioning
from hotcells.grid import CITY_GRID, HOUR_OF_WEEK
from hotcells.operators.points import DROPOFF, valid_points
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import read_points, read_trips


def through_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum occupied cab time and distance per square and hour, omitting totals under 0.01 s."""
    return traffic.compute_through_traffic(read_points(spark, data_dir)).where(
        "seconds >= 0.01D"
    )


THROUGH_TRAFFIC_SQL = f"""
WITH {sql.PICKUPS},
ended AS (
    SELECT row_number() OVER () AS ride, lon, lat, epoch(ts::TIME) AS second,
           {sql.parse_number_sql("dropoff_longitude")} AS to_lon, {sql.parse_number_sql("dropoff_latitude")} AS to_lat,
           date_diff('second', ts, {sql.time("tpep_dropoff_datetime")}) AS duration
    FROM pickups),
rides AS MATERIALIZED (
    FROM ended WHERE {sql.in_study_area_sql("to_lon", "to_lat")}
    AND duration BETWEEN 1 AND 21600),
axes(ride, axis, a, b) AS (
    SELECT ride, 'x', (lon + 74.25e0) / 1e-2, (to_lon + 74.25e0) / 1e-2 FROM rides
    UNION ALL SELECT ride, 'y', (lat - 40.5e0) / 1e-2, (to_lat - 40.5e0) / 1e-2 FROM rides
    UNION ALL SELECT ride, 'h', second / 3600, (second + duration) / 3600 FROM rides),
bands AS (
    SELECT *, unnest(range(floor(least(a, b))::INT, floor(greatest(a, b))::INT + 1))::INT AS k
    FROM axes),
stays AS (
    SELECT ride, axis, k,
           IF(a = b, 0, greatest(least((k - a) / (b - a), (k + 1 - a) / (b - a)), 0)) AS enters,
           IF(a = b, 1, least(greatest((k - a) / (b - a), (k + 1 - a) / (b - a)), 1)) AS leaves
    FROM bands),
shares AS (
    SELECT ride, x.k AS cx, y.k AS cy, h.k % 24 AS hour,
           least(x.leaves, y.leaves, h.leaves) - greatest(x.enters, y.enters, h.enters) AS share
    FROM stays x JOIN stays y USING (ride) JOIN stays h USING (ride)
    WHERE x.axis = 'x' AND y.axis = 'y' AND h.axis = 'h')
SELECT cx, cy, hour, sum(share * duration) AS seconds,
       sum(share * sqrt((to_lon - lon) ** 2 + (to_lat - lat) ** 2)) AS distance
FROM shares JOIN rides USING (ride) WHERE share > 0 GROUP BY ALL HAVING seconds >= 1e-2"""


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster squares into service regions with far more internal trips than volumes predict."""
    return communities.detect_flow_communities(read_points(spark, data_dir))


def cab_repositioning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the shortest moves of empty cabs to squares with excess demand, per hour of the week."""
    trips = read_trips(spark, data_dir)
    grid = CITY_GRID.over(HOUR_OF_WEEK)
    moves = plan_repositioning(valid_points(trips), valid_points(trips, DROPOFF), grid)
    return moves.withColumnRenamed("t", "week_hour")
