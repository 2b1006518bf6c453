"""Reading, parsing and validating trip records, from individual steps to the ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses.profiling import build_quality_report
from hotcells.functions.geometry import point
from hotcells.grid import DAY_OF_MONTH
from hotcells.jobs.corrections import PickupTable
from hotcells.jobs.ingest import TYPED_COLUMNS, PickupArchive
from hotcells.jobs.trip_files import (
    load_trip_files,
    read_loaded_points,
    read_quarantined_lines,
)
from hotcells.operators.cube import time_slice
from hotcells.operators.points import PICKUP, parse_points
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import export_csv, read_pickups, read_points, read_trips
from hotcells.runtime import create_scratch_folder
from hotcells.sources.tables import read_table
from hotcells.sources.trip_csv import read_trip_csv


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trips to CSV and read them back as string columns named by the header."""
    return read_trip_csv(spark, export_csv(read_trips(spark, data_dir)), multiline=True)


CSV_SCAN_SQL = """
SELECT nullif(COLUMNS(* EXCLUDE (received_at))::VARCHAR, ''),
       strftime(received_at, '%Y-%m-%d %H:%M:%S.%f') AS received_at
FROM trips"""


def project_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three string columns that the hot spot analysis needs."""
    return read_trips(spark, data_dir).select(*PICKUP)


PROJECT_PICKUPS_SQL = (
    "SELECT tpep_pickup_datetime, pickup_longitude, pickup_latitude FROM trips"
)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's pickup timestamp; invalid values become null."""
    return parse_points(read_trips(spark, data_dir)).select("trip_id", "ts")


PARSE_TIMESTAMPS_SQL = f"WITH {sql.RECORDS} SELECT trip_id, ts FROM records"


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's pickup coordinates; invalid values become null."""
    return parse_points(read_trips(spark, data_dir)).select("trip_id", "lon", "lat")


PARSE_COORDINATES_SQL = f"WITH {sql.RECORDS} SELECT trip_id, lon, lat FROM records"


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point its step on the default day-of-month axis, which pools all months."""
    return read_points(spark, data_dir).selectExpr(
        "trip_id", "ts", f"{DAY_OF_MONTH.position} AS t"
    )


DAY_OF_MONTH_SQL = (
    f"WITH {sql.POINTS} SELECT trip_id, ts, day(ts)::INT AS t FROM points"
)


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point layer, with the coordinates in a single geometry column."""
    return read_points(spark, data_dir).select(
        "trip_id", "ts", point("lon", "lat").alias("point")
    )


MAKE_POINTS_SQL = f"""
WITH {sql.POINTS} SELECT trip_id, ts, struct_pack(x := lon, y := lat) AS point FROM points"""


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter points to the study area, boundary included."""
    return read_pickups(spark, data_dir).select("trip_id", "ts", "lon", "lat")


BBOX_FILTER_SQL = f"WITH {sql.PICKUPS} SELECT trip_id, ts, lon, lat FROM pickups"


def day_slice(spark: SparkSession, data_dir: str, day: int = 15) -> DataFrame:
    """Filter points to one day of the month."""
    return time_slice(read_points(spark, data_dir), [day]).select(
        "trip_id", "lon", "lat"
    )


DAY_SLICE_SQL = (
    f"WITH {sql.POINTS} SELECT trip_id, lon, lat FROM points WHERE day(ts) = 15"
)


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with differing schemas and return the union of parsed and quarantined rows."""
    output_dir = f"{create_scratch_folder(spark)}/trip_files"
    load_trip_files(read_table(spark, data_dir, "trip_lines"), output_dir)
    quarantined = read_quarantined_lines(spark, output_dir).drop("line_text")
    return read_loaded_points(spark, output_dir).unionByName(quarantined)


READ_TRIP_FILES_SQL = f"""
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(
            ',' || IF(line_no = 1, regexp_replace(line_text, '^\\x{{FEFF}}', ''), line_text),
            ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM trip_lines),
headers AS (
    SELECT file_id, line_text AS header,
           list_transform(fields, lambda f: lower(trim(f, ' '))) AS names
    FROM split WHERE line_no = 1),
bound AS (
    SELECT file_id, line_no, list_has_all(names, {list(PICKUP)}) AS has_header,
           IF(has_header, fields, NULL) AS cells,
           cells[list_position(names, 'tpep_pickup_datetime')] AS tpep_pickup_datetime,
           cells[list_position(names, 'pickup_longitude')] AS pickup_longitude,
           cells[list_position(names, 'pickup_latitude')] AS pickup_latitude
    FROM split LEFT JOIN headers USING (file_id)
    WHERE line_no > 1 AND trim(line_text, ' ') != '' AND line_text IS DISTINCT FROM header)
SELECT file_id, line_no, ts, lon, lat,
       CASE WHEN has_header IS NOT TRUE THEN 'no_header'
            WHEN ts IS NULL OR lon IS NULL OR lat IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM ({sql.parse_trips_sql("bound")})"""


def ingest_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the trips, and return the union of valid and quarantined rows."""
    archive = PickupArchive(spark, create_scratch_folder(spark))
    archive.ingest(read_trips(spark, data_dir))
    return archive.points().unionByName(archive.quarantine().select(*TYPED_COLUMNS))


INGEST_PICKUPS_SQL = f"""
WITH {sql.RECORDS}
SELECT trip_id, ts, lon, lat, day(ts)::INT AS t,
       CASE WHEN ts IS NULL
              OR lon IS NULL AND trim(pickup_longitude, ' ') IS DISTINCT FROM 'NaN'
              OR lat IS NULL AND trim(pickup_latitude, ' ') IS DISTINCT FROM 'NaN' THEN 'malformed'
            WHEN {sql.in_study_area_sql()} THEN 'ok' ELSE 'outside' END AS status
FROM records"""


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, out-of-bounds, late and duplicate records per vendor and arrival date."""
    return build_quality_report(read_trips(spark, data_dir))


TRIP_QUALITY_REPORT_SQL = f"""
WITH {sql.RECORDS},
checked AS (
    SELECT *, lon IS NOT NULL AND lat IS NOT NULL AND NOT {sql.in_study_area_sql()} AS is_outside,
           count(*) OVER (PARTITION BY trip_id) AS copies
    FROM records)
SELECT coalesce(nullif(trim(vendor_id, ' '), ''), 'unknown') AS vendor,
       received_at::DATE AS received_date,
       count(*) AS records,
       count(*) FILTER (ts IS NULL) AS bad_time,
       count(*) FILTER (lon IS NULL OR lat IS NULL) AS bad_position,
       count(*) FILTER (is_outside) AS outside,
       count(*) FILTER (lon = 0 AND lat = 0) AS zero_position,
       count(*) FILTER (is_outside AND {sql.in_study_area_sql("lat", "lon")}) AS swapped,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (received_at < ts) AS future,
       count(*) FILTER (copies > 1) AS repeated
FROM checked GROUP BY ALL"""


def merge_trip_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per trip, merge in all corrections and return the current rows."""
    table = PickupTable(spark, create_scratch_folder(spark))
    table.create(read_trips(spark, data_dir))
    table.apply(read_table(spark, data_dir, "trip_fixes"))
    return table.read()


MERGE_TRIP_FIXES_SQL = f"""
WITH {sql.RECORDS}, {sql.LATEST_FIXES}
SELECT trip_id, ts, lon, lat,
       IF(trip_id IN (SELECT trip_id FROM trips), 'amended', 'added') AS origin
FROM newest WHERE NOT voided
UNION ALL
SELECT trip_id, ts, lon, lat, 'original' FROM records ANTI JOIN newest USING (trip_id)
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC, ts NULLS LAST, lon NULLS LAST, lat NULLS LAST) = 1"""
