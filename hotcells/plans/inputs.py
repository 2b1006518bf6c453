"""Shared inputs for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hotcells.grid import CITY_GRID, Period
from hotcells.operators.cube import build_cube
from hotcells.operators.points import valid_points, filter_to_area
from hotcells.runtime import create_scratch_folder
from hotcells.sources.tables import parallelize_scan, read_table
from hotcells.sources.trip_csv import write_trip_csv

CELLS = CITY_GRID.lattice
QUARTER = Period(date(2015, 1, 1), date(2015, 3, 31))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips with a valid pickup time and position, without filtering by area."""
    return valid_points(read_trips(spark, data_dir))


def read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid pickups inside the study area."""
    return filter_to_area(read_points(spark, data_dir))


def city_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube of pickup counts per grid square and day of the month."""
    return build_cube(read_points(spark, data_dir))


def export_csv(trips: DataFrame) -> str:
    """Export a Parquet table unchanged to a new CSV directory for file-based jobs; return its path.

    The write uses all cores, so each core also has a file to parse when the data is read back.
    """
    path = f"{create_scratch_folder(trips.sparkSession)}/trips"
    write_trip_csv(parallelize_scan(trips), path)
    return path
