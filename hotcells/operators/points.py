"""Parse raw trip records into typed points ``(ts, lon, lat)``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.parsing import parse_number, parse_time, is_nan_literal
from hotcells.grid import STUDY_AREA, Envelope
from hotcells.operators.columns import with_expensive_columns
from hotcells.sources.tables import require_columns

IS_POINT = "ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL"


class PointColumns(NamedTuple):
    """Names of the string columns that hold a record's timestamp and coordinates."""

    time: str
    lon: str
    lat: str


# The column names in the taxi trip files.
PICKUP = PointColumns("tpep_pickup_datetime", "pickup_longitude", "pickup_latitude")
DROPOFF = PointColumns("tpep_dropoff_datetime", "dropoff_longitude", "dropoff_latitude")


class MalformedRecords(ValueError):
    """Raised by a job in strict mode when its input contains malformed records."""

    def __init__(self, count: int) -> None:
        super().__init__(f"{count} malformed trip records")
        self.count = count


def parse_points(trips: DataFrame, columns: PointColumns = PICKUP) -> DataFrame:
    """Add ``ts``, ``lon`` and ``lat``, with nulls for invalid values."""
    require_columns(trips, columns)
    return with_expensive_columns(
        trips,
        ts=parse_time(columns.time),
        lon=parse_number(columns.lon),
        lat=parse_number(columns.lat),
    )


def valid_points(trips: DataFrame, columns: PointColumns = PICKUP) -> DataFrame:
    """Return records with a valid timestamp and coordinates in any area, keeping duplicates."""
    return parse_points(trips, columns).where(IS_POINT)


def filter_to_area(points: DataFrame, area: Envelope = STUDY_AREA) -> DataFrame:
    """Filter to the points within ``area``, including its boundary."""
    return points.where(area.contains())


def classify_records(
    trips: DataFrame, area: Envelope = STUDY_AREA, columns: PointColumns = PICKUP
) -> DataFrame:
    """Parse every record and add a ``status`` of ``ok``, ``outside`` or ``malformed``.

    ``reason`` lists the invalid fields of a malformed record. ``NaN`` is a valid marker for a
    missing coordinate, so such a record is classified as ``outside``, like one at (0, 0).
    """
    require_columns(trips, columns)
    flagged = trips.withColumns(
        {
            "lon_is_nan": is_nan_literal(columns.lon),
            "lat_is_nan": is_nan_literal(columns.lat),
        }
    )
    error_checks = {
        "time": "ts IS NULL",
        "longitude": "lon IS NULL AND NOT lon_is_nan",
        "latitude": "lat IS NULL AND NOT lat_is_nan",
    }
    is_malformed = F.expr(" OR ".join(error_checks.values()))
    reasons = ", ".join(
        f"IF({check}, 'invalid {field}', NULL)" for field, check in error_checks.items()
    )
    status_cols = {
        "status": F.when(is_malformed, "malformed")
        .when(area.contains(), "ok")
        .otherwise("outside"),
        "reason": F.when(is_malformed, F.expr(f"concat_ws(', ', {reasons})")),
    }
    return (
        parse_points(flagged, columns)
        .withColumns(status_cols)
        .drop("lon_is_nan", "lat_is_nan")
    )
