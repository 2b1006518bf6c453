"""Trip trajectories from pickup to drop-off and the traffic they generate per grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.clock import epoch_second
from hotcells.functions.literals import double
from hotcells.functions.parsing import parse_number, parse_time
from hotcells.grid import CITY_GRID, STUDY_AREA, Envelope, Grid
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.points import DROPOFF, filter_to_area

SECONDS_PER_HOUR = 3_600
MAX_RIDE_SECONDS = 6 * SECONDS_PER_HOUR


def filter_rides_within(points: DataFrame, area: Envelope = STUDY_AREA) -> DataFrame:
    """Filter to trips that start and end in ``area``, adding ``to_lon`` and ``to_lat``."""
    dropoff_cols = {
        "to_lon": parse_number(DROPOFF.lon),
        "to_lat": parse_number(DROPOFF.lat),
    }
    return with_expensive_columns(filter_to_area(points, area), **dropoff_cols).where(
        area.contains(*dropoff_cols)
    )


def compute_through_traffic(
    points: DataFrame, grid: Grid = CITY_GRID, max_ride_seconds: int = MAX_RIDE_SECONDS
) -> DataFrame:
    """Aggregate ride ``seconds`` and ``distance`` (in degrees) by spatial cell and ``hour``.

    Only rides lasting 1 to ``max_ride_seconds`` seconds are included. Each is modelled as a straight
    line at constant speed and split at grid lines and hour boundaries. The segments are partially
    aggregated before the single shuffle.
    """
    trips = with_expensive_columns(
        filter_rides_within(points, grid.area), to_ts=parse_time(DROPOFF.time)
    )
    pickup_second = epoch_second("ts")
    area = grid.area
    grid_x_template = f"({{}} - {double(area.x1)}) / {double(grid.cell_width)}"
    grid_y_template = f"({{}} - {double(area.y1)}) / {double(grid.cell_height)}"
    rides = with_expensive_columns(
        trips.select("ts", "to_ts", "lon", "lat", "to_lon", "to_lat"),
        duration=epoch_second("to_ts") - pickup_second,
        second=F.pmod(pickup_second, F.lit(24 * SECONDS_PER_HOUR)),
        u=F.expr(grid_x_template.format("lon")),
        v=F.expr(grid_y_template.format("lat")),
        to_u=F.expr(grid_x_template.format("to_lon")),
        to_v=F.expr(grid_y_template.format("to_lat")),
        length=F.expr("hypot(to_lon - lon, to_lat - lat)"),
    ).where(F.col("duration").between(1, max_ride_seconds))

    axes = [
        ("u", "to_u"),
        ("v", "to_v"),
        (f"second / {SECONDS_PER_HOUR}", f"(second + duration) / {SECONDS_PER_HOUR}"),
    ]
    crossings_sql = ", ".join(_grid_crossings_sql(*endpoints) for endpoints in axes)
    rides_with_splits = with_expensive_columns(
        rides, cuts=F.expr(f"sort_array(concat({crossings_sql}, array(1D)))")
    )
    segment_sql = (
        "(cut, at) -> struct(nvl(get(cuts, at - 1), 0D) AS enters, cut AS leaves)"
    )
    x, y, hour = (
        f"int(floor({a} + ({b} - {a}) * (enters + leaves) / 2))" for a, b in axes
    )
    return (
        rides_with_splits.selectExpr("*", f"inline(transform(cuts, {segment_sql}))")
        .where("enters < leaves")
        .groupBy(
            F.expr(f"least({x}, {grid.nx - 1}) AS cx"),
            F.expr(f"least({y}, {grid.ny - 1}) AS cy"),
            F.expr(f"{hour} % 24 AS hour"),
        )
        .agg(
            F.expr("sum((leaves - enters) * duration) AS seconds"),
            F.expr("sum((leaves - enters) * length) AS distance"),
        )
    )


def _grid_crossings_sql(start: str, end: str) -> str:
    """Build SQL for the fractions along ``start`` to ``end`` at which an integer is crossed."""
    low = f"floor(least({start}, {end}))"
    high = f"floor(greatest({start}, {end}))"
    fractions = f"transform(sequence({low} + 1, {high}), k -> (k - {start}) / ({end} - {start}))"
    return f"IF({low} < {high}, {fractions}, array())"
