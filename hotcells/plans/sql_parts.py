"""DuckDB SQL fragments shared by the ``..._SQL`` constants."""

from __future__ import annotations

from collections.abc import Sequence

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
TIME_PATTERN = " *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})? *"


def parse_number_sql(column: str) -> str:
    value = f"TRY_CAST(trim({column}) AS DOUBLE)"
    is_valid = f"regexp_full_match({column}, '{NUMBER_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def time(column: str) -> str:
    value = f"try_strptime(trim({column}), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])"
    is_valid = f"regexp_full_match({column}, '{TIME_PATTERN}') AND year({value}) > 0"
    return f"CASE WHEN {is_valid} THEN {value} END"


def parse_trips_sql(table: str, endpoint: str = "pickup") -> str:
    """Build a query that adds the parsed ``ts``, ``lon`` and ``lat`` of one trip endpoint."""
    return f"""
    SELECT *, {time(f"tpep_{endpoint}_datetime")} AS ts,
           {parse_number_sql(f"{endpoint}_longitude")} AS lon, {parse_number_sql(f"{endpoint}_latitude")} AS lat
    FROM {table}"""


def in_study_area_sql(lon: str = "lon", lat: str = "lat") -> str:
    return f"({lon} BETWEEN -74.25e0 AND -73.7e0 AND {lat} BETWEEN 40.5e0 AND 40.9e0)"


def bin_points_sql(table: str, cell_size: str = "1e-2") -> str:
    """Build a query that bins the points in the study area by square and day of the month."""
    return f"""
    SELECT *, floor((lon + 74.25e0) / {cell_size})::INT AS cx, floor((lat - 40.5e0) / {cell_size})::INT AS cy,
           day(ts)::INT AS t
    FROM {table} WHERE ts IS NOT NULL AND {in_study_area_sql()}"""


def counts(
    step_expr: str = "t", group: str = "0", steps: Sequence[int] = (1, 31)
) -> str:
    """Build the ``counts`` CTE: pickups per group ``g``, square and time step."""
    return f"""counts AS (
    SELECT {group} AS g, cx, cy, ({step_expr})::INT AS t, count(*) AS n
    FROM pickups WHERE {step_expr} BETWEEN {steps[0]} AND {steps[1]} GROUP BY ALL)"""


def gi_star_sql(cell_count: str = "cells", squared_weights: str = "w") -> str:
    variance_factor = (
        f"({cell_count} * {squared_weights} - w * w) / nullif({cell_count} - 1, 0)"
    )
    return f"(s - mean * w) / nullif(sd * sqrt({variance_factor}), 0)"


def mean_and_stddev_sql(cell_count: str = "count(*)") -> str:
    mean = f"(sum(n) / {cell_count})"
    variance = f"sum(n::DOUBLE * n) / {cell_count} - {mean} * {mean}"
    return f"{mean} AS mean, sqrt(greatest({variance}, 0)) AS sd"


def scores_sql(
    steps: Sequence[int] = (1, 31),
    wraps: bool = False,
    groups: str = "SELECT 0",
    shape: Sequence[int] = (55, 40),
) -> str:
    """Build the ``cells``, ``scores`` and ``ranked`` CTEs from ``counts`` via a neighbour join."""
    first, last = steps
    neighbour_t = f"(a.t + dt + {last + 1}) % {last + 1}" if wraps else "a.t + dt"
    return f"""cells AS (
    SELECT g, cx, cy, t, coalesce(n, 0)::BIGINT AS n
    FROM (SELECT g, cx::INT AS cx, cy::INT AS cy, t::INT AS t
          FROM ({groups}) a(g), range({shape[0]}) b(cx), range({shape[1]}) c(cy),
               range({first}, {last + 1}) d(t))
    LEFT JOIN counts USING (g, cx, cy, t)),
stats AS (SELECT g, count(*) AS cells, {mean_and_stddev_sql()} FROM cells GROUP BY g),
blocks AS (
    SELECT a.g, a.cx, a.cy, a.t, a.n, sum(b.n)::BIGINT AS s, count(*)::INT AS w
    FROM (SELECT a.*, a.cx + dx AS bx, a.cy + dy AS "by", {neighbour_t} AS bt
          FROM cells a, {NEIGHBOUR_OFFSETS}) a
    JOIN cells b ON b.g = a.g AND b.cx = bx AND b.cy = "by" AND b.t = bt
    GROUP BY ALL),
scores AS (SELECT blocks.*, {gi_star_sql()} AS z FROM blocks JOIN stats USING (g)),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY g ORDER BY z DESC, cx, cy, t) - 1)::INT AS rank,
           cy * 1e-2 + 40.5e0 AS lat, cx * 1e-2 - 74.25e0 AS lon
    FROM scores WHERE z IS NOT NULL)"""


def join_cube_sql(
    width: str = "1e-2", height: str = "1e-2", shape: Sequence[int] = (55, 40)
) -> str:
    """Build CTEs for the grid ``rectangles`` and their pickup ``counts``, boundaries included."""
    return f"""rectangles AS (
    SELECT cx::INT AS cx, cy::INT AS cy,
           -74.25e0 + {width} * cx AS x1, -74.25e0 + {width} * (cx + 1) AS x2,
           40.5e0 + {height} * cy AS y1, 40.5e0 + {height} * (cy + 1) AS y2
    FROM range({shape[0]}) x(cx), range({shape[1]}) y(cy)),
counts AS (
    SELECT 0 AS g, r.cx, r.cy, t, count(*) AS n
    FROM pickups JOIN rectangles r ON {CONTAINS_POINT} GROUP BY ALL)"""


NEIGHBOUR_OFFSETS = "range(-1, 2) x(dx), range(-1, 2) y(dy), range(-1, 2) z(dt)"
DISTINCT_GROUPS = "SELECT DISTINCT g FROM counts"
FIRST_DATE = "DATE '2015-01-01'"
DAY_OF_QUARTER = f"(ts::DATE - {FIRST_DATE})"
IS_VALID_RECTANGLE = "isfinite(x1) AND isfinite(x2) AND isfinite(y1) AND isfinite(y2) AND x1 <= x2 AND y1 <= y2"
CONTAINS_POINT = "lon BETWEEN x1 AND x2 AND lat BETWEEN y1 AND y2"

RECORDS = f"records AS ({parse_trips_sql('trips')})"
POINTS = f"""{RECORDS},
points AS (SELECT * FROM records WHERE ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL)"""
PICKUPS = f"{POINTS},\npickups AS ({bin_points_sql('points')})"
STREET_PICKUPS = f"{POINTS},\npickups AS ({bin_points_sql('points', '1e-3')})"
CUBE = f"{PICKUPS},\n{counts()}"
SCORES = f"{CUBE},\n{scores_sql()}"
QUARTER_CUBE = f"{PICKUPS},\n{counts(DAY_OF_QUARTER, steps=(0, 89))}"
QUARTER_SCORES = f"{QUARTER_CUBE},\n{scores_sql((0, 89))}"
VALID_ZONES = f"valid_zones AS (SELECT * FROM zones WHERE {IS_VALID_RECTANGLE})"

VALID_GRIDS = f"""grids AS (
    SELECT *, ceil((x2 - x1) / cell_size)::INT AS nx, ceil((y2 - y1) / cell_size)::INT AS ny
    FROM study_grids
    WHERE {IS_VALID_RECTANGLE} AND x1 < x2 AND y1 < y2 AND isfinite(cell_size) AND cell_size > 0)"""

JOIN_CUBE = f"{PICKUPS},\n{join_cube_sql()}"

LATEST_FIXES = f"""newest AS (
    SELECT * FROM ({parse_trips_sql("trip_fixes")})
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY issued_at DESC NULLS LAST, fix_id DESC) = 1)"""

CORRECTED_PICKUPS = f"""{PICKUPS},
{LATEST_FIXES},
fixed_points AS (
    SELECT ts, lon, lat FROM points ANTI JOIN newest USING (trip_id)
    UNION ALL SELECT ts, lon, lat FROM newest WHERE NOT voided),
fixed_pickups AS ({bin_points_sql("fixed_points")})"""
