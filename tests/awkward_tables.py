"""Small versions of the standard tables, populated with edge cases.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import parse_datetime

TAXI_STAND = ("-73.944617", "40.734283")

EDGE_CASE_TIMESTAMPS = [
    *(None, "", "unknown", "2015-01-32 10:00:00", "2015-02-29", "2015-01-01 24:00:00"),
    *(
        "2015-01-01 10:00:00 junk",
        "2015-01-01T10:00:00",
        "2015-01-01 10:00",
        "2015-01-01 1:2:3.5",
    ),
    *(" 2015-1-1 1:2:3 ", "2015-01-31", "2015-03-08 02:30:00", "2015-03-08 03:30:20"),
    *(
        "2015-03-08 01:59:40",
        "2015-03-08 02:00:10",
        "2014-12-31 23:59:59",
        "2015-03-31 23:59:59",
    ),
    *(
        "2015-01-31 23:59:30",
        "2015-02-01 00:00:30",
        "2015-02-01 00:00:31",
        "2015-04-01 00:00:00",
    ),
    *(
        "2015-11-01 01:30:00",
        "1969-12-31 23:59:59",
        "1500-03-01 12:00:00",
        "9999-12-31 23:59:59",
    ),
]
EDGE_CASE_POSITIONS = [
    *(("-74.25", "40.5"), ("-73.7", "40.9"), ("-74.25", "40.9"), ("-74.0", "40.75")),
    *(
        ("-74.24", "40.51"),
        ("-74.23", "40.52"),
        ("-73.98", "40.755"),
        ("-73.98", "40.77"),
    ),
    *(
        ("-74.250001", "40.7"),
        ("0", "0"),
        ("-0.0", "0e0"),
        ("40.75", "-73.98"),
        ("180", "90"),
    ),
    *(
        ("-741.9", "40.7"),
        ("1e300", "-1e300"),
        (" -7.3985E+01 ", "+40.755"),
        ("-74.", "40.625"),
    ),
    *(
        ("NaN", "40.7"),
        (" NaN ", "NaN"),
        ("NaN", "x"),
        ("nan", "40.7"),
        ("Infinity", "40.7"),
    ),
    *(
        (None, "40.7"),
        ("", ""),
        ("-73,98", "40,75"),
        ("-73.98d", "40.75"),
        ("1e999", "40.7"),
    ),
    *(
        ("\t-73.98", "40.75"),
        ("-73.98\n", "40.75"),
        ('-73.98"', "40.75\\"),
        ("-74.0625", "40.6875"),
    ),
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "n/a",
    "5,25",
    "0",
    "-4.75",
    "1.005",
    "-2.675",
    " 12.5 ",
    "1e3",
    "1400.75",
]
PAYMENT_TYPES = ["card"] * 8 + [
    "CARD",
    "Card ",
    "cash",
    " Cash",
    "dispute",
    "",
    " ",
    None,
    "unknown",
]


def write(output_dir: Path, empty: bool = False) -> str:
    """Write all tables as Parquet (schema only if ``empty``) and return the output directory."""
    rng = random.Random(7)
    tables = {
        "trips": _trips(rng),
        "trip_fixes": _fixes(rng),
        "trip_lines": _make_lines(),
        "zones": _zones(),
        "districts": _make_districts(),
        "search_windows": _make_windows(),
        "study_grids": _make_grids(),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp in Q1 2015, skewed towards a single two-hour window."""
    if rng.random() < 0.4:
        return parse_datetime("2015-01-30 23:00:00") + timedelta(
            seconds=30 * rng.randrange(240)
        )
    return parse_datetime("2015-01-01") + timedelta(seconds=rng.randrange(90 * 86_400))


def _random_position(rng: random.Random) -> tuple[str, str]:
    if rng.random() < 1 / 3:
        return TAXI_STAND
    stddev = rng.choice([0.002, 0.01, 0.15])
    return f"{rng.gauss(-73.99, stddev):.6f}", f"{rng.gauss(40.74, stddev):.6f}"


def _trips(rng: random.Random) -> pa.Table:
    def random_amount() -> str | None:
        return (
            rng.choice(EDGE_CASE_AMOUNTS)
            if rng.random() < 0.2
            else f"{rng.randrange(4, 80) / 2}"
        )

    def record(trip_id: int, **overrides: object) -> dict:
        pickup_time, (lon, lat) = _random_timestamp(rng), _random_position(rng)
        dropoff_lon, dropoff_lat = (
            rng.choice(EDGE_CASE_POSITIONS)
            if rng.random() < 0.1
            else _random_position(rng)
        )
        delay_seconds = rng.choice(
            [600] * 12 + [-1, 0, 40_000, 86_400, 86_401, 900_000]
        )
        return {
            "trip_id": trip_id,
            "vendor_id": rng.choice(["1", "1", "2", " 1", "", None]),
            "tpep_pickup_datetime": str(pickup_time),
            "tpep_dropoff_datetime": rng.choice(
                [str(pickup_time + timedelta(minutes=20))] * 9 + ["?"]
            ),
            "trip_distance": random_amount(),
            "pickup_longitude": lon,
            "pickup_latitude": lat,
            "dropoff_longitude": dropoff_lon,
            "dropoff_latitude": dropoff_lat,
            "payment_type": rng.choice(PAYMENT_TYPES),
            "fare_amount": random_amount(),
            "tip_amount": random_amount(),
            "total_amount": random_amount(),
            "remarks": rng.choice(
                [None] * 20 + ['a, "b"\nc', " ñ ケ \\", "long, " * 5_000]
            ),
            "received_at": pickup_time + timedelta(seconds=delay_seconds),
            **overrides,
        }

    rows = [record(trip_id) for trip_id in range(900)]
    for trip_id, pickup_time in enumerate(EDGE_CASE_TIMESTAMPS, 1_000):
        pickup_coords = {
            "pickup_longitude": TAXI_STAND[0],
            "pickup_latitude": TAXI_STAND[1],
        }
        received_at = parse_datetime("2015-03-08 04:00:00")
        rows.append(
            record(
                trip_id,
                tpep_pickup_datetime=pickup_time,
                received_at=received_at,
                **pickup_coords,
            )
        )
    for trip_id, (lon, lat) in enumerate(EDGE_CASE_POSITIONS, 2_000):
        rows.append(record(trip_id, pickup_longitude=lon, pickup_latitude=lat))
    exact_duplicates = rows[:20] + [rows[3]] * 150
    conflicting_duplicates = [
        {**row, "pickup_latitude": "40.7345"} for row in rows[10:60]
    ]
    hot_key_rows = [record(-5) for _ in range(100)]
    return pa.Table.from_pylist(
        rows + exact_duplicates + conflicting_duplicates + hot_key_rows
    )


def _fixes(rng: random.Random) -> pa.Table:
    rows = []
    for fix_id in range(150):
        lon, lat = (
            rng.choice(EDGE_CASE_POSITIONS)
            if rng.random() < 0.2
            else _random_position(rng)
        )
        rows.append(
            {
                "fix_id": fix_id,
                "trip_id": rng.choice(
                    [rng.randrange(-10, 60), 1_000 + rng.randrange(5)]
                ),
                "issued_at": rng.choice(
                    [
                        None,
                        parse_datetime("2015-04-01"),
                        parse_datetime("2015-04-02"),
                        _random_timestamp(rng),
                    ]
                ),
                "voided": rng.random() < 0.3,
                "tpep_pickup_datetime": rng.choice(
                    [str(_random_timestamp(rng))] * 99 + EDGE_CASE_TIMESTAMPS
                ),
                "pickup_longitude": lon,
                "pickup_latitude": lat,
            }
        )
    return pa.Table.from_pylist(rows + rows[:10])


def _make_lines() -> pa.Table:
    header = "tpep_pickup_datetime,pickup_longitude,pickup_latitude"
    valid_line = "2015-01-05 10:00:00,-73.985,40.755"
    files = [
        [
            header,
            valid_line,
            valid_line,
            None,
            "",
            "   ",
            header,
            f"{valid_line},surplus",
            "2015-01-05",
            ",,",
            "x",
        ],
        [
            '\ufeff"remarks", Pickup_Latitude ,"PICKUP_LONGITUDE",tpep_pickup_datetime',
            '"a, ""b"", c",40.755,"-73.985"," 2015-1-5 "',
            ",40.755,NaN,2015-03-08 02:30:00",
            f'"{'say ""hi"", ' * 20_000}",40.7,-74,2015-01-06 01:02:03',
        ],
        [f"\ufeff{header},pickup_longitude", f"{valid_line},0"],
        ["tpep_pickup_datetime,pickup_longitude", valid_line],
        [valid_line, valid_line, "2015-01-06 10:00:00,-73.985,40.755"],
        [None, valid_line],
        [header],
    ]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]
    return pa.Table.from_pylist(
        [*rows, {"file_id": 99, "line_no": 2, "line_text": header}]
    )


def _make_rectangles() -> list[dict]:
    lon, lat = map(float, TAXI_STAND)
    bounds = [
        *(
            (-74.25, 40.5, -73.7, 40.9),
            (-100.0, -90.0, 180.0, 90.0),
            (-1e308, -1e308, 1e308, -1e3),
        ),
        *(
            (-74.0, 40.75, -73.98, 40.77),
            (-74.0, 40.75, -73.98, 40.77),
            (-74.02, 40.73, -74.0, 40.75),
        ),
        *((lon, lat, lon, lat), (lon, 40.7, lon, 40.8), (-73.95, 40.73, lon, 40.74)),
        *(
            (-73.9905, 40.739, -73.9895, 40.741),
            (0.0, 0.0, 0.0, 0.0),
            (10.0, 10.0, 11.0, 11.0),
        ),
        *(
            (None, 40.5, -73.7, 40.9),
            (-74.25, 40.5, math.nan, 40.9),
            (-math.inf, 40.5, -73.7, 40.9),
        ),
        *((-73.7, 40.5, -74.25, 40.9), (-74.25, 40.9, -73.7, 40.5)),
    ]
    return [dict(zip(("x1", "y1", "x2", "y2"), row)) for row in bounds]


def _zones() -> pa.Table:
    kinds = ["site", None, " kerb "]
    return pa.Table.from_pylist(
        [
            {
                "zone_id": 50 - index,
                "zone_name": "ñ",
                "zone_kind": kinds[index % 3],
                **bounds,
            }
            for index, bounds in enumerate(_make_rectangles())
        ]
    )


def _make_windows() -> pa.Table:
    time_ranges = [
        *(
            (None, None),
            (None, "2015-01-31"),
            ("2015-01-31", None),
            ("2015-01-31", "2015-01-31"),
        ),
        *(("2015-01-30 23:10:00", "2015-01-30 23:20:00"), ("2015-02-01", "2015-01-01")),
        ("2015-01-30 23:10:00.5", "2015-01-30 23:40:00.5"),
        ("2015-03-08 02:00:00", "2015-03-08 03:00:00"),
        ("2015-01-30 23:10:30", "2015-03-08 02:30:00"),
        ("1969-12-31 23:59:58.5", "2015-01-31 00:20:00.000001"),
    ]
    rows = [
        {
            **bounds,
            "from_ts": start and parse_datetime(start),
            "to_ts": end and parse_datetime(end),
        }
        for bounds in _make_rectangles()
        for start, end in time_ranges
    ]
    return pa.Table.from_pylist(
        [{"window_id": window_id, **row} for window_id, row in enumerate(rows)]
    )


def _make_districts() -> pa.Table:
    angles = [2 * math.pi * step / 600 for step in range(600)]
    radii = [0.03 + 0.02 * math.sin(17 * angle) for angle in angles]
    rings = [
        [
            (-74.0, 40.75),
            (-73.98, 40.75),
            (-73.98, 40.77),
            (-74.0, 40.77),
            (-74.0, 40.75),
        ],
        [(-74.0, 40.75), (-74.0, 40.625), (-74.0, 40.625), (-74.125, 40.625)],
        [
            (-73.99 + r * math.cos(a), 40.74 + r * math.sin(a))
            for r, a in zip(radii, angles)
        ],
        [(-74.05, 40.7), (-73.9, 40.78), (-73.9, 40.7), (-74.05, 40.78)],
        [(-180.0, -90.0), (180.0, -90.0), (180.0, 90.0), (-180.0, 90.0)],
        [(-74.25, 40.5), (-74.25, 40.9), (-74.25, 40.5)],
        [(-73.7, 40.9)] * 3,
        [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0)],
        [(-74.0, 40.75), (-73.9, None), (-73.9, 40.8)],
        [(-74.0, 40.75), (math.nan, 40.7), (-73.9, 40.8)],
        [(-74.0, 40.75), None, (-73.9, 40.8), (-73.9, 40.7)],
        [(-74.0, 40.75), (-73.9, 40.8)],
        [],
        None,
    ]
    vertex_type = pa.struct({"x": pa.float64(), "y": pa.float64()})
    return pa.table(
        {
            "district_id": range(len(rings)),
            "ring": pa.array(rings, pa.list_(vertex_type)),
        }
    )


def _make_grids() -> pa.Table:
    grid_configs = [
        *(
            (-74.25, -73.7, 40.5, 40.9, 0.01, None),
            (-74.25, -74.0, 40.5, 40.75, 0.03125, 400),
        ),
        *((-74.0, -73.98, 40.75, 40.77, 0.05, 50), (-1.0, 0.0, -1.0, 0.0, 0.025, 30)),
        *((-70.5, -70.0, 43.0, 43.5, 0.05, 10), (-74.25, -73.7, 40.5, 40.9, 0.1, 0)),
        *((-73.7, -74.25, 40.5, 40.9, 0.01, 5), (-74.25, -73.7, 40.5, 40.9, 0.0, 5)),
        *(
            (-74.25, -73.7, None, 40.9, 0.01, 5),
            (-74.25, -73.7, 40.5, 40.9, math.nan, 5),
        ),
    ]
    columns = ("x1", "x2", "y1", "y2", "cell_size", "top_k")
    return pa.Table.from_pylist(
        [
            {"grid_id": grid_id, **dict(zip(columns, row))}
            for grid_id, row in enumerate(grid_configs)
        ]
    )
