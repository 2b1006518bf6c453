"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hotcells.lattice import Axis, Lattice

TRIP_SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime string, pickup_longitude string, pickup_latitude string,"
    " received_at timestamp_ntz"
)
FIX_SCHEMA = (
    "fix_id bigint, trip_id bigint, issued_at timestamp_ntz, voided boolean,"
    " tpep_pickup_datetime string, pickup_longitude string, pickup_latitude string"
)

# Coordinates inside city grid cells (26, 25), (46, 14) and (5, 5), respectively.
MIDTOWN = ("-73.985", "40.755")
AIRPORT = ("-73.785", "40.645")
SUBURB = ("-74.195", "40.555")


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from the part files of a text output, in filename order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    trip_id: int, time: str | None, place: tuple = MIDTOWN, received: str = "2015-04-01"
) -> tuple:
    return (trip_id, time, *place, parse_datetime(received))


def make_fix(
    fix_id: int,
    trip_id: int,
    issued_at: str | None,
    time: str | None,
    place: tuple = MIDTOWN,
) -> tuple:
    """Build a correction record, which voids the trip if ``time`` is ``None``."""
    return (
        fix_id,
        trip_id,
        issued_at and parse_datetime(issued_at),
        time is None,
        time,
        *place,
    )


def make_lattice(shape: tuple[int, ...], cyclic_time: bool = False) -> Lattice:
    names = ("cx", "cy", "t")
    return Lattice(
        tuple(
            Axis(n, size, wraps=cyclic_time and n == "t")
            for n, size in zip(names, shape)
        )
    )


def array_to_cube(spark: SparkSession, counts: np.ndarray) -> DataFrame:
    """Convert an array's non-zero entries to a cube, using :func:`make_lattice` for the axes."""
    schema = (
        "".join(f"{key} int, " for key in make_lattice(counts.shape).keys) + "n bigint"
    )
    return create_df(
        spark, ((*cell, counts[tuple(cell)]) for cell in np.argwhere(counts)), schema
    )


def collect_as_array(
    table: pa.Table | DataFrame, value_col: str, lattice: Lattice, fill_value: float = 0
) -> np.ndarray:
    """Collect a column into a dense array over the lattice. Expects one row per cell."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    values = np.full([axis.size for axis in lattice.axes], fill_value)
    indices = tuple(table[axis.name].to_numpy() - axis.first for axis in lattice.axes)
    values[indices] = table[value_col].to_numpy()
    return values


def generate_skewed_counts(
    shape: tuple[int, ...], seed: int, occupied: float = 0.3
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.geometric(0.2, shape) * (rng.random(shape) < occupied)
