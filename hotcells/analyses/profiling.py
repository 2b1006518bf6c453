"""Data profiling: quality checks, summary statistics and sketch-based estimates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.clock import epoch_second
from hotcells.functions.parsing import parse_code, parse_number
from hotcells.grid import CITY_GRID, STUDY_AREA, Envelope, Grid
from hotcells.operators.columns import with_expensive_columns, with_summary
from hotcells.operators.cube import assign_cells, moments, totals
from hotcells.operators.neighbourhood import neighbourhood_sums
from hotcells.operators.points import parse_points, filter_to_area
from hotcells.runtime import checkpoint

SECONDS_PER_UNIT = {"day": 86_400, "hour": 3_600, "minute": 60}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def build_quality_report(
    trips: DataFrame, area: Envelope = STUDY_AREA, late_hours: int = 24
) -> DataFrame:
    """Count malformed, out-of-bounds, late and duplicate records per vendor and received date."""
    group_keys = {
        "vendor": parse_code("vendor_id"),
        "received_date": F.expr("date(received_at)"),
    }
    records = trips.withColumns(group_keys)
    has_position = F.expr("lon IS NOT NULL AND lat IS NOT NULL")
    is_outside = has_position & ~area.contains()
    checks = {
        "bad_time": F.expr("ts IS NULL"),
        "bad_position": ~has_position,
        "outside": is_outside,
        "zero_position": F.expr("lon = 0 AND lat = 0"),
        "swapped": is_outside & area.contains(lon="lat", lat="lon"),
        "late": F.expr(f"received_at > ts + INTERVAL {late_hours:d} HOURS"),
        "future": F.expr("received_at < ts"),
    }
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in checks.items()
    )
    report = (
        parse_points(records)
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS records"), *failure_counts)
    )
    # Count the IDs that occur once to avoid a join back, which a heavily duplicated ID would skew.
    unique_counts = (
        records.groupBy("trip_id")
        .agg(
            F.expr("count(*) AS copies"), *(F.max(key).alias(key) for key in group_keys)
        )
        .where("copies = 1")
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS sent_once"))
    )
    return with_summary(report, unique_counts, list(group_keys)).selectExpr(
        *report.columns, "records - coalesce(sent_once, 0) AS repeated"
    )


def compute_cube_stats(cube: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return one row with the cube's size, totals, candidate cell count, mean and dispersion."""
    lattice = grid.lattice
    candidate_count = neighbourhood_sums(cube, lattice).selectExpr(
        "count(*) AS candidates"
    )
    stats = with_summary(
        with_summary(totals(cube), candidate_count), moments(cube, lattice)
    )
    return stats.selectExpr(
        f"{grid.nx} AS nx", f"{grid.ny} AS ny", f"{lattice.size_sql} AS cells", "*"
    )


def estimate_occupied_cells(
    points: DataFrame, area: Envelope = STUDY_AREA, decimals: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Estimate the number of occupied cells for each cell size (10^-decimals) and time unit.

    All resolutions are sketched in one pass, and only the HyperLogLog sketches are shuffled.
    """
    square_hashes = {
        f"square_{precision}": F.xxhash64(
            *Grid(area, 1 / 10**precision).square_of().values()
        )
        for precision in decimals
    }
    hashed_points = filter_to_area(points, area).withColumns(
        {**square_hashes, "second": epoch_second("ts")}
    )
    estimate_exprs = []
    for precision in decimals:
        for unit, unit_seconds in SECONDS_PER_UNIT.items():
            cell_hash = f"xxhash64(square_{precision}, floor(second / {unit_seconds}))"
            cardinality = (
                f"hll_sketch_estimate(hll_sketch_agg({cell_hash}, {SKETCH_BITS}))"
            )
            estimate_exprs.append(
                f"struct({precision}, '{unit}', count(*), {cardinality})"
            )
    return hashed_points.selectExpr(
        f"array({', '.join(estimate_exprs)}) AS estimates"
    ).selectExpr("inline(estimates) AS (decimals, time_unit, pickups, occupied)")


def estimate_fare_quantiles(
    points: DataFrame, grid: Grid = CITY_GRID, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the valid fare count and approximate quantiles ``p<percent>`` per grid square."""
    probabilities = [percent / 100 for percent in percentiles]
    return (
        with_expensive_columns(
            assign_cells(points, grid.flat), fare=parse_number("fare_amount")
        )
        .where("fare IS NOT NULL")
        .groupBy("cx", "cy")
        .agg(
            F.expr("count(*) AS n"),
            F.percentile_approx("fare", probabilities, QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "cx",
            "cy",
            "n",
            *(f"q[{i}] AS p{percent}" for i, percent in enumerate(percentiles)),
        )
    )


def find_frequent_positions(points: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all exact positions with at least ``min_share`` of the points, and none below half that.

    Uses lossy counting (Manku and Motwani, VLDB 2002). Each batch emits only the positions that
    exceed ``min_share / 4`` of its rows and counts the remainder under a null position. This keeps
    the long tail of rare positions out of the shuffle, and ``n_estimate`` undercounts by at most
    ``min_share / 4`` of all points.
    """
    error_bound = min_share / 4
    schema = pa.schema({"lon": pa.float64(), "lat": pa.float64(), "n": pa.int64()})

    def count_batch_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["lon", "lat"], use_threads=False)
            counts = grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "n"}
            )
            frequent = counts.filter(pc.field("n") > error_bound * batch.num_rows).cast(
                schema
            )
            pruned_count = batch.num_rows - pc.sum(frequent["n"], min_count=0).as_py()
            yield from frequent.to_batches()
            yield pa.RecordBatch.from_pylist([{"n": pruned_count}], schema)

    # Adding zero normalises -0.0 to 0.0.
    positions = points.selectExpr("lon + 0D AS lon", "lat + 0D AS lat")
    partial_counts = positions.mapInArrow(
        count_batch_positions, "lon double, lat double, n long"
    )
    estimates = checkpoint(
        partial_counts.groupBy("lon", "lat").agg(F.expr("sum(n) AS n_estimate"))
    )
    threshold = estimates.select(
        F.sum("n_estimate") * (min_share - 1.5 * error_bound)
    ).scalar()
    return estimates.where("lon IS NOT NULL").where(F.col("n_estimate") >= threshold)
