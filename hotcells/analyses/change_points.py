"""Detect change points in each square's demand by optimal partitioning (Jackson et al., 2005)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hotcells.grid import CITY_GRID, Grid, Period
from hotcells.operators.batches import rebatch_by_group
from hotcells.operators.cube import build_cube

SEGMENT_SCHEMA = "cx int, cy int, first long, last long, n long, expected double"


def detect_demand_change_points(
    points: DataFrame, period: Period, grid: Grid = CITY_GRID
) -> DataFrame:
    """Return the date segments of constant demand ``level`` for each square with pickups.

    A square's expected count is its usual share for that weekday times the date's total pickups.
    The level is observed pickups ``n`` divided by ``expected``. Segments maximise the Poisson
    log-likelihood, with a penalty of ``2 * log(days)`` per segment.
    """
    cube = build_cube(points, grid.over(period.daily))
    days = period.days
    totals_by_day = dict(cube.groupBy("t").sum("n").collect())
    totals = np.array([totals_by_day.get(day, 0) for day in range(days)], float)
    same_weekday = np.subtract.outer(np.arange(days), np.arange(days)) % 7 == 0
    # Row d is the expected distribution of a pickup on date d over dates with the same weekday.
    weights = same_weekday * totals / np.maximum(same_weekday @ totals, 1)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, squares in rebatch_by_group(batches, ["cx", "cy"]):
            counts = np.zeros((squares[-1] + 1, days), np.int64)
            counts[squares, table["t"].to_numpy()] = table["n"].to_numpy()
            cum_observed, cum_expected = (
                np.pad(x.cumsum(1), ((0, 0), (1, 0)))
                for x in (counts, counts @ weights)
            )
            square, start, end = _find_optimal_segments(
                cum_observed, cum_expected, penalty=2 * math.log(days)
            )
            sums = (
                cumsum[square, end] - cumsum[square, start]
                for cumsum in (cum_observed, cum_expected)
            )
            coords = table.select(["cx", "cy"]).take(np.searchsorted(squares, square))
            names = [field.split()[0] for field in SEGMENT_SCHEMA.split(",")]
            yield from pa.table(
                [*coords.columns, start, end - 1, *sums], names=names
            ).to_batches()

    segments = (
        cube.repartition("cx", "cy")
        .sortWithinPartitions("cx", "cy")
        .mapInArrow(segment_batches, SEGMENT_SCHEMA)
    )
    dates = (
        period.date_at(bound).alias(f"{bound}_date") for bound in ("first", "last")
    )
    return segments.select("cx", "cy", *dates, "n", "expected").selectExpr(
        "*", "n / expected AS level"
    )


def _find_optimal_segments(
    cum_observed: np.ndarray, cum_expected: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each segment's row, start and exclusive end, given cumulative sums starting at 0."""
    min_cost = np.zeros(cum_observed.shape)
    starts = np.zeros(cum_observed.shape, np.int64)
    for end in range(1, cum_observed.shape[1]):
        n, expected = (
            cumsum[:, end, None] - cumsum[:, :end]
            for cumsum in (cum_observed, cum_expected)
        )
        levels = np.divide(n, expected, out=np.ones(n.shape), where=n > 0)
        costs = min_cost[:, :end] + penalty - n * np.log(levels)
        min_cost[:, end], starts[:, end] = costs.min(axis=1), costs.argmin(axis=1)
    rows = np.arange(len(cum_observed))
    ends = np.full(len(cum_observed), cum_observed.shape[1] - 1)
    segments = []
    while len(rows):
        segment_starts = starts[rows, ends]
        segments.append((rows, segment_starts, ends))
        rows = rows[segment_starts > 0]
        ends = segment_starts[segment_starts > 0]
    return np.hstack(segments)
