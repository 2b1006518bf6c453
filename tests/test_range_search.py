"""Wide searches over many different positions against a plain scan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotcells.analyses.range_search import find_nearest_points, count_points_by_window
from hotcells.operators.pyramid import TilePyramid
from hotcells.sources.tables import create_small_df
from tests.samples import collect_sorted_rows

START = np.datetime64("2015-01-01", "s")
WINDOW_SCHEMA = (
    "window_id long, x1 double, y1 double, x2 double, y2 double,"
    " from_ts timestamp_ntz, to_ts timestamp_ntz"
)


def generate_points(count):
    """Rows of lon, lat and second; a third of them stand at one position, and some are repeats."""
    points = np.random.default_rng(0).integers(0, 10_000, (count, 3))
    points[::3, :2] = 5_000
    points[:30] = points[30]
    return points


def generate_wide_boxes(count):
    """Lower and upper corners that leave up to a fifth out on each side, or nothing."""
    margins = np.random.default_rng(1).integers(-2_000, 2_000, (2, count, 3))
    return margins[0], 10_000 - margins[1]


def create_points_df(spark, points):
    columns = [
        np.arange(len(points)) % 7,
        *points[:, :2].T.astype(float),
        START + points[:, 2],
    ]
    return create_small_df(
        spark, columns, "trip_id long, lon double, lat double, ts timestamp_ntz"
    )


def create_windows_df(spark, low, high):
    corners = [*low[:, :2].T.astype(float), *high[:, :2].T.astype(float)]
    columns = [np.arange(len(low)), *corners, START + low[:, 2], START + high[:, 2]]
    return create_small_df(spark, columns, WINDOW_SCHEMA)


def seconds_in_window(points, low, high):
    return points[((low <= points) & (points < high + (1, 1, 0))).all(axis=1), 2]


def test_wide_windows_are_exact_and_meet_far_fewer_tiles_than_points(
    spark, monkeypatch
):
    points, (low, high) = generate_points(120_000), generate_wide_boxes(2_000)
    joined, children = [], TilePyramid.children

    def counted(pyramid, searches, level):
        joined.append((pairs := children(pyramid, searches, level)).count())
        return pairs

    monkeypatch.setattr(TilePyramid, "children", counted)
    rows = collect_sorted_rows(
        count_points_by_window(
            create_points_df(spark, points), create_windows_df(spark, low, high)
        )
    )
    times = (START + seconds_in_window(points, *box) for box in zip(low, high))
    assert rows == [
        (n, len(ts), ts.min().item(), ts.max().item()) for n, ts in enumerate(times)
    ]
    assert sum(joined) < sum(row[1] for row in rows) / 4


@pytest.mark.parametrize("count", [31, 700])
def test_levels_that_are_not_broadcast_give_the_same_cover(spark, count):
    points, (low, high) = generate_points(count), generate_wide_boxes(40)
    rows = create_small_df(
        spark, [*points.T, np.ones(count)], "lon int, lat int, second long, n long"
    )
    schema = "box long, x1 long, y1 long, start long, x2 long, y2 long, stop long"
    totals = np.zeros(40, int)
    boxes = create_small_df(spark, [np.arange(40), *low.T, *high.T], schema)
    for tiles in TilePyramid(rows, broadcast_limit=0).cover(boxes):
        for box, n in tiles.select("box", "n").collect():
            totals[box] += n
    assert totals.tolist() == [
        len(seconds_in_window(points, *box)) for box in zip(low, high)
    ]


def test_nearest_points_from_anywhere_and_for_any_period(spark):
    points = generate_points(20_000)
    random = np.random.default_rng(2)
    low = random.integers(-3_000, 13_000, (300, 3))
    low[:40, :2], low[40:50] = 5_000, points[30]
    high = low + np.outer(random.choice([-5, 1, 3, 100, 20_000], 300), (0, 0, 1))
    expected = []
    for number, ((x, y, start), stop) in enumerate(zip(low.tolist(), high[:, 2])):
        (rows,) = np.nonzero((start <= points[:, 2]) & (points[:, 2] < stop))
        lon, lat, second = points[rows].T
        nearest = rows[
            np.lexsort((lat, lon, rows % 7, second, (lon - x) ** 2 + (lat - y) ** 2))
        ]
        expected += [
            (number, rank, row % 7, (START + points[row, 2]).item(), *points[row, :2])
            for rank, row in enumerate(nearest[:10])
        ]
    found = find_nearest_points(
        create_points_df(spark, points), create_windows_df(spark, low, high)
    )
    assert collect_sorted_rows(found.drop("distance")) == expected


def brute_force_nearest(points, low, high):
    expected = []
    for number, ((x, y, start), stop) in enumerate(zip(low.tolist(), high[:, 2])):
        (rows,) = np.nonzero((start <= points[:, 2]) & (points[:, 2] < stop))
        lon, lat, second = points[rows].T
        d2 = (lon - float(x)) ** 2 + (lat - float(y)) ** 2
        best = np.lexsort((lat, lon, rows % 7, second, d2))[:10]
        expected += [
            (
                number,
                rank,
                row % 7,
                (START + points[row, 2]).item(),
                *points[row, :2],
                distance,
            )
            for rank, (row, distance) in enumerate(zip(rows[best], np.sqrt(d2[best])))
        ]
    return expected


def test_nearest_points_of_short_periods_meet_few_tiles_and_leave_only_their_answers(
    spark, monkeypatch, stored_tables
):
    points = generate_points(40_000)
    low = np.random.default_rng(3).integers(0, 10_000, (200, 3))
    high = low + (0, 0, 4)
    joined, children = [], TilePyramid.children

    def counted(pyramid, searches, level):
        joined.append((pairs := children(pyramid, searches, level)).count())
        return pairs

    monkeypatch.setattr(TilePyramid, "children", counted)
    found = find_nearest_points(
        create_points_df(spark, points), create_windows_df(spark, low, high)
    )
    assert collect_sorted_rows(found) == brute_force_nearest(points, low, high)
    assert sum(joined) < 50 * len(low)
    assert stored_tables() == 2


def test_nearest_points_are_exact_over_several_passes_and_crowded_blocks(
    spark, monkeypatch
):
    for name, value in {
        "BLOCK_POINTS": 16,
        "THICKENING": 6,
        "VISITS_PER_LANE": 8,
    }.items():
        monkeypatch.setattr(f"hotcells.operators.nearest.{name}", value)
    points = generate_points(2_000)
    random = np.random.default_rng(4)
    # One second fills many blocks, and the late points lie where there were none before.
    points[100:300, 2] = 4_000
    points[points[:, 2] > 8_000, 0] += 20_000
    low = random.integers(-3_000, (30_000, 13_000, 10_000), (400, 3))
    low[:40, :2], low[40:50], low[50:80, 2] = 5_000, points[30], 4_000
    # From so far away, many distances round to the same double.
    low[80:90, 0] = 2**62
    high = low + np.outer(
        random.choice([1, 30, 300, 1_500, 5_000, 20_000], 400), (0, 0, 1)
    )
    low[::5, 2], high[::7, 2] = -1, 10_000
    windows = create_windows_df(spark, low, high).withColumns(
        {
            "from_ts": F.expr("IF(window_id % 5 = 0, NULL, from_ts)"),
            "to_ts": F.expr("IF(window_id % 7 = 0, NULL, to_ts)"),
        }
    )
    found = find_nearest_points(create_points_df(spark, points), windows)
    assert collect_sorted_rows(found) == brute_force_nearest(points, low, high)
