"""Tests for mapping coordinates and timestamps to grid cells by binning and by spatial join."""

from __future__ import annotations

import math
from datetime import date

import pytest

from hotcells.grid import CITY_GRID, HOUR_OF_WEEK, STREET_GRID, Envelope, Grid, Period
from hotcells.operators.cube import all_cells, assign_cells, count_cells, time_slice
from hotcells.operators.grid_join import reconciled_cube
from tests.samples import parse_datetime, create_df, collect_sorted_rows

POINT_SCHEMA = "ts timestamp_ntz, lon double, lat double"


def test_grid_dimensions():
    assert (CITY_GRID.nx, CITY_GRID.ny, CITY_GRID.lattice.size) == (55, 40, 68_200)
    assert (STREET_GRID.nx, STREET_GRID.ny) == (550, 400)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Envelope(1, 0, 0, 1),
        lambda: Envelope(0, math.nan, 0, 1),
        lambda: Grid(step=0),
        lambda: Grid(Envelope(0, 0, 0, 1)),
        lambda: Period(date(2015, 2, 1), date(2015, 1, 1)),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()


def test_cell_assignment_on_boundaries_and_grid_lines(spark):
    cases = [
        ((-73.985, 40.755), (26, 25), 1),
        ((-74.25, 40.5), (0, 0), 1),
        ((-73.7, 40.9), (54, 39), 1),
        ((-74.0, 40.75), (25, 25), 4),
        ((-74.24, 40.51), (1, 0), 4),
        ((-74.23, 40.52), (1, 2), 4),
        ((-73.98, 40.755), (26, 25), 2),
        ((-74.250001, 40.7), None, 0),
        ((0.0, 0.0), None, 0),
        ((math.nan, 40.7), None, 0),
    ]
    points = [
        (parse_datetime(f"2015-01-{day:02}"), *case[0])
        for day, case in enumerate(cases, 1)
    ]
    cube = reconciled_cube(create_df(spark, points, POINT_SCHEMA)).collect()
    for day, (_, expected_cell, expected_matches) in enumerate(cases, 1):
        cells = [cell for cell in cube if cell.t == day]
        assert [(c.cx, c.cy) for c in cells if c.n_binned] == (
            [expected_cell] if expected_cell else []
        )
        assert sum(cell.n_joined for cell in cells) == expected_matches


def test_upper_boundary_is_assigned_to_last_cell(spark):
    points = create_df(
        spark, [(parse_datetime("2015-01-01"), 10.0, 10.0)], POINT_SCHEMA
    )
    assert collect_sorted_rows(
        assign_cells(points, Grid(Envelope(0, 10, 0, 10), 1)), "cx", "cy"
    ) == [(9, 9)]


def test_time_axes(spark):
    timestamps = [
        "2014-12-31 23:59:59",
        "2015-01-05 00:00:00",
        "2015-02-05 07:00:00",
        "2015-02-08 23:00:00",
    ]
    points = create_df(
        spark,
        [(parse_datetime(ts), -73.985, 40.755) for ts in timestamps],
        POINT_SCHEMA,
    )
    period = Period(date(2015, 1, 1), date(2015, 2, 7))

    def count_by_time_step(grid):
        return dict(collect_sorted_rows(count_cells(points, grid), "t", "n"))

    assert count_by_time_step(CITY_GRID) == {5: 2, 8: 1, 31: 1}
    assert count_by_time_step(CITY_GRID.over(HOUR_OF_WEEK)) == {
        0: 1,
        71: 1,
        79: 1,
        167: 1,
    }
    assert count_by_time_step(CITY_GRID.over(period.daily)) == {4: 1, 35: 1}
    assert count_by_time_step(CITY_GRID.over(period.hourly)) == {96: 1, 847: 1}


def test_single_day_join_matches_filtered_full_cube(spark):
    points = create_df(
        spark,
        [(parse_datetime(f"2015-01-0{day}"), -74.0, 40.75) for day in (1, 2, 2)],
        POINT_SCHEMA,
    )
    single_day_cube = reconciled_cube(time_slice(points, [2]))
    assert (
        collect_sorted_rows(single_day_cube)
        == collect_sorted_rows(reconciled_cube(points).where("t = 2"))
        != []
    )


def test_cell_ids_are_sequential_in_key_order(spark):
    lattice = Grid(step=0.2).lattice
    cells = collect_sorted_rows(
        all_cells(spark, lattice).withColumn("id", lattice.cell_id())
    )
    assert [cell[-1] for cell in cells] == list(range(lattice.size))
    assert (cells[0], cells[-1]) == ((0, 0, 1, 0), (2, 1, 31, 185))
