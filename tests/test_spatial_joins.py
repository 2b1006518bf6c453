"""Tests for point-in-box and point-in-polygon joins across join strategies."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from hotcells.grid import Grid
from hotcells.operators.box_join import BoxJoin, Span, spatial_spans
from hotcells.operators.grid_join import MAX_BYTES_PER_RECTANGLE, rectangle_join
from hotcells.operators.lookup import broadcast_if_small, make_id_filter
from hotcells.operators.polygons import points_in_polygons, adjacent_polygons, with_area
from tests.samples import create_df, collect_sorted_rows

BOX_SCHEMA = "box int, x1 double, y1 double, x2 double, y2 double"
RING_SCHEMA = "shape int, ring array<struct<x: double, y: double>>"
BROADCAST_THRESHOLDS = {"broadcast": 2**26, "mixed": 20_000, "shuffle": 0}

RNG = random.Random(1)
POINTS = [(RNG.randrange(-40, 40) / 4, RNG.randrange(-40, 40) / 4) for _ in range(300)]
POINTS += [(1.0, 1.0)] * 150 + [(1e300, -1e300), (500.0, 500.0)]
BOXES = [
    (
        box_id,
        x,
        y,
        x + RNG.choice([0, 0.001, 0.25, 1, 1, 1, 30]),
        y + RNG.choice([0, 1, 1, 2]),
    )
    for box_id, (x, y) in enumerate(POINTS[:150])
] + [(-1, -180.0, -90.0, 180.0, 90.0), (-2, 0.0, -math.inf, math.inf, 0.0)]


def find_containing_boxes(x, y):
    return [box for box, x1, y1, x2, y2 in BOXES if x1 <= x <= x2 and y1 <= y <= y2]


@pytest.mark.parametrize(
    ("way", "tile"),
    [
        *((strategy, None) for strategy in BROADCAST_THRESHOLDS),
        ("broadcast", 1e-6),
        ("shuffle", 1e3),
    ],
)
def test_pairs_match_nested_loop_join(spark, way, tile):
    join = BoxJoin(
        create_df(spark, BOXES, BOX_SCHEMA),
        spatial_spans(tile),
        broadcast_limit=BROADCAST_THRESHOLDS[way],
    )
    assert bool(join.broadcast_tiers) == (way != "shuffle")
    assert bool(join.shuffled_tiers) == (way != "broadcast")
    actual = Counter()
    for row in join.pairs(
        create_df(spark, POINTS, "lon double, lat double"), keep_points=True
    ).collect():
        actual[row.lon, row.lat, row.box] += row.copies
    assert actual == Counter(
        (x, y, box) for x, y in POINTS for box in [*find_containing_boxes(x, y), None]
    )


@pytest.mark.parametrize("way", BROADCAST_THRESHOLDS)
def test_first_match_keeps_every_point(spark, way):
    join = BoxJoin(
        create_df(spark, BOXES, BOX_SCHEMA),
        spatial_spans(),
        broadcast_limit=BROADCAST_THRESHOLDS[way],
    )
    joined_df = join.first_match(
        create_df(spark, POINTS, "lon double, lat double"), ["box"]
    )
    assert collect_sorted_rows(
        joined_df, "lon", "lat", "matches", "first.box"
    ) == sorted(
        (
            x,
            y,
            len(find_containing_boxes(x, y)),
            min(find_containing_boxes(x, y), default=None),
        )
        for x, y in POINTS
    )


def test_spatiotemporal_join_uses_separate_time_scale(spark):
    intervals = {
        box[0]: (box[0] * 7.0, box[0] * 7.0 + 10.0 ** (box[0] % 5)) for box in BOXES
    }
    boxes_df = create_df(
        spark,
        [(*b, *intervals[b[0]]) for b in BOXES],
        f"{BOX_SCHEMA}, t1 double, t2 double",
    )
    events = [(x, y, 3 * index) for index, (x, y) in enumerate(POINTS)]
    join = BoxJoin(
        boxes_df,
        spatial_spans(),
        [Span("second", "t1", "t2")],
        broadcast_limit=BROADCAST_THRESHOLDS["mixed"],
    )
    pairs_df = join.pairs(
        create_df(spark, events, "lon double, lat double, second bigint")
    )
    assert collect_sorted_rows(pairs_df, "second", "box") == sorted(
        (second, box)
        for x, y, second in events
        for box in find_containing_boxes(x, y)
        if intervals[box][0] <= second <= intervals[box][1]
    )


def test_polygons_cover_interior_and_boundary_points(spark):
    concave = [(0, 0), (8, 0), (8, 8), (4, 4), (0, 8)]
    bow_tie = [(0, 0), (8, 8), (8, 0), (0, 8)]
    rings = [
        concave,
        [*concave[::-1], (0, 0), (0, 8)],
        bow_tie,
        [(1, 3), (5, 3), (1, 3)],
    ]
    bbox_points = [(x / 2, y / 2) for x in range(17) for y in range(17)]
    covered = [
        [(x, y) for x, y in bbox_points if y <= 4 + abs(x - 4)],
        [(x, y) for x, y in bbox_points if y <= 4 + abs(x - 4)],
        [(x, y) for x, y in bbox_points if abs(y - 4) <= abs(x - 4)],
        [(x, y) for x, y in bbox_points if y == 3 and 1 <= x <= 5],
    ]
    query_points = [(x / 2, y / 2) for x in range(-2, 19) for y in range(-2, 19)]
    polygons_df = create_df(spark, enumerate(rings), RING_SCHEMA)
    matched_df = points_in_polygons(
        create_df(spark, query_points, "lon double, lat double"), polygons_df, "shape"
    )
    expected = [
        (shape, *point) for shape, points in enumerate(covered) for point in points
    ]
    assert collect_sorted_rows(matched_df, "shape", "lon", "lat") == expected


def test_area_ignores_winding_order_start_vertex_and_retraced_edges(spark):
    ring = [
        (-74.013, 40.7),
        (-73.9, 40.71),
        (-73.95, 40.753),
        (-73.91, 40.8),
        (-74.02, 40.79),
    ]
    rings = [ring, ring[::-1], ring[2:] + ring[:3], ring + ring[-2::-1]]
    areas = [
        area
        for _, area in collect_sorted_rows(
            with_area(create_df(spark, enumerate(rings), RING_SCHEMA)), "shape", "area"
        )
    ]
    assert areas == [areas[0]] * 3 + [0.0]
    assert areas[0] == pytest.approx(0.008085)


def test_polygons_sharing_a_vertex_are_adjacent(spark):
    rings = [
        [(0, 0), (1, 0), (0, 1)],
        [(-0.0, 0), (-1, 0), (0, -1)],
        [(0.5, 0.5), (2, 2), (2, 1)],
    ]
    pairs_df = adjacent_polygons(
        create_df(spark, enumerate(rings), RING_SCHEMA), "shape"
    )
    assert collect_sorted_rows(pairs_df) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lookups_respect_broadcast_limit(spark, limit):
    lookup_df = create_df(spark, [(3,), (3,), (70,), (500,)], "id bigint")
    assert collect_sorted_rows(
        spark.range(100).transform(make_id_filter(lookup_df, "id", limit))
    ) == [(3,), (70,)]
    assert (broadcast_if_small(lookup_df, limit) is lookup_df) == (limit == 0)


@pytest.mark.parametrize(
    "grid", [Grid(), Grid(step=0.3, step_y=0.0007), Grid(step=5.0)]
)
def test_measured_size_of_grid_rectangles_is_within_bound(spark, grid):
    join = rectangle_join(spark, grid)
    ((tier, size),) = join._tier_sizes()
    assert (
        join.broadcast_tiers == [tier]
        and size <= grid.nx * grid.ny * MAX_BYTES_PER_RECTANGLE
    )


def test_very_fine_grid_rectangles_are_not_broadcast(spark):
    join = rectangle_join(spark, Grid(step=0.0008))
    assert (join.broadcast_tiers, join.shuffled_tiers) == ([], [(0,)])
