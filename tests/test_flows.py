"""Brute-force checks of through traffic, flow communities, cab repositioning and change points."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import permutations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hotcells.analyses import traffic
from hotcells.analyses.repositioning import solve_min_cost_transport
from hotcells.operators.graphs import local_connected_components
from hotcells.operators.modularity import find_communities
from hotcells.operators.points import DROPOFF, PICKUP, valid_points
from hotcells.plans import calendar, flows
from hotcells.plans import sql_parts as sql
from tests import brute_force
from tests.comparing import run_sql
from tests.samples import create_df, collect_sorted_rows

LOCATIONS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2)), max_size=6
)


def test_trips_are_split_at_grid_lines_and_midnight(spark):
    trip_rows = [
        (
            "2015-01-01 23:59:00",
            "-74.245",
            "40.505",
            "2015-01-02 00:01:00",
            "-74.225",
            "40.505",
        ),
        (
            "2015-03-08 02:00:00",
            "-74.25",
            "40.9",
            "2015-03-08 02:00:07",
            "-74.25",
            "40.9",
        ),
        (
            "2015-01-01 08:00:00",
            "-74.245",
            "40.505",
            "2015-01-01 08:00:00",
            "-74.225",
            "40.505",
        ),
        (
            "2015-01-01 08:00:00",
            "-74.245",
            "40.505",
            "2015-01-01 14:00:01",
            "-74.225",
            "40.505",
        ),
        ("2015-01-01 08:00:00", "-74.245", "40.505", "2015-01-01 09:00:00", "0", None),
    ]
    trips = create_df(
        spark, trip_rows, ", ".join(f"{name} string" for name in (*PICKUP, *DROPOFF))
    )
    expected_segments = [
        (cx, 0, hour, 30, 0.005) for cx, hour in [(0, 23), (1, 0), (1, 23), (2, 0)]
    ]
    actual = collect_sorted_rows(traffic.compute_through_traffic(valid_points(trips)))
    assert actual == [
        pytest.approx(row) for row in sorted([*expected_segments, (0, 39, 2, 7, 0)])
    ]


@settings(deadline=None, max_examples=300)
@given(LOCATIONS_STRATEGY, LOCATIONS_STRATEGY)
def test_min_cost_transport_matches_brute_force_assignment(
    cab_locations, pickup_locations
):
    def manhattan_distance(a, b):
        return abs(a[0] - b[0]) + abs(a[1] - b[1])

    location_counts = Counter(cab_locations), Counter(pickup_locations)
    supply, demand = (
        np.array(list(counts.values()), int) for counts in location_counts
    )
    costs = np.array(
        [manhattan_distance(*p) for p in product(*location_counts)], int
    ).reshape(len(supply), len(demand))
    flow = solve_min_cost_transport(costs, supply, demand)
    smaller, larger = sorted((cab_locations, pickup_locations), key=len)
    min_cost = min(
        sum(map(manhattan_distance, smaller, assignment))
        for assignment in permutations(larger, len(smaller))
    )
    assert (flow.sum(), (flow * costs).sum()) == (len(smaller), min_cost)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) <= supply).all()
        and (flow.sum(0) <= demand).all()
    )


def test_repositioning_maximizes_flow_and_no_swap_reduces_distance(spark, data_dir):
    net_supply_sql = f"""
    WITH {sql.PICKUPS}, arrivals AS ({sql.parse_trips_sql("trips", "dropoff")}),
    dropoffs AS ({sql.bin_points_sql("arrivals")})
    SELECT 24 * (isodow(ts) - 1) + hour(ts) AS week_hour, cx, cy, sum(change)::BIGINT AS spare
    FROM (SELECT *, -1 AS change FROM pickups UNION ALL SELECT *, 1 FROM dropoffs) GROUP BY ALL"""
    net_supply, net_outflow = np.zeros((2, 168, 55, 40), int)
    *cells, amounts = run_sql(net_supply_sql, data_dir).to_pandas().to_numpy().T
    net_supply[*cells] = amounts
    moves = np.array(collect_sorted_rows(flows.cab_repositioning_plan(spark, data_dir)))
    hour, cx, cy, to_cx, to_cy, cabs, distance = moves.T
    np.add.at(net_outflow, (hour, cx, cy), cabs)
    np.add.at(net_outflow, (hour, to_cx, to_cy), -cabs)
    assert (cabs > 0).all() and (net_outflow * net_supply >= net_outflow**2).all()
    max_flow = np.minimum(
        *(np.maximum(sign * net_supply, 0).sum(axis=(1, 2)) for sign in (1, -1))
    )
    assert (np.bincount(hour, cabs, 168) == max_flow).all()
    for mask in (hour == week_hour for week_hour in range(168)):
        pairwise_distance = abs(cx[mask, None] - to_cx[mask]) + abs(
            cy[mask, None] - to_cy[mask]
        )
        assert (
            pairwise_distance + pairwise_distance.T
            >= distance[mask, None] + distance[mask]
        ).all()


def modularity(weights, labels):
    same_community = np.equal.outer(labels, labels)
    expected = np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    return ((weights - expected) * same_community).sum() / weights.sum()


def collect_community_labels(spark, weights, **options):
    edges = [(a, b, weights[a, b]) for a, b in np.argwhere(weights)]
    edges_df = create_df(spark, edges, "a long, b long, weight long").repartition(3)
    return [
        label for _, label in collect_sorted_rows(find_communities(edges_df, **options))
    ]


def test_communities_maximize_modularity_on_small_graph(spark):
    weights = np.random.default_rng(0).poisson(0.6, (9, 9))
    weights += weights.T
    assignments = [[0]]
    for _ in range(8):
        assignments = [
            [*labels, label]
            for labels in assignments
            for label in range(max(labels) + 2)
        ]
    max_modularity = max(modularity(weights, labels) for labels in assignments)
    assert modularity(
        weights, collect_community_labels(spark, weights)
    ) == pytest.approx(max_modularity)


def test_recovers_planted_communities_when_graph_exceeds_task_limit(spark):
    planted_labels = np.arange(240) % 6
    weights = np.random.default_rng(1).poisson(
        0.1 + 2 * np.equal.outer(planted_labels, planted_labels)
    )
    weights += weights.T
    actual_labels = collect_community_labels(spark, weights, links_per_task=3_000)
    assert (
        modularity(weights, actual_labels) >= modularity(weights, planted_labels) - 0.01
    )


def test_flow_communities_are_connected_with_correct_endpoint_counts(spark, data_dir):
    edges_sql = f"""
    WITH {sql.PICKUPS}, ended AS (
        SELECT cx * 40 + cy AS a, {sql.parse_number_sql("dropoff_longitude")} AS x,
               {sql.parse_number_sql("dropoff_latitude")} AS y FROM pickups)
    SELECT a, (floor((x + 74.25e0) / 1e-2) * 40 + floor((y - 40.5e0) / 1e-2))::INT AS b FROM ended
    WHERE {sql.in_study_area_sql("x", "y")}"""
    weights = np.zeros((2_200, 2_200), int)
    np.add.at(weights, tuple(run_sql(edges_sql, data_dir).to_pandas().to_numpy().T), 1)
    cell_ids = np.flatnonzero((weights := weights + weights.T).sum(0))
    weights = weights[np.ix_(cell_ids, cell_ids)]
    cx, cy, labels, degrees, internal_degrees = np.array(
        collect_sorted_rows(flows.flow_communities(spark, data_dir))
    ).T
    internal_weights = weights * np.equal.outer(labels, labels)
    assert (cx * 40 + cy == cell_ids).all()
    assert (degrees == weights.sum(0)).all() and (
        internal_degrees == internal_weights.sum(0)
    ).all()
    assert (
        labels
        == cell_ids[
            local_connected_components(len(cell_ids), *np.nonzero(internal_weights))
        ]
    ).all()


def test_change_point_segments_cover_quarter_at_minimum_cost(spark, data_dir):
    counts = brute_force.counts(data_dir, cx=55, cy=40, date=90)
    daily_totals = counts.sum(axis=(0, 1))
    segments_by_cell = defaultdict(list)
    rows = collect_sorted_rows(calendar.demand_change_points(spark, data_dir))
    for cx, cy, *dates, n, expected, level in rows:
        first_day, last_day = ((day - date(2015, 1, 1)).days for day in dates)
        segments_by_cell[cx, cy].append((first_day, last_day + 1, n, expected, level))
    assert set(segments_by_cell) == set(map(tuple, np.argwhere(counts.sum(axis=2))))

    for cell in sorted(segments_by_cell, key=lambda cell: -len(segments_by_cell[cell]))[
        :40
    ]:
        cell_counts, segments = counts[cell].tolist(), segments_by_cell[cell]
        weekday_shares = [
            sum(cell_counts[weekday::7]) / max(daily_totals[weekday::7].sum(), 1)
            for weekday in range(7)
        ]
        expected_counts = [
            total * weekday_shares[day % 7] for day, total in enumerate(daily_totals)
        ]

        def segment_cost(start, end):
            n = sum(cell_counts[start:end])
            return 2 * math.log(90) - (
                n and n * math.log(n / sum(expected_counts[start:end]))
            )

        @cache
        def min_cost(end):
            return min(
                (min_cost(start) + segment_cost(start, end) for start in range(end)),
                default=0,
            )

        assert [segment[0] for segment in segments] + [90] == [0] + [
            segment[1] for segment in segments
        ]
        assert sum(segment_cost(*segment[:2]) for segment in segments) == pytest.approx(
            min_cost(90), abs=1e-6
        )
        for start, end, *metrics in segments:
            n, expected = sum(cell_counts[start:end]), sum(expected_counts[start:end])
            assert metrics == pytest.approx([n, expected, n / expected])
