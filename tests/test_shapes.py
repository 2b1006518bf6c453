"""Compare regions, patches, clusters and basins with brute-force reference implementations."""

from __future__ import annotations

import json
from datetime import date, timedelta
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pytest

from hotcells.analyses import amoeba, outlines, separation
from hotcells.cli import main
from hotcells.operators import graphs
from hotcells.plans import shapes
from tests import brute_force
from tests.samples import (
    array_to_cube,
    make_lattice,
    read_output_lines,
    collect_sorted_rows,
    generate_skewed_counts,
)


def date_from_offset(day_offset):
    return date(2015, 1, 1) + timedelta(day_offset)


def test_hot_regions(spark, data_dir):
    counts = brute_force.counts(data_dir, date=90, cx=55, cy=40)
    scores = brute_force.gi_star(counts)
    expected = [
        (
            np.ravel_multi_index(min(cells), counts.shape),
            len(cells),
            len({cell[1:] for cell in cells}),
            sum(counts[cell] for cell in cells),
            date_from_offset(min(cells)[0]),
            date_from_offset(max(cells)[0]),
            pytest.approx(max(scores[cell] for cell in cells)),
        )
        for cells in brute_force.find_connected_components(scores >= 1.96)
    ]
    assert collect_sorted_rows(shapes.hot_regions(spark, data_dir)) == sorted(expected)


def test_hot_patch_lineage(spark, data_dir):
    hot = (
        brute_force.gi_star(brute_force.counts(data_dir, date=90, cx=55, cy=40)) >= 1.96
    )
    patches = {
        day: {
            min(p)[0] * 40 + min(p)[1]: p
            for p in brute_force.find_connected_components(squares)
        }
        for day, squares in enumerate(hot)
    }

    def find_overlaps(day, squares):
        shared = {
            other: len(squares & other_squares)
            for other, other_squares in patches.get(day, {}).items()
        }
        return sorted(
            (other for other in shared if shared[other]), key=lambda o: (-shared[o], o)
        )

    expected, origins = [], {}
    for day, day_patches in patches.items():
        for patch, squares in sorted(day_patches.items()):
            parents = find_overlaps(day - 1, squares)
            children = find_overlaps(day + 1, squares)
            main_parent = parents[0] if parents else None
            origin = origins[day, patch] = origins.get(
                (day - 1, main_parent), (date_from_offset(day), patch)
            )
            expected.append(
                (
                    date_from_offset(day),
                    patch,
                    len(squares),
                    len(parents),
                    len(children),
                    main_parent,
                    *origin,
                )
            )
    assert collect_sorted_rows(shapes.hot_patch_lineage(spark, data_dir)) == expected


def test_density_clusters(spark, data_dir):
    counts = brute_force.counts(data_dir, street_x=550, street_y=400)
    core = (counts > 0) & (
        brute_force.neighbourhood_sums(counts) >= max(4, counts.sum() / 5000)
    )
    cluster_ids = {}
    for members in brute_force.find_connected_components(core):
        cluster_ids |= dict.fromkeys(
            members, np.ravel_multi_index(min(members), counts.shape)
        )
    expected = []
    for square in brute_force.cells_where(counts > 0):
        nearby_ids = [
            cluster_ids[other]
            for other in brute_force.around(square, counts.shape)
            if core[other]
        ]
        role = "core" if core[square] else "border" if nearby_ids else "noise"
        expected.append((*square, counts[square], role, min(nearby_ids, default=None)))
    assert collect_sorted_rows(shapes.density_clusters(spark, data_dir)) == expected


def test_peak_basins(spark, data_dir):
    counts = brute_force.counts(data_dir, street_x=550, street_y=400)
    heights = brute_force.neighbourhood_sums(counts)
    expected = []
    for square in brute_force.cells_where(counts > 0):
        current, moves = square, 0
        while (
            highest := max(brute_force.around(current, counts.shape), key=heights.item)
        ) != current:
            current, moves = highest, moves + 1
        expected.append((*square, counts[square], heights[square], *current, moves))
    assert collect_sorted_rows(shapes.peak_basins(spark, data_dir)) == expected


def test_separated_hotspots(spark, data_dir):
    scores = brute_force.gi_star(brute_force.counts(data_dir, cx=55, cy=40, day=31))
    selected = brute_force.select_separated_cells(
        brute_force.ranking(np.where(scores >= 1.96, scores, np.nan)), 2
    )
    assert collect_sorted_rows(shapes.separated_hotspots(spark, data_dir)) == [
        (rank, cx, cy, t + 1, pytest.approx(scores[cx, cy, t]))
        for rank, (cx, cy, t) in enumerate(selected)
    ]


def test_non_maximum_suppression_propagates_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(graphs, "CELLS_PER_TILE", 49)
    gradient = np.add.outer(
        np.arange(1, 24), np.arange(17) // 3
    ) + generate_skewed_counts((23, 17), 5, 0.05)
    scores_df = array_to_cube(spark, gradient).selectExpr("cx", "cy", "double(n) AS z")
    selected_df = separation.suppress_non_maxima(
        scores_df, make_lattice(gradient.shape), gap=2
    )
    assert collect_sorted_rows(selected_df, "cx", "cy") == sorted(
        brute_force.select_separated_cells(brute_force.ranking(gradient), 2)
    )


def reference_grown_clusters(counts, first_day=0):
    clusters = brute_force.amoeba(counts, NormalDist().inv_cdf(1 - 0.05 / counts.size))
    assert len(clusters) > 1
    return [
        (cluster_id, cx, cy, t + first_day, counts[cx, cy, t], (cx, cy, t) == seed)
        + (len(members), sum(map(counts.item, members)), pytest.approx(z))
        for cluster_id, (z, seed, members) in enumerate(clusters)
        for cx, cy, t in sorted(members)
    ]


def test_amoeba_clusters_of_large_connected_area(spark):
    counts = generate_skewed_counts((16, 15, 9), seed=6, occupied=0.7)
    clusters_df = amoeba.find_amoeba_clusters(
        array_to_cube(spark, counts), make_lattice(counts.shape)
    )
    assert collect_sorted_rows(clusters_df) == reference_grown_clusters(counts)


def test_amoeba_clusters_of_trips(spark, data_dirs):
    counts = brute_force.counts(data_dirs["awkward"], cx=55, cy=40, day=31)
    clusters_df = shapes.grown_hot_clusters(spark, data_dirs["awkward"])
    assert collect_sorted_rows(clusters_df) == reference_grown_clusters(counts, 1)


def test_amoeba_materialized_rows_are_bounded_by_seed_count(spark, monkeypatch):
    counts = generate_skewed_counts((16, 15, 9), seed=6, occupied=0.7)
    row_counts = []
    original_stored = amoeba.stored

    def store_and_count(df):
        row_counts.append((stored_df := original_stored(df)).count())
        return stored_df

    monkeypatch.setattr(amoeba, "stored", store_and_count)
    monkeypatch.setattr(amoeba, "MOST_FLAGS", 5_000)
    clusters_df = amoeba.find_amoeba_clusters(
        array_to_cube(spark, counts), make_lattice(counts.shape)
    )
    assert collect_sorted_rows(clusters_df) == reference_grown_clusters(counts)
    assert max(row_counts) <= (counts > counts.mean()).sum()


def test_overlaps_in_one_component_are_resolved_by_multiple_tasks(spark, monkeypatch):
    class WorkloadCheckingTerrain(amoeba.Terrain):
        def grow(self, seeds):
            is_local_seed = self.table["grows_here"].to_numpy()
            assert is_local_seed[seeds].all() and is_local_seed.sum() < 0.6 * len(
                is_local_seed
            )
            return super().grow(seeds)

    counts = np.zeros((30, 30, 9), int)
    counts[:20, :20, 0] = np.random.default_rng(0).integers(20, 30, (20, 20))
    counts[2:20:5, 2:20:5, 0] = np.arange(900, 916).reshape(4, 4)
    monkeypatch.setattr(amoeba, "Terrain", WorkloadCheckingTerrain)
    monkeypatch.setattr(amoeba, "SEEDS_PER_TASK", 16)
    monkeypatch.setattr(amoeba, "core_count", lambda _: 4)
    clusters_df = amoeba.find_amoeba_clusters(
        array_to_cube(spark, counts), make_lattice(counts.shape)
    )
    assert collect_sorted_rows(clusters_df) == reference_grown_clusters(counts)


def test_task_loads_only_tiles_reached_by_its_clusters(
    spark, monkeypatch, stored_tables
):
    class SizeCheckingTerrain(amoeba.Terrain):
        def grow(self, seeds):
            assert len(self.table) <= 2 * 3 * 24
            return super().grow(seeds)

    # A single connected strip of 4,000 cells, where each cluster stops at the nearest peak.
    counts = np.zeros((2_000, 60, 1), int)
    counts[:, :2] = 20
    counts[10::20, 0, 0] = 5_000 + np.arange(100)
    monkeypatch.setattr(amoeba, "Terrain", SizeCheckingTerrain)
    clusters_df = amoeba.find_amoeba_clusters(
        array_to_cube(spark, counts), make_lattice(counts.shape)
    )
    assert (
        collect_sorted_rows(clusters_df) == reference_grown_clusters(counts)
        and stored_tables() == 1
    )


def squares_inside_ring(vertices):
    """Return the squares inside a ring, asserting it is simple and turns at every vertex."""
    inside, visited = set(), []
    for (ax, ay), (bx, by) in pairwise(vertices):
        steps = abs(bx - ax) + abs(by - ay)
        visited += [
            (ax + n * np.sign(bx - ax), ay + n * np.sign(by - ay)) for n in range(steps)
        ]
        inside ^= {
            (x, y) for x in range(vertices[0][0], ax) for y in range(*sorted((ay, by)))
        }
    assert len(visited) == len(set(visited)) and vertices[0] == vertices[-1] == min(
        vertices
    )
    assert all(a[0] != c[0] and a[1] != c[1] for a, c in zip(vertices, vertices[2:]))
    return inside


def find_filled_area_and_holes(area):
    """Return the squares inside the area's exterior ring, then each hole, using flood fill."""
    origin = np.min(list(area), axis=0) - 1
    background = np.ones(np.max(list(area), axis=0) - origin + 2, bool)
    background[tuple((list(area) - origin).T)] = False
    components = sorted(
        brute_force.find_connected_components(background, brute_force.side_by_side),
        key=min,
    )
    holes = [
        {tuple(origin + square) for square in component} for component in components[1:]
    ]
    return [area.union(*holes), *holes]


@pytest.mark.parametrize("seed", range(5))
def test_traces_rings_of_irregular_areas(seed):
    occupied = np.random.default_rng(seed).random((14, 14)) < 0.65
    for area in brute_force.find_connected_components(
        occupied, brute_force.side_by_side
    ):
        masks = {
            (i, j): sum(
                2**bit * (square in area)
                for bit, square in enumerate(
                    [(i, j), (i, j - 1), (i - 1, j - 1), (i - 1, j)]
                )
            )
            for i, j in np.ndindex(15, 15)
        }
        turns = {
            vertex: mask
            for vertex, mask in masks.items()
            if mask not in (0, 3, 6, 9, 12, 15)
        }
        rings = outlines.trace_rings(turns)
        assert [
            squares_inside_ring(ring["corners"]) for ring in rings
        ] == find_filled_area_and_holes(area)


def test_hot_area_outlines(spark, data_dirs):
    counts = brute_force.counts(
        data_dirs["sf0.001"], street_x=550, street_y=400, day=31
    )
    hot = brute_force.gi_star(counts) >= 1.96
    expected = {}
    for day in range(31):
        for area in brute_force.find_connected_components(
            hot[..., day], brute_force.side_by_side
        ):
            for ring_no, squares in enumerate(find_filled_area_and_holes(area)):
                expected[day + 1, min(area)[0] * 400 + min(area)[1], ring_no] = squares
    rows = shapes.hot_area_outlines(spark, data_dirs["sf0.001"]).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        vertices = [
            (round((x + 74.25) * 1000), round((y - 40.5) * 1000)) for x, y in row.ring
        ]
        assert squares_inside_ring(vertices) == expected[
            row[:3]
        ] and row.squares == len(expected[row[:3]])
        starts_northward = vertices[1][0] == vertices[0][0]
        assert starts_northward == (row.ring_no == 0)


def test_ring_of_pickups_is_exported_as_polygon_with_hole(spark, tmp_path):
    ring = [(x, y) for x in (5, 8, 11) for y in (5, 8, 11) if (x, y) != (8, 8)]
    records = [f"2015-01-01,{x + 0.5},{y + 0.5}" for x, y in ring]
    input_path = tmp_path / "trips.csv"
    output_path = tmp_path / "layer"
    input_path.write_text(
        "\n".join(["tpep_pickup_datetime,pickup_longitude,pickup_latitude", *records])
    )
    grid_args = ["--area", "0", "40", "0", "40", "--step", "1"]
    assert main(["outlines", str(input_path), str(output_path), *grid_args]) == 0
    outer = [[4, 4], [13, 4], [13, 13], [4, 13]]
    hole = [[7, 7], [7, 10], [10, 10], [10, 7]]
    assert list(map(json.loads, sorted(read_output_lines(output_path)))) == [
        {
            "type": "Feature",
            "properties": {"t": day, "area_id": 164, "squares": 72},
            "geometry": {
                "type": "Polygon",
                "coordinates": [outer + outer[:1], hole + hole[:1]],
            },
        }
        for day in (1, 2)
    ]
