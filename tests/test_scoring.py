"""Test neighbourhood sums and Gi* against hand-checked values and a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from hotcells import hotspots
from hotcells.grid import CITY_GRID
from hotcells.lattice import Axis, Lattice
from hotcells.operators.cube import moments, totals
from hotcells.operators.neighbourhood import triangular_kernel
from hotcells.operators.scoring import (
    dense_scores,
    sparse_scores,
    top_cells,
    top_cells_variable_k,
    top_scores,
)
from hotcells.plans import cubes, reports
from hotcells.plans.inputs import read_points
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    collect_as_array,
    array_to_cube,
    create_df,
    make_lattice,
    collect_sorted_rows,
    generate_skewed_counts,
)


def test_five_cell_row_matches_known_scores(spark):
    counts = np.array([0, 1, 4, 5, 0]).reshape(5, 1, 1)
    scores = collect_sorted_rows(
        dense_scores(array_to_cube(spark, counts), make_lattice(counts.shape))
    )
    assert [row[4:6] for row in scores] == [(1, 2), (5, 3), (10, 3), (9, 3), (5, 2)]
    assert [row[6] for row in scores] == pytest.approx(
        [-1.167748, -0.389249, 1.556998, 1.167748, 0.389249], abs=1e-6
    )


def test_single_point_scores_at_corner_edge_face_and_interior(spark):
    cells = [(0, 0, 1), (0, 0, 15), (0, 20, 15), (26, 25, 15)]
    rows = [(example_id, *cell, 1) for example_id, cell in enumerate(cells)]
    cubes_df = create_df(spark, rows, "example int, cx int, cy int, t int, n bigint")
    scores = sparse_scores(cubes_df, CITY_GRID.lattice, by=["example"]).collect()
    occupied = sorted(row for row in scores if row.n)
    assert [row.w for row in occupied] == [8, 12, 18, 27]
    assert np.bincount([row.example for row in scores]).tolist() == [8, 12, 18, 27]
    assert [row.z for row in occupied] == pytest.approx(
        [92.325511, 75.381253, 61.545828, 50.248641]
    )


@pytest.mark.parametrize(
    ("shape", "wraps"),
    [
        ((37, 19, 18), False),
        ((18, 5, 24), True),
        ((3, 3, 3), False),
        ((40, 2), False),
    ],
)
def test_dense_scores_match_brute_force(spark, shape, wraps):
    counts = generate_skewed_counts(shape, seed=1) - generate_skewed_counts(
        shape, seed=2, occupied=0.05
    )
    lattice = make_lattice(shape, wraps)
    scores = dense_scores(array_to_cube(spark, counts), lattice).toArrow()
    assert scores.num_rows == counts.size
    np.testing.assert_array_equal(collect_as_array(scores, "n", lattice), counts)
    np.testing.assert_array_equal(
        collect_as_array(scores, "s", lattice),
        brute_force.neighbourhood_sums(counts, None, wraps),
    )
    np.testing.assert_allclose(
        collect_as_array(scores, "z", lattice, 0.0),
        brute_force.gi_star(counts, None, wraps),
    )


def test_wide_kernel_matches_brute_force_across_tiles(spark):
    counts = generate_skewed_counts((100, 40, 19), seed=3, occupied=0.004)
    lattice = make_lattice(counts.shape)
    kernel = triangular_kernel(cx=3, cy=2, t=1)
    weights = np.einsum("i,j,k", *kernel.values())
    has_nearby_points = brute_force.neighbourhood_sums(counts, weights) > 0
    scores_df = sparse_scores(array_to_cube(spark, counts), lattice, kernel=kernel)
    expected = np.where(has_nearby_points, brute_force.gi_star(counts, weights), np.nan)
    np.testing.assert_allclose(
        collect_as_array(scores_df, "z", lattice, np.nan), expected
    )


@pytest.mark.parametrize(
    ("k", "wraps"), [(12, False), (60, False), (60, True), (500, False), (9_999, False)]
)
def test_top_cells_ranks_empty_cells_correctly(spark, k, wraps):
    counts = np.zeros((7, 60, 6), dtype=int)
    counts[3, 30, 3], counts[0, 0, 1] = 1, 5_000
    top_df = top_cells(
        array_to_cube(spark, counts), make_lattice(counts.shape, wraps), k
    )
    expected = brute_force.ranking(brute_force.gi_star(counts, None, wraps))[:k]
    assert collect_sorted_rows(top_df, "rank", "cx", "cy", "t") == [
        (rank, *c) for rank, c in enumerate(expected)
    ]


def test_sparse_and_dense_rankings_can_differ(spark):
    counts = np.array([0, 0, 0, 1, 0, 0, 50, 50]).reshape(8, 1, 1)
    cube_df = array_to_cube(spark, counts)
    lattice = make_lattice(counts.shape)
    dense_df = top_cells(cube_df, lattice, 4)
    sparse_df = top_scores(sparse_scores(cube_df, lattice), lattice, 4)
    assert [cx for _, cx in collect_sorted_rows(dense_df, "rank", "cx")] == [7, 6, 5, 0]
    assert [cx for _, cx in collect_sorted_rows(sparse_df, "rank", "cx")] == [
        7,
        6,
        5,
        2,
    ]


def test_constant_cube_has_null_scores(spark):
    counts = np.full((4, 4, 4), 7)
    cube_df = array_to_cube(spark, counts)
    lattice = make_lattice(counts.shape)
    assert collect_sorted_rows(dense_scores(cube_df, lattice), "z") == [(None,)] * 64
    assert top_cells(cube_df, lattice, 5).isEmpty()


def test_scoring_handles_null_group_key(spark):
    cubes_df = create_df(
        spark, [("a", 1, 3), (None, 1, 3)], "segment string, cx int, n bigint"
    )
    top_rows = collect_sorted_rows(
        top_cells(cubes_df, make_lattice((9,)), 1, by=["segment"]), "segment", "cx", "z"
    )
    assert top_rows == [("a", *top_rows[0][1:]), (None, *top_rows[0][1:])]


def test_large_counts_and_lattices_do_not_overflow(spark):
    lattice = Lattice((Axis("cx", 55_000), Axis("cy", 40_000), Axis("t", 2_160)))
    cube_df = create_df(spark, [(9, 9, 9, 10**12)], "cx int, cy int, t int, n bigint")
    assert moments(cube_df, lattice).first().sd == pytest.approx(
        10**12 / lattice.size**0.5
    )
    assert tuple(totals(cube_df).first()) == (10**12, 10**24, 1)
    top_rows = collect_sorted_rows(top_cells(cube_df, lattice, 30), "rank", "w", "z")
    assert top_rows[0] == (0, 27, pytest.approx((lattice.size / 27) ** 0.5))
    assert [w for _, w, _ in top_rows[27:]] == [8, 8, 8]


def test_cube_stats_raises_when_sum_of_squares_overflows_bigint(spark, monkeypatch):
    cube_df = create_df(
        spark, [(9, 9, 9, 4 * 10**9)], "cx int, cy int, t int, n bigint"
    )
    monkeypatch.setattr(cubes, "city_cube", lambda *_: cube_df)
    assert cubes.row_counts(spark, "").collect() == [(4 * 10**9, 27)]
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        cubes.cube_stats(spark, "").collect()


def test_top_cells_variable_k_applies_per_group_limit(spark, many_partitions):
    counts = generate_skewed_counts((14, 13, 9), seed=2, occupied=0.01)
    cube_df = array_to_cube(spark, counts)
    lattice = make_lattice(counts.shape)
    groups_df = cube_df.selectExpr("*", "explode(array(3, 1500, 2000000000)) AS k")
    top_df = top_cells_variable_k(groups_df, lattice, "k", by=["k"])
    full_ranking = collect_sorted_rows(
        top_cells(cube_df, lattice, lattice.size), "rank", *lattice.keys
    )
    assert collect_sorted_rows(top_df, "k", "rank", *lattice.keys) == [
        (k, *row) for k in (3, 1_500, 2_000_000_000) for row in full_ranking[:k]
    ]


def test_large_k_does_not_enumerate_empty_cells_of_other_groups(spark):
    """The second group's lattice has about 10^13 cells, too many to enumerate."""
    lattice = Lattice((Axis("cx", "nx"), Axis("cy", "nx"), Axis("t", "nx")))
    rows = [(5_000_000, 4, 1, 1, 1, 7), (2, 22_000, 5, 5, 5, 7)]
    groups_df = create_df(spark, rows, "k int, nx int, cx int, cy int, t int, n bigint")
    top_df = top_cells_variable_k(groups_df, lattice, "k", by=["k", "nx"])
    assert collect_sorted_rows(top_df.groupBy("nx").count()) == [(4, 64), (22_000, 2)]


def test_hotspots_with_join_counting_match_join_report(spark, data_dirs):
    top_df = hotspots(
        read_points(spark, data_dirs["awkward"]), counting="join", day_base=1
    )
    assert_same_rows(top_df, run_sql(reports.HOTSPOTS_JOIN_SQL, data_dirs["awkward"]))


def test_scores_are_sorted_by_descending_z_score(spark, data_dirs, many_partitions):
    rows = reports.scores_sorted(spark, data_dirs["awkward"]).collect()
    assert rows == sorted(rows, key=lambda row: (-row.z, row.cx, row.cy, row.t))
