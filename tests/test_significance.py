"""Check false discovery rate control, permutation tests and global statistics against exact values."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from hotcells.analyses.autocorrelation import autocorrelation_by_distance
from hotcells.analyses.significance import (
    compute_permutation_p_values,
    find_significant_cells,
)
from hotcells.plans import insights
from tests import brute_force
from tests.samples import (
    array_to_cube,
    make_lattice,
    collect_sorted_rows,
    generate_skewed_counts,
)


def benjamini_hochberg(counts, first_day=0):
    scores = brute_force.gi_star(counts)
    p = np.vectorize(math.erfc)(np.abs(scores) / math.sqrt(2))
    sorted_p = np.sort(p, axis=None)
    confidence = np.zeros(p.shape, dtype=int)
    for level, fdr in {90: 0.1, 95: 0.05, 99: 0.01}.items():
        significant_p = sorted_p[sorted_p <= fdr * np.arange(1, p.size + 1) / p.size]
        confidence[p <= significant_p.max(initial=-1)] = level
    return [
        (*cell[:2], cell[2] + first_day, pytest.approx(scores[cell]))
        + ("hot" if scores[cell] > 0 else "cold", confidence[cell])
        for cell in brute_force.cells_where(confidence > 0)
    ]


def assert_probability_close(estimate, expected):
    assert abs(estimate - expected) <= 0.001 + 0.06 * math.sqrt(
        max(expected * (1 - expected), 0)
    )


def test_significant_cells_of_trips(spark, data_dir):
    counts = brute_force.counts(data_dir, cx=55, cy=40, day=31)
    assert collect_sorted_rows(
        insights.significant_cells(spark, data_dir)
    ) == benjamini_hochberg(counts, 1)


def test_detects_both_hot_and_cold_cells(spark, many_partitions):
    counts = np.random.default_rng(7).poisson(
        np.linspace(20, 40, 14)[:, None, None], (14, 9, 8)
    )
    actual = collect_sorted_rows(
        find_significant_cells(array_to_cube(spark, counts), make_lattice(counts.shape))
    )
    assert actual == benjamini_hochberg(counts)
    assert {row[4:] for row in actual} == {
        (k, c) for k in ("hot", "cold") for c in (90, 95, 99)
    }


def test_permutation_excludes_cell_under_test(spark):
    counts = np.array([[0, 1, 0, 0], [40, 2, 0, 3], [0, 9, 1, 0]])
    rows = compute_permutation_p_values(
        array_to_cube(spark, counts), make_lattice(counts.shape)
    ).collect()
    assert len(rows) == np.count_nonzero(counts)
    for row in rows:
        other_counts = np.delete(counts, row.cx * 4 + row.cy)
        sums = np.array(
            [sum(sample) for sample in combinations(other_counts, row.w - 1)]
        )
        assert_probability_close(row.p_value, np.mean(row.n + sums >= row.s))


def test_permutation_p_values_of_trips(spark, data_dir):
    counts = brute_force.counts(data_dir, cx=55, cy=40, day=31)
    sums = brute_force.neighbourhood_sums(counts)
    sizes = brute_force.neighbourhood_sums(np.ones_like(counts))
    # 26 draws from 68,200 cells are approximately independent.
    count_pmf = np.bincount(counts.ravel()) / counts.size
    sum_pmfs = [np.ones(1)]
    for _ in range(26):
        sum_pmfs.append(np.convolve(sum_pmfs[-1], count_pmf))
    rows = collect_sorted_rows(insights.permutation_p_values(spark, data_dir))
    assert len(rows) == np.count_nonzero(counts)
    for cx, cy, t, n, s, w, p_value in rows:
        assert (n, s, w) == tuple(
            values[cx, cy, t - 1] for values in (counts, sums, sizes)
        )
        assert_probability_close(p_value, sum_pmfs[w - 1][s - n :].sum())


@pytest.mark.parametrize("wraps", [False, True])
def test_global_autocorrelation_with_radius_larger_than_grid(spark, wraps):
    counts = generate_skewed_counts((9, 3, 5), seed=9)
    deviations = counts - counts.mean()
    result_df = autocorrelation_by_distance(
        array_to_cube(spark, counts), make_lattice(counts.shape, wraps), 4
    )
    for radius, pairs, moran_i, general_g, _ in collect_sorted_rows(result_df):
        kernel = np.ones((2 * radius + 1, 2 * radius + 1, 3), dtype=int)
        kernel[radius, radius, 1] = 0
        count, covariation, products = (
            np.sum(values * brute_force.neighbourhood_sums(values, kernel, wraps))
            for values in (np.ones_like(counts), deviations, counts)
        )
        assert pairs == count
        assert moran_i == pytest.approx(covariation / (count * counts.var()))
        assert general_g == pytest.approx(
            products / (counts.sum() ** 2 - np.sum(counts**2))
        )
