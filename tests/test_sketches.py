"""Check that samples and estimates stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hotcells.analyses.profiling import find_frequent_positions
from hotcells.plans import overviews, variants
from hotcells.runtime import session_settings
from tests import brute_force
from tests.samples import collect_sorted_rows


def test_sampled_hotspots_approximate_exact_neighbourhood_sums(spark, data_dir):
    sums = brute_force.neighbourhood_sums(
        brute_force.counts(data_dir, cx=55, cy=40, day=31)
    )
    top = collect_sorted_rows(variants.sampled_hotspots(spark, data_dir))
    assert [row[0] for row in top] == list(range(50))
    for _, cx, cy, t, estimate, _ in top:
        assert (
            abs(estimate - sums[cx, cy, t - 1]) <= 15 * sums[cx, cy, t - 1] ** 0.5 + 30
        )
    assert sums[top[0][1], top[0][2], top[0][3] - 1] >= sums.max() / 2


@pytest.mark.parametrize("query", [variants.sampled_hotspots, overviews.map_sample])
def test_samples_are_independent_of_input_partitioning(spark, data_dirs, query):
    baseline = collect_sorted_rows(query(spark, data_dirs["sf0.1"]))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert collect_sorted_rows(query(spark, data_dirs["sf0.1"])) == baseline


def test_map_sample_is_stratified_unbiased_and_without_replacement(spark, data_dir):
    pickups = brute_force.pickups(data_dir)
    sample = overviews.map_sample(spark, data_dir).toArrow().to_pandas()
    strata = pickups.groupby(["cx", "cy"])
    sample_strata = sample.groupby(["cx", "cy"])
    assert sample_strata.size().equals(strata.size().clip(upper=20))
    np.testing.assert_allclose(sample_strata.weight.sum(), strata.size())

    columns = ["cx", "cy", "trip_id", "ts", "lon", "lat"]
    input_rows, sampled_rows = (
        list(pdf[columns].itertuples(index=False)) for pdf in (pickups, sample)
    )
    assert Counter(sampled_rows) <= Counter(input_rows)
    percentile_ranks = dict(
        zip(input_rows, (strata.ts.rank() - 0.5) / strata.ts.transform("size"))
    )
    mean_rank = np.mean([percentile_ranks[row] for row in sampled_rows])
    assert mean_rank == pytest.approx(0.5, abs=len(sampled_rows) ** -0.5)


def test_occupied_cell_estimates(spark, data_dir):
    pickups = brute_force.pickups(data_dir)
    estimates = collect_sorted_rows(overviews.approx_occupied_cells(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (d, u) for d in (2, 3, 4) for u in ("day", "hour", "minute")
    ]
    for decimals, unit, count, occupied in estimates:
        cell_size = float(f"1e-{decimals}")
        times = pickups.ts.dt.floor({"day": "D", "hour": "h", "minute": "min"}[unit])
        cells = zip(
            np.floor((pickups.lon + 74.25) / cell_size),
            np.floor((pickups.lat - 40.5) / cell_size),
            times,
        )
        assert count == len(pickups)
        assert occupied == pytest.approx(len(set(cells)), rel=0.03)


def test_fare_quantiles(spark, data_dir):
    fares = (
        brute_force.pickups(data_dir).dropna(subset="fare").groupby(["cx", "cy"]).fare
    )
    rows = collect_sorted_rows(overviews.approx_fare_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*square, n) for square, n in fares.size().items()
    ]
    for cx, cy, n, *estimates in rows:
        sorted_fares = np.sort(fares.get_group((cx, cy)))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(sorted_fares == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.002 * n + 1


def test_finds_frequent_positions_in_scattered_or_contiguous_rows(spark):
    position_sql = """
        CASE WHEN id % 1000 = 1 THEN 1D WHEN id BETWEEN 7002 AND 7201 THEN 2D
             WHEN id % 2100 = 2 THEN 3D WHEN id % 6 = 0 THEN 0D WHEN id % 6 = 3 THEN -0D
             ELSE id + 10 END"""
    points_df = spark.range(200_000).selectExpr(f"{position_sql} AS lon", "40D AS lat")
    exact = dict(points_df.groupBy("lon").count().where("count >= 100").collect())
    assert set(exact) == {0, 1, 2}
    estimates = {
        lon: estimate
        for lon, _, estimate in find_frequent_positions(points_df).collect()
    }
    assert estimates == pytest.approx(exact, abs=50)


def test_taxi_stand_is_most_frequent_position(spark, data_dir):
    top = max(
        overviews.frequent_positions(spark, data_dir).collect(),
        key=lambda row: row.n_estimate,
    )
    assert (top.lon, top.lat) == (-73.944617, 40.734283)


def assert_balanced_buckets(values, edges):
    for index, edge in enumerate(edges[1:-1], 1):
        quantile = index / (len(edges) - 1)
        assert (values < edge).sum() <= (quantile + 0.005) * len(values) + 1
        assert (values <= edge).sum() >= (quantile - 0.005) * len(values) - 1


def test_balanced_tiles_cover_area_with_exact_counts(spark, data_dir):
    pickups = brute_force.pickups(data_dir)
    tiles = np.array(
        collect_sorted_rows(overviews.balanced_tiles(spark, data_dir))
    ).reshape(8, 4, -1)
    x1, x2, y1, y2, n = tiles[..., 2:].transpose(2, 0, 1)
    x_edges = [-74.25, *x2[:, 0]]
    assert [*x1[:, 0], -73.7] == x_edges == sorted(x_edges)
    assert_balanced_buckets(pickups.lon, x_edges)
    for strip in range(8):
        lats = pickups.lat[
            np.searchsorted(x_edges[1:-1], pickups.lon, "right") == strip
        ]
        y_edges = [40.5, *y2[strip]]
        assert [*y1[strip], 40.9] == y_edges == sorted(y_edges)
        assert_balanced_buckets(lats, y_edges)
        tile_indices = np.searchsorted(y_edges[1:-1], lats, "right")
        assert n[strip].tolist() == np.bincount(tile_indices, minlength=4).tolist()
