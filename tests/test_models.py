"""Test the models against known optima, exact recomputation and held-out dates."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from hotcells.models import (
    forecast,
    kmeans,
    observations,
    outlook,
    patterns,
    places,
    rhythms,
)
from hotcells.models.observations import Observations
from hotcells.plans import learning
from hotcells.plans.inputs import read_points
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import parse_datetime, create_df, collect_sorted_rows

POSITION_SCHEMA = "lon double, lat double"


def create_weekly_points_df(spark, counts):
    """Create points in the first grid column from counts indexed by square and hour of week."""
    rows = (
        (
            parse_datetime("2015-01-05") + timedelta(hours=hour),
            -74.245,
            40.505 + 0.01 * square,
        )
        for (square, hour), count in np.ndenumerate(counts)
        for _ in range(count)
    )
    return create_df(spark, rows, f"ts timestamp_ntz, {POSITION_SCHEMA}")


def reference_kmeans_cost(vectors, k, starts=20):
    """Return the lowest cost across `starts` local k-means runs with k-means++ initialisation."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centres = vectors[rng.integers(len(vectors), size=1)]
        while len(centres) < k:
            sq_distances = ((vectors[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(vectors, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(30):
            labels = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
            centres = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(((vectors[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


def test_centres_match_assigned_pickups(spark, data_dir):
    positions = brute_force.pickups(data_dir)[["lon", "lat"]].to_numpy()
    rows = collect_sorted_rows(learning.pickup_centres(spark, data_dir))
    centres = [row[1:3] for row in rows]
    assert len(rows) == 20 and centres == sorted(centres)
    sq_distances = ((positions[:, None] - np.array(centres)) ** 2).sum(axis=2)
    for cluster_id, lon, lat, n, cost in rows:
        in_cluster = sq_distances.argmin(axis=1) == cluster_id
        assert 0 < n == in_cluster.sum()
        assert cost == pytest.approx(sq_distances[in_cluster, cluster_id].sum())
        assert np.hypot(*(positions[in_cluster].mean(axis=0) - (lon, lat))) <= 0.001
    assert sum(row[-1] for row in rows) <= 1.2 * reference_kmeans_cost(positions, 20)


def test_outliers_get_separate_centres_from_dense_cluster(spark):
    dense_cluster = np.random.default_rng(8).normal((-74.0, 40.7), 1e-5, (40_000, 2))
    outliers = [(-74.2 + 0.02 * i, 40.85) for i in range(19)]
    centres = places.pickup_centres(
        create_df(spark, [*dense_cluster.tolist(), *outliers], POSITION_SCHEMA)
    ).collect()
    assert sorted(row.n for row in centres) == [1] * 19 + [40_000]
    assert sum(row.cost for row in centres) == pytest.approx(
        len(dense_cluster) * dense_cluster.var(axis=0).sum(), 0.01
    )


def test_few_distinct_positions_give_one_centre_each_and_empty_mixture(spark):
    points_df = create_df(
        spark,
        [(-74.0, 40.7)] * 500 + [(-74.0, 40.700001), (-73.8, 40.6)],
        POSITION_SCHEMA,
    )
    assert collect_sorted_rows(places.pickup_centres(points_df)) == [
        (0, -74.0, 40.7, 500, 0),
        (1, -74.0, 40.700001, 1, 0),
        (2, -73.8, 40.6, 1, 0),
    ]
    assert places.pickup_mixture(points_df).isEmpty()


def make_1d_observations(spark, weights):
    rows = [([float(value)], weight) for value, weight in weights.items()]
    return Observations(create_df(spark, rows, "features array<double>, weight int"))


def test_empty_clusters_are_reinitialised(spark, monkeypatch):
    original_init = kmeans.spread_centres
    bad_centres = np.array([[0.0], [500.0], [900.0]])

    def init_with_bad_centres(data, starts, k, seed):
        return original_init(
            data, [start if len(start) else bad_centres for start in starts], k, seed
        )

    monkeypatch.setattr(kmeans, "spread_centres", init_with_bad_centres)
    data = make_1d_observations(spark, dict.fromkeys((0, 1, 10, 11, 20, 21), 1))
    assert kmeans.fit_kmeans(data, 3, restarts=4).centres.ravel().tolist() == [
        0.5,
        10.5,
        20.5,
    ]


def test_sampling_is_proportional_to_weight_times_score(spark):
    data = make_1d_observations(spark, {0: 50, 1: 6, 2: 1})
    samples = data.draw([lambda vectors: vectors[:, 0]] * 400, seed=0)
    frequencies = (
        np.bincount([int(sample.vectors[0, 0]) for sample in samples.values()]) / 400
    )
    assert frequencies[0] == 0 and frequencies[1:] == pytest.approx(
        [0.75, 0.25], abs=0.07
    )


def test_twenty_centres_are_initialised_in_few_passes(spark, monkeypatch):
    data = make_1d_observations(spark, dict.fromkeys(range(500), 1))
    passes = []
    original_draw = data.draw
    monkeypatch.setattr(
        data, "draw", lambda *args: passes.append(1) or original_draw(*args)
    )
    starts = kmeans.spread_centres(data, [np.empty(0)] * 4, 20, seed=0)
    assert [len(np.unique(centres)) for centres in starts] == [20] * 4 and len(
        passes
    ) <= 6


def test_reaching_max_passes_emits_convergence_warning(spark, monkeypatch):
    monkeypatch.setattr(observations, "MAX_PASSES", 1)
    with pytest.warns(observations.ConvergenceWarning):
        kmeans.fit_kmeans(
            make_1d_observations(spark, {0: 1, 1: 1, 9: 1}), 2, restarts=2
        )


def log_density(positions, mean, covariance):
    offsets = positions - mean
    sq_mahalanobis = np.einsum(
        "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
    )
    return -sq_mahalanobis / 2 - np.log(2 * np.pi * np.sqrt(np.linalg.det(covariance)))


def test_mixture_outperforms_single_gaussian_without_collapsing(spark, data_dir):
    positions = brute_force.pickups(data_dir)[["lon", "lat"]].to_numpy()
    rows = np.array(collect_sorted_rows(learning.pickup_mixture(spark, data_dir)))
    weights = rows[:, 1]
    means = rows[:, 2:4]
    covariances = rows[:, [4, 6, 6, 5]].reshape(8, 2, 2)
    assert (
        weights.sum() == pytest.approx(1)
        and weights[-1] > 0
        and (np.diff(weights) <= 0).all()
    )
    assert np.linalg.eigvalsh(covariances).min() >= 1e-8
    np.testing.assert_allclose(weights @ means, positions.mean(axis=0))
    weighted_log_probs = [
        np.log(w) + log_density(positions, *params)
        for w, *params in zip(weights, means, covariances)
    ]
    baseline = log_density(
        positions, positions.mean(axis=0), np.cov(positions.T, bias=True)
    )
    assert np.logaddexp.reduce(weighted_log_probs).mean() >= baseline.mean() + 1


def test_hourly_profile_clusters_converge_and_are_numbered_by_first_square(
    spark, data_dir
):
    counts = brute_force.counts(data_dir, cx=55, cy=40, hour=24)
    is_active = counts.sum(axis=2) >= 30
    profiles = counts[is_active] / counts[is_active].sum(axis=1, keepdims=True)
    rows = collect_sorted_rows(learning.square_rhythm_groups(spark, data_dir))
    squares = brute_force.cells_where(is_active)
    assert [row[:4] for row in rows] == [
        (*s, counts[s].sum(), counts[s].argmax()) for s in squares
    ]
    labels = np.array([row[4] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centres = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centres, axis=2)
    assert [row[5] for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), labels]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.97
    assert sum(row[5] ** 2 for row in rows) <= 1.1 * reference_kmeans_cost(
        profiles, 4, starts=200
    )


def test_identical_profiles_share_a_cluster(spark):
    counts = np.array([[30, 10], [10, 30], [60, 20], [5, 5]])
    clusters_df = rhythms.cluster_hourly_profiles(
        create_weekly_points_df(spark, counts)
    )
    assert collect_sorted_rows(clusters_df, "cy", "group_id", "distance") == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
    ]


def assert_fits_better_than_rank_two(loadings_df, counts):
    table = (
        loadings_df.toArrow()
        .to_pandas()
        .pivot(index=["axis", "item"], columns="pattern")
    )
    spatial = table.loc["square"].to_numpy()
    temporal = table.loc["week_hour"].to_numpy()
    assert (spatial.shape, temporal.shape) == ((2200, 4), (168, 4))
    assert spatial.min() >= 0 and temporal.min() >= 0
    np.testing.assert_allclose(temporal.sum(axis=0), 1)
    assert (np.diff(spatial.sum(axis=0)) <= 1e-9).all()
    energies = np.linalg.svd(counts, compute_uv=False) ** 2
    assert ((spatial @ temporal.T - counts) ** 2).sum() <= energies[
        2:
    ].sum() + 1e-7 * energies.sum()


def test_demand_patterns_fit_trip_counts(spark, data_dir):
    counts = brute_force.counts(data_dir, cx=55, cy=40, week_hour=168).reshape(
        2200, 168
    )
    assert_fits_better_than_rank_two(learning.demand_patterns(spark, data_dir), counts)


@pytest.mark.parametrize("rank", [1, 2])
def test_demand_patterns_reconstruct_low_rank_counts(spark, rank):
    rng = np.random.default_rng(rank)
    counts = np.zeros((2200, 168), dtype=int)
    counts[:12] = rng.integers(0, 3, (12, rank)) @ rng.integers(0, 3, (rank, 168))
    assert_fits_better_than_rank_two(
        patterns.demand_patterns(create_weekly_points_df(spark, counts[:12])), counts
    )


def held_out(result_df):
    """Return the last two result columns as arrays indexed by square and held-out date."""
    table = result_df.toArrow().sort_by(
        [(key, "ascending") for key in ("cx", "cy", "pickup_date")]
    )
    assert table["pickup_date"][0].as_py() == date(2015, 3, 18)
    return [column.to_numpy().reshape(55, 40, 14) for column in table.columns[-2:]]


def mse_relative_to_baseline(predicted, actual):
    training_mean = actual[..., :76].mean(axis=2, keepdims=True)
    return np.mean((predicted - actual[..., 76:]) ** 2) / np.mean(
        (training_mean - actual[..., 76:]) ** 2
    )


@pytest.mark.parametrize(
    ("tables", "limit"), [("awkward", 1.05), ("sf0.001", 1.05), ("sf0.1", 0.8)]
)
def test_forecast_against_training_mean_baseline(spark, data_dirs, tables, limit):
    counts = brute_force.counts(data_dirs[tables], cx=55, cy=40, date=90)
    actual, predicted = held_out(learning.demand_forecast(spark, data_dirs[tables]))
    np.testing.assert_array_equal(actual, counts[..., 76:])
    assert predicted.min() >= 0
    assert mse_relative_to_baseline(predicted, counts) <= limit


@pytest.mark.parametrize(
    ("tables", "limit"), [("awkward", 1.1), ("sf0.001", 1.1), ("sf0.1", 0.6)]
)
def test_next_day_probability_against_training_base_rate(
    spark, data_dirs, tables, limit
):
    daily_counts = brute_force.counts(data_dirs[tables], date=90, cx=55, cy=40)
    labels = np.stack(
        [brute_force.gi_star(counts) >= 1.96 for counts in daily_counts], axis=2
    )
    is_hot, probability = held_out(
        learning.next_day_hot_squares(spark, data_dirs[tables])
    )
    np.testing.assert_array_equal(is_hot, labels[..., 76:])
    assert 0 <= probability.min() and probability.max() <= 1
    assert mse_relative_to_baseline(probability, labels) <= limit


@pytest.mark.parametrize(
    ("model", "truth", "unseen_from", "checked_until"),
    [
        (forecast.demand_forecast, "actual", "2015-03-18", "2015-03-31"),
        (outlook.next_day_hot_squares, "is_hot", "2015-03-22", "2015-03-22"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, data_dirs, model, truth, unseen_from, checked_until
):
    points_df = read_points(spark, data_dirs["sf0.001"])
    full_df, truncated_df = (
        model(df, learning.TRAINING)
        .where(f"pickup_date <= '{checked_until}'")
        .drop(truth)
        for df in (points_df, points_df.where(f"date(ts) < '{unseen_from}'"))
    )
    assert_same_rows(full_df, truncated_df)
