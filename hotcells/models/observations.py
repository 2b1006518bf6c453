"""Iterative model fitting on a distributed dataset of weighted feature vectors.

Each iteration scans all rows and collects only small arrays of sums. The models converge to local
optima, so each is fitted from several initialisations. All candidates share each scan, and the
worse half is pruned at regular intervals (successive halving).
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.operators.ranking import top_k
from hotcells.runtime import stored

MAX_PASSES = 500
PASSES_PER_HEAT = 5

# Maps a batch of row vectors and their weights to an array that can be summed across batches.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ConvergenceWarning(RuntimeWarning):
    """A model did not converge within the iteration limit; the best fit so far is returned."""


class WeightedSample(NamedTuple):
    """Sampled vectors and their exponential arrival times, earliest first."""

    vectors: np.ndarray
    times: np.ndarray


class Fit(Protocol):
    """A candidate model, with the ``loss`` measured in its last iteration."""

    loss: float
    is_settled: bool

    def sums(self, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one batch's sufficient statistics for the next update."""

    def advanced(self, sums: np.ndarray) -> Self:
        """Return the model updated from the aggregated statistics."""


def map_feature_vectors(
    function: Callable[[np.ndarray], np.ndarray], result_type: str
) -> Column:
    """Apply ``function`` as an Arrow UDF that maps a ``features`` matrix to one value per row."""

    @F.arrow_udf(result_type)
    def apply(features: pa.Array) -> pa.Array:
        return pa.array(function(_to_matrix(features)))

    return apply("features")


def time_profiles(cube: DataFrame, steps: int) -> DataFrame:
    """Return each non-empty square's total ``n`` and dense ``counts`` by zero-based time step."""
    return (
        cube.groupBy("cx", "cy")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("map_from_entries(collect_list(struct(t, n))) AS by_t"),
        )
        .withColumn(
            "counts",
            F.expr(f"transform(sequence(0, {steps - 1}), t -> nvl(by_t[t], 0D))"),
        )
        .drop("by_t")
    )


class Observations:
    """Distinct rows with ``features``, an array of doubles, and a positive ``weight``."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = stored(df)
        self._vectors = self.rows.selectExpr("features", "double(weight) AS weight")

    def heaviest(self, count: int) -> np.ndarray:
        """Return the top ``count`` vectors by weight."""
        top_rows = (
            self._vectors.orderBy(F.desc("weight"), "features").limit(count).collect()
        )
        return np.array([row.features for row in top_rows])

    def draw(
        self,
        weight_fns: Sequence[Callable[[np.ndarray], np.ndarray]],
        seed: int,
        count: int = 1,
    ) -> dict[int, WeightedSample]:
        """Return a weighted sample of up to ``count`` rows per function, keyed by function index.

        A row's sampling weight is its ``weight`` times the function's value; rows where this is
        zero are never sampled. Sampling uses exponential clocks derived from a hash of each row,
        so the result does not depend on partitioning.
        """

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors, weights = (
                    _to_matrix(batch["features"]),
                    batch["weight"].to_numpy(),
                )
                variates = -np.log((_to_matrix(batch["luck"]) % 2**52 + 0.5) / 2**52)
                priorities = (
                    np.array([weights * fn(vectors) for fn in weight_fns]) / variates.T
                )
                sample_size = min(count, len(batch))
                indices = priorities.argpartition(-sample_size)[
                    :, -sample_size:
                ].ravel()
                draw_ids = np.arange(len(weight_fns)).repeat(sample_size)
                columns = [
                    draw_ids,
                    priorities[draw_ids, indices],
                    batch["features"].take(indices),
                ]
                yield pa.record_batch(columns, names=["draw", "speed", "features"])

        hashes_sql = ", ".join(
            f"xxhash64(row, {index})" for index in range(len(weight_fns))
        )
        hashed = self.rows.selectExpr("*", f"xxhash64({seed:d}, *) AS row").selectExpr(
            "features", "weight", f"array({hashes_sql}) AS luck"
        )
        candidates = hashed.mapInArrow(
            sample_partition, "draw long, speed double, features array<double>"
        )
        sampled = top_k(
            candidates.where("speed > 0"), [F.desc("speed")], count, by=["draw"]
        )
        ranked = sorted(sampled.select("draw", "rank", "features", "speed").collect())
        samples = {}
        for index, rows in groupby(ranked, key=lambda row: row.draw):
            *_, vectors, priorities = map(np.array, zip(*rows))
            samples[index] = WeightedSample(vectors, 1 / priorities)
        return samples

    def totals(self, statistics: Sequence[Statistic]) -> list[np.ndarray]:
        """Sum each statistic over all rows in a single pass and return the flattened results."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in filter(len, batches):
                inputs = _to_matrix(batch["features"]), batch["weight"].to_numpy()
                for index, statistic in enumerate(statistics):
                    totals[index] = totals.get(index, 0) + statistic(*inputs).ravel()
            for index, values in totals.items():
                columns = [np.full(len(values), index), np.arange(len(values)), values]
                yield pa.record_batch(columns, names=["number", "place", "value"])

        partials = self._vectors.mapInArrow(
            sum_partition, "number long, place long, value double"
        )
        sums = (
            partials.groupBy("number", "place")
            .agg(F.expr("sum(value) AS value"))
            .toArrow()
        )
        sums = sums.sort_by([("number", "ascending"), ("place", "ascending")])
        offsets = np.searchsorted(sums["number"], np.arange(1, len(statistics)))
        return np.split(sums["value"].to_numpy(), offsets)

    def best_fit[Model: Fit](
        self, starts: list[Model], prepare: Callable[[list[Model]], list[Model]] = list
    ) -> Model:
        """Iterate until the remaining candidates converge and return the one with the lowest loss.

        ``prepare`` is applied to the unconverged candidates before each iteration.
        """
        fits = starts
        for iteration in range(1, MAX_PASSES + 1):
            active_fits = prepare([fit for fit in fits if not fit.is_settled])
            sums = self.totals([fit.sums for fit in active_fits])
            fits = [fit for fit in fits if fit.is_settled]
            fits += [
                fit.advanced(stats)
                for fit, stats in zip(active_fits, sums, strict=True)
            ]
            fits.sort(key=lambda fit: fit.loss)
            if iteration % PASSES_PER_HEAT == 0:
                fits = fits[: math.ceil(len(fits) / 2)]
            if all(fit.is_settled for fit in fits):
                break
        else:
            warnings.warn(
                f"no fit settled in {MAX_PASSES} passes",
                ConvergenceWarning,
                stacklevel=2,
            )
        return fits[0]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
