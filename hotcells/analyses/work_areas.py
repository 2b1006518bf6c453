"""Spatial partitioning of an area into rectangles with roughly equal point counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.functions.literals import double
from hotcells.grid import STUDY_AREA, Envelope
from hotcells.lattice import Axis, Lattice
from hotcells.operators.cube import all_cells, with_counts
from hotcells.operators.points import filter_to_area
from hotcells.runtime import stored

# Each split has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def balanced_tiles(
    points: DataFrame,
    area: Envelope = STUDY_AREA,
    num_strips: int = 8,
    num_tiles: int = 4,
) -> DataFrame:
    """Split the area west to east into ``num_strips``, and each south to north into ``num_tiles``.

    Splits are approximate quantiles, but the counts ``n`` are exact. A point on a split belongs to
    the bucket that starts there, so identical coordinates land in the same tile.
    """
    positions = stored(filter_to_area(points, area).select("lon", "lat"))
    x_splits = positions.agg(_quantile_splits("lon", num_strips)).first()[0]
    x_edges = _bucket_edges(area.x1, x_splits, area.x2, num_strips)
    bucketed = positions.selectExpr(
        "lat",
        f"{_bucket_index_sql('lon', _double_array_sql(x_edges), num_strips)} AS strip",
    )

    y_splits = dict(
        bucketed.groupBy("strip").agg(_quantile_splits("lat", num_tiles)).collect()
    )
    y_arrays = (
        _double_array_sql(_bucket_edges(area.y1, y_splits.get(s), area.y2, num_tiles))
        for s in range(num_strips)
    )
    y_edges = f"array({', '.join(y_arrays)})[strip]"
    grouped = bucketed.groupBy(
        "strip", F.expr(f"{_bucket_index_sql('lat', y_edges, num_tiles)} AS tile")
    )

    lattice = Lattice((Axis("strip", num_strips), Axis("tile", num_tiles)))
    rectangles = all_cells(points.sparkSession, lattice).selectExpr(
        "*",
        f"{_double_array_sql(x_edges)}[strip] AS x1",
        f"{_double_array_sql(x_edges)}[strip + 1] AS x2",
        f"{y_edges}[tile] AS y1",
        f"{y_edges}[tile + 1] AS y2",
    )
    return with_counts(rectangles, grouped.agg(F.expr("count(*) AS n")), lattice.keys)


def _quantile_splits(column: str, num_buckets: int) -> Column:
    """Approximate each quantile bucket's lower bound. The first is the minimum, not a split."""
    return F.percentile_approx(
        column, [j / num_buckets for j in range(num_buckets)], QUANTILE_ACCURACY
    )


def _bucket_edges(
    low: float, splits: Sequence[float] | None, high: float, num_buckets: int
) -> list[float]:
    """Return all bucket edges, falling back to equal-width buckets if there were no points."""
    return (
        [low, *splits[1:], high]
        if splits
        else list(np.linspace(low, high, num_buckets + 1))
    )


def _double_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(map(double, values))})"


def _bucket_index_sql(column: str, edges: str, num_buckets: int) -> str:
    return " + ".join(
        ["0", *(f"int({column} >= {edges}[{j}])" for j in range(1, num_buckets))]
    )
