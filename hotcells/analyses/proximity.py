"""Count pickups that are close in space and time without a self-join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.clock import epoch_second
from hotcells.grid import STREET_GRID, Grid
from hotcells.operators.batches import as_matrix, rebatch_by_group
from hotcells.operators.cube import assign_cells
from hotcells.operators.lookup import make_id_filter
from hotcells.operators.neighbourhood import Tiling
from hotcells.runtime import checkpoint, stored

SPACE_TIME_KEYS = ["cx", "cy", "second"]

# Tile width as a multiple of the search radius. Bounds the number of space-time keys per tile.
TILE_WIDTH_IN_RADII = 32


def count_nearby_pickups(
    points: DataFrame, grid: Grid = STREET_GRID, seconds: int = 60
) -> DataFrame:
    """Count pickups (``n``), those with neighbours (``accompanied``) and ``links`` per square.

    A pickup has one link per neighbour: a row of another trip in the same or an adjacent square, at
    most ``seconds`` apart. All rows near each (square, second) key are counted, then same-trip
    matches are subtracted: the row itself and, for the few duplicated trips, its nearby duplicates.
    """
    second = epoch_second("ts").alias("second")
    pickups = stored(
        assign_cells(points, grid.flat).select("trip_id", "cx", "cy", second)
    )
    duplicate_ids = checkpoint(pickups.groupBy("trip_id").count().where("count > 1"))
    duplicate_counts = (
        pickups.transform(make_id_filter(duplicate_ids, "trip_id"))
        .groupBy("trip_id", *SPACE_TIME_KEYS)
        .agg(F.expr("count(*) AS n"))
    )
    same_trip_links = _with_nearby_counts(
        duplicate_counts, seconds, by=["trip_id"]
    ).selectExpr(*SPACE_TIME_KEYS, "0L AS n", "n * (nearby - 1) AS own_links")
    counts = (
        pickups.selectExpr(*SPACE_TIME_KEYS, "1L AS n", "1L AS own_links")
        .unionByName(same_trip_links)
        .groupBy(*SPACE_TIME_KEYS)
        .agg(F.expr("sum(n) AS n"), F.expr("sum(own_links) AS own_links"))
    )
    # Within a space-time key, rows of different trips are neighbours, and rows of the same trip
    # share their neighbours. So either every row for a key has a neighbour, or none does.
    return (
        _with_nearby_counts(counts, seconds)
        .selectExpr("cx", "cy", "n", "n * nearby - own_links AS links")
        .groupBy("cx", "cy")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(IF(links > 0, n, 0)) AS accompanied"),
            F.expr("sum(links) AS links"),
        )
    )


def _with_nearby_counts(
    counts: DataFrame, seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``nearby``, the sum of ``n`` over the 3x3 neighbourhood within +/- ``seconds``."""
    radii = dict(zip(SPACE_TIME_KEYS, (1, 1, seconds)))
    tiling = Tiling(
        {name: TILE_WIDTH_IN_RADII * max(r, 1) for name, r in radii.items()}, radii
    )
    tile_keys = tiling.keys
    partition_keys = [*by, *reversed(tiling.keys)]
    widths = np.array(list(tiling.width.values()))

    def sum_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tile_ids in rebatch_by_group(batches, partition_keys):
            local_coords = (
                as_matrix(table, SPACE_TIME_KEYS) - as_matrix(table, tile_keys) * widths
            )
            nearby_counts = _sum_nearby(
                tile_ids, local_coords, table["n"].to_numpy(), seconds
            )
            yield from table.append_column(
                "nearby", pa.array(nearby_counts)
            ).to_batches()

    tiles = (
        tiling.assign(counts)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
    )
    summed = tiles.mapInArrow(sum_tiles, tiles.selectExpr("*", "n AS nearby").schema)
    return summed.where(tiling.owns()).drop(*tile_keys)


def _sum_nearby(
    tile_ids: np.ndarray, local_coords: np.ndarray, counts: np.ndarray, seconds: int
) -> np.ndarray:
    """Sum nearby counts using prefix sums over a flattened (tile, x, y, second) index."""
    padding = np.array([1, 1, seconds])
    padded = local_coords - local_coords.min(axis=0) + padding
    width, height, duration = padded.max(axis=0) + padding + 1
    flat_indices = np.ravel_multi_index(
        (tile_ids, *padded.T), (tile_ids[-1] + 1, width, height, duration)
    )
    order = np.argsort(flat_indices)
    sorted_indices = flat_indices[order]
    prefix_sums = np.concatenate([[0], np.cumsum(counts[order])])
    nearby_counts = np.zeros(len(counts), dtype=np.int64)
    for dx, dy in product((-1, 0, 1), repeat=2):
        neighbour_indices = sorted_indices + (dx * height + dy) * duration
        start, stop = np.searchsorted(
            sorted_indices,
            [neighbour_indices - seconds, neighbour_indices + seconds + 1],
        )
        nearby_counts[order] += prefix_sums[stop] - prefix_sums[start]
    return nearby_counts
