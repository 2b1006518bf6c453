"""Brute-force reference implementations of the analyses, using dense arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import product

import numpy as np
import pandas as pd

from hotcells.plans import sql_parts as sql
from tests.comparing import run_sql

Cell = tuple[int, ...]


@cache
def pickups(data_dir: str) -> pd.DataFrame:
    """Load the pickups in ``data_dir`` with DuckDB, adding grid indices and time steps."""
    query = f"""
    WITH {sql.PICKUPS}
    SELECT trip_id, ts, lon, lat, cx, cy, t - 1 AS day, {sql.DAY_OF_QUARTER} AS date,
           hour(ts) AS hour, 24 * (isodow(ts) - 1) + hour(ts) AS week_hour,
           floor((lon + 74.25e0) / 1e-3)::INT AS street_x,
           floor((lat - 40.5e0) / 1e-3)::INT AS street_y, {sql.parse_number_sql("fare_amount")} AS fare
    FROM pickups"""
    return run_sql(query, data_dir).to_pandas()


def counts(data_dir: str, **sizes: int) -> np.ndarray:
    """Return a histogram of pickups over the named columns, excluding out-of-range values."""
    bin_edges = [np.arange(size + 1) - 0.5 for size in sizes.values()]
    return np.histogramdd(pickups(data_dir)[list(sizes)].to_numpy(), bin_edges)[
        0
    ].astype(int)


def around(cell: Cell, shape: tuple[int, ...]) -> Iterator[Cell]:
    """Return the cell's Moore neighbourhood, including the cell itself, in index order."""
    return product(
        *(range(max(i - 1, 0), min(i + 2, size)) for i, size in zip(cell, shape))
    )


def neighbourhood_sums(
    values: np.ndarray, weights: np.ndarray | None = None, wraps: bool = False
) -> np.ndarray:
    """Return each cell's weighted neighbourhood sum. If ``wraps``, the last axis is periodic."""
    weights = np.ones((3,) * values.ndim, dtype=int) if weights is None else weights
    pad_widths = [(size // 2,) * 2 for size in weights.shape]
    padded = np.pad(values, [*pad_widths[:-1], (0, 0)])
    padded = np.pad(
        padded,
        [(0, 0)] * (values.ndim - 1) + pad_widths[-1:],
        "wrap" if wraps else "constant",
    )
    return sum(
        weight
        * padded[tuple(slice(i, i + size) for i, size in zip(offset, values.shape))]
        for offset, weight in np.ndenumerate(weights)
    )


def gi_star(
    values: np.ndarray, weights: np.ndarray | None = None, wraps: bool = False
) -> np.ndarray:
    """Return each cell's Getis-Ord Gi* z-score, or NaN where it is undefined."""
    weights = np.ones((3,) * values.ndim, dtype=int) if weights is None else weights
    s = neighbourhood_sums(values, weights, wraps)
    w, q = (
        neighbourhood_sums(np.ones_like(values), weights**power, wraps)
        for power in (1, 2)
    )
    denominator = values.std() * np.sqrt((values.size * q - w * w) / (values.size - 1))
    return (s - values.mean() * w) / np.where(denominator > 0, denominator, np.nan)


def ranking(scores: np.ndarray) -> list[Cell]:
    """Return the non-NaN cells by descending score, breaking ties by cell index."""
    return sorted(
        cells_where(~np.isnan(scores)), key=lambda cell: (-scores[cell], cell)
    )


def cells_where(mask: np.ndarray) -> list[Cell]:
    return list(map(tuple, np.argwhere(mask).tolist()))


def find_connected_components(
    mask: np.ndarray,
    neighbours: Callable[[Cell, tuple[int, ...]], Iterable[Cell]] = around,
) -> list[set[Cell]]:
    """Find the connected components of ``mask`` by flood fill."""
    unvisited, components = set(cells_where(mask)), []
    while unvisited:
        members = [unvisited.pop()]
        for cell in members:
            reached = unvisited.intersection(neighbours(cell, mask.shape))
            unvisited -= reached
            members.extend(reached)
        components.append(set(members))
    return components


def side_by_side(cell: Cell, shape: tuple[int, ...]) -> list[Cell]:
    return [
        c for c in around(cell, shape) if sum(abs(a - b) for a, b in zip(c, cell)) == 1
    ]


def select_separated_cells(ranked: Iterable[Cell], gap: int) -> list[Cell]:
    selected: list[Cell] = []
    for cell in ranked:
        if all(
            max(abs(a - b) for a, b in zip(cell, other)) > gap for other in selected
        ):
            selected.append(cell)
    return selected


def amoeba(values: np.ndarray, min_z: float) -> list[tuple[float, Cell, set[Cell]]]:
    """Return non-overlapping AMOEBA clusters as ``(score, seed, members)``, highest score first."""
    mean = values.mean()
    stddev = values.std()
    size = values.size

    def z_score(total: int, n_cells: int) -> float:
        return (total - mean * n_cells) / (
            stddev * (n_cells * (size - n_cells) / (size - 1)) ** 0.5
        )

    def grow_cluster(seed: Cell) -> tuple[float, Cell, set[Cell]]:
        members, visited, frontier, total = {seed}, {seed}, [seed], values[seed]
        while frontier:
            candidates = {
                other for cell in frontier for other in side_by_side(cell, values.shape)
            } - visited
            visited |= candidates
            frontier = []
            for cell in sorted(candidates, key=lambda cell: (-values[cell], cell)):
                if z_score(total + values[cell], len(members) + 1) <= z_score(
                    total, len(members)
                ):
                    break
                members.add(cell)
                frontier.append(cell)
                total += values[cell]
        return z_score(total, len(members)), seed, members

    clusters, assigned_cells = [], set()
    for z, seed, members in sorted(
        map(grow_cluster, cells_where(values > mean)), key=lambda c: (-c[0], c[1])
    ):
        if z >= min_z and assigned_cells.isdisjoint(members):
            clusters.append((z, seed, members))
            assigned_cells |= members
    return clusters
