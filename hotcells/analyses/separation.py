"""Rank hot spots with non-maximum suppression so that one location cannot dominate the results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hotcells.lattice import Lattice
from hotcells.operators.batches import as_matrix
from hotcells.operators.graphs import cubic_tiling
from hotcells.operators.ranking import with_rank
from hotcells.operators.scoring import hot_cells, score_ranking_order
from hotcells.runtime import checkpoint

OPEN, CHOSEN, SKIPPED = range(3)


def find_separated_hotspots(
    cube: DataFrame, lattice: Lattice, gap: int = 2
) -> DataFrame:
    """Rank hot cells by score, skipping any within Chebyshev distance ``gap`` of a selected one."""
    selected = suppress_non_maxima(hot_cells(cube, lattice), lattice, gap)
    return with_rank(selected, score_ranking_order(lattice)).selectExpr(
        "int(rank) AS rank", *lattice.keys, "z"
    )


def suppress_non_maxima(scores: DataFrame, lattice: Lattice, gap: int) -> DataFrame:
    """Apply non-maximum suppression per tile, with the same result as a sequential greedy pass.

    Each tile resolves every cell that does not depend on an unresolved cell outside its boundary.
    Tiles then exchange their halo cells and repeat until all cells are resolved.
    """
    keys = lattice.keys
    tiling = cubic_tiling(lattice, reach=gap)

    def resolve_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("z", "descending"), *((key, "ascending") for key in keys)]
        )
        coords = as_matrix(tile, keys)
        states = _resolve_tile_states(
            coords, tile["state"].to_numpy(), tile["own"].to_numpy(), gap
        )
        return (
            tile.select([*keys, "z"])
            .append_column("state", pa.array(states))
            .filter(tile["own"])
        )

    cells = scores.selectExpr(*keys, "z", f"{OPEN} AS state")
    schema = cells.schema.toNullable()
    while True:
        tiles = (
            tiling.assign(cells).withColumn("own", tiling.owns()).groupBy(*tiling.keys)
        )
        cells = checkpoint(
            tiles.applyInArrow(resolve_tile, schema).where(f"state != {SKIPPED}")
        )
        if cells.where(f"state = {OPEN}").isEmpty():
            return cells.drop("state")


def _resolve_tile_states(
    coords: np.ndarray, states: np.ndarray, is_owned: np.ndarray, gap: int
) -> np.ndarray:
    """Return the updated states of one tile's cells, which must be sorted by descending score."""
    local_coords = coords - coords.min(axis=0)
    near_selected, near_unresolved = np.zeros(
        (2, *(local_coords.max(axis=0) + 1)), dtype=bool
    )
    states = states.copy()
    for row, coord in enumerate(map(tuple, local_coords.tolist())):
        if states[row] == OPEN and near_selected[coord]:
            states[row] = SKIPPED
            continue
        if is_owned[row] and not near_unresolved[coord]:
            states[row] = CHOSEN
        neighbourhood = tuple(
            slice(max(position - gap, 0), position + gap + 1) for position in coord
        )
        (near_selected if states[row] == CHOSEN else near_unresolved)[
            neighbourhood
        ] = True
    return states
