"""Connected components and pointer jumping in a logarithmic number of passes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.lattice import Lattice
from hotcells.operators.batches import as_matrix
from hotcells.operators.lookup import is_small, lookup_join, salted_join
from hotcells.operators.neighbourhood import Tiling
from hotcells.runtime import BROADCAST_LIMIT_BYTES, checkpoint, stored

CELLS_PER_TILE = 2**15
JUMPS_PER_PASS = 3

Offsets = Sequence[tuple[int, ...]]


def touching(lattice: Lattice, along: Sequence[str] | None = None) -> Offsets:
    """Return offsets to cells sharing a side or corner, on the ``along`` axes (default: all)."""
    steps = (
        (-1, 0, 1) if key in (along or lattice.keys) else (0,) for key in lattice.keys
    )
    return [offset for offset in product(*steps) if any(offset)]


def facing(lattice: Lattice) -> Offsets:
    """Return offsets to cells sharing a full side (the von Neumann neighbourhood)."""
    return [offset for offset in touching(lattice) if sum(map(abs, offset)) == 1]


def cubic_tiling(lattice: Lattice, reach: int) -> Tiling:
    """Build a tiling with about ``CELLS_PER_TILE`` cells per tile and equal width on every axis."""
    if any(axis.wraps for axis in lattice.axes):
        raise ValueError("tiles do not see across the ends of an axis that wraps")
    width = round(CELLS_PER_TILE ** (1 / len(lattice.axes)))
    return Tiling(
        dict.fromkeys(lattice.keys, width), dict.fromkeys(lattice.keys, reach)
    )


def neighbour_rows(coords: np.ndarray, offsets: Offsets) -> np.ndarray:
    """Return the neighbour's row index for each cell and unit offset, or -1 if there is none."""
    local_coords = coords - coords.min(axis=0) + 1
    shape = local_coords.max(axis=0) + 2
    ids = np.ravel_multi_index(local_coords.T, shape)
    neighbour_ids = np.column_stack(
        [np.ravel_multi_index((local_coords + step).T, shape) for step in offsets]
    )
    order = np.argsort(ids)
    rows = order[np.searchsorted(ids, neighbour_ids, sorter=order) % len(ids)]
    return np.where(ids[rows] == neighbour_ids, rows, -1)


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node in its component, given in-memory edges ``(a, b)``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def resolve_roots(
    pointers: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Resolve a forest of ``(node, parent)`` rows to ``(node, root, depth)`` by pointer jumping.

    A root is its own parent, and every parent must also be a node. Each pass composes the jumps
    from the previous pass, multiplying the distance covered. Resolved nodes are not advanced
    again, and skewed join keys are salted across tasks. Other columns are passed through
    unchanged.
    """
    passthrough_cols = [name for name in pointers.columns if name != "parent"]
    paths = checkpoint(
        pointers.selectExpr(
            *passthrough_cols,
            "parent AS root",
            "int(node != parent) AS depth",
            "node = parent AS arrived",
        )
    )
    jump_exprs = [
        *passthrough_cols,
        "jump.root",
        "depth + jump.depth AS depth",
        "jump.arrived",
    ]
    fits_in_broadcast = is_small(paths, broadcast_limit)
    while not (unresolved := paths.where("NOT arrived")).isEmpty():
        jumps = paths.selectExpr("node AS root", "struct(root, depth, arrived) AS jump")
        if fits_in_broadcast:
            for _ in range(JUMPS_PER_PASS):
                unresolved = unresolved.join(F.broadcast(jumps), "root").selectExpr(
                    *jump_exprs
                )
        else:
            unresolved = salted_join(unresolved, jumps, ["root"]).selectExpr(
                *jump_exprs
            )
        paths = checkpoint(paths.where("arrived").unionByName(unresolved))
    return paths.drop("arrived")


def merge_linked(edges: DataFrame) -> DataFrame:
    """Return the connected components of undirected edges ``(a, b)`` as ``(node, root)``.

    The root is the minimum node in the component. Each node points to the minimum of itself and
    its neighbours, the resulting trees are contracted to their roots, and the remaining edges
    between trees are merged recursively.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), named_struct('a', b, 'b', a)))"
    )
    parents = symmetric_edges.groupBy(F.expr("a AS node")).agg(
        F.expr("min(least(a, b)) AS parent")
    )
    roots = resolve_roots(parents).select("node", "root")
    contracted_edges = _relabel(_relabel(edges, "a", roots), "b", roots).where("a != b")
    if contracted_edges.isEmpty():
        return roots
    return _relabel(roots, "root", merge_linked(stored(contracted_edges.distinct())))


def label_components(cells: DataFrame, lattice: Lattice, offsets: Offsets) -> DataFrame:
    """Add ``component``, the minimum id of the cells connected to each row through ``offsets``.

    Tiles of bounded size are labelled independently. A cell near a boundary is labelled by several
    tiles, which creates edges between their labels. Only those edges need a distributed merge.
    """
    keys = lattice.keys
    tiling = cubic_tiling(lattice, reach=1)

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell_id")
        coords = as_matrix(tile, keys)
        root_indices = _label_tile_components(neighbour_rows(coords, offsets))
        return tile.append_column("component", tile["cell_id"].take(root_indices))

    tiled = tiling.assign(cells.withColumn("cell_id", lattice.cell_id()))
    schema = tiled.selectExpr("*", "cell_id AS component").schema.toNullable()
    labelled = checkpoint(tiled.groupBy(*tiling.keys).applyInArrow(label_tile, schema))
    owned_cells = labelled.where(tiling.owns())
    halo_cells = labelled.where(~tiling.owns()).selectExpr("cell_id", "component AS b")
    edges = owned_cells.join(halo_cells, "cell_id").selectExpr("component AS a", "b")
    roots = merge_linked(checkpoint(edges.where("a != b").distinct()))
    return _relabel(owned_cells, "component", roots).select(*cells.columns, "component")


def _label_tile_components(neighbours: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its connected component within the tile."""
    rows, directions = np.nonzero(neighbours >= 0)
    return local_connected_components(
        len(neighbours), rows, neighbours[rows, directions]
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    mapping = roots.selectExpr(f"node AS {column}", "root AS replacement")
    joined = lookup_join(df, mapping, [column], "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        *df.columns
    )
