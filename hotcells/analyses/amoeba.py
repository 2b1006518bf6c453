"""Detect irregularly shaped hot spot clusters with AMOEBA.

Implements the method of Aldstadt and Getis, Geographical Analysis 38(4), 2006, in the constructive
form of Duque et al., Journal of Geographical Systems 13, 2011. Starting from a seed, the frontier
(cells sharing a side with the latest additions) is evaluated in descending count order, and cells
are added while the cluster's Gi* increases. Rejected cells are not revisited.

Each task grows a group of nearby seeds and receives only the tiles their clusters reach. The
initial tiles are an estimate: a cluster that reaches their boundary stops and is retried in the
next pass with a larger search radius. Task input size therefore depends on the extent of its own
clusters, not of the surrounding connected area. Identical clusters are deduplicated before overlaps
are resolved, and membership is materialised only for the selected clusters.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hotcells.lattice import Lattice
from hotcells.operators.batches import as_matrix
from hotcells.operators.cube import moments
from hotcells.operators.graphs import facing, neighbour_rows
from hotcells.operators.lookup import lookup_join
from hotcells.operators.ranking import with_rank
from hotcells.runtime import core_count, interim_tables, release_tables, stored

SEEDS_PER_TASK = 256

# Tile width in cells (also the initial search radius), and the radius multiplier for each retry.
TILE_WIDTH, WIDENING = 8, 3

# Each cluster in a batch needs one flag per cell; this caps the number of flags per batch.
MOST_FLAGS = 2**20

ScoreFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_amoeba_clusters(
    cube: DataFrame, lattice: Lattice, alpha: float = 0.05
) -> DataFrame:
    """Return one row per cluster cell, with the cluster's ``cells``, ``pickups`` and ``z``.

    Every cell above the mean is a seed, and only those cells can be members. A cluster is
    significant if its one-sided p-value is below ``alpha`` after Bonferroni correction over all
    cells. Significant clusters are selected greedily by descending score, skipping any that overlap
    one already selected. ``cluster_id`` is zero-based.
    """
    if any(axis.wraps for axis in lattice.axes):
        raise ValueError("tiles do not see across the ends of an axis that wraps")
    mean, sd = moments(cube, lattice).first()
    size = lattice.size

    def gi_star(pickups: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return (pickups - mean * cells) / (
            sd * np.sqrt(cells * (size - cells) / (size - 1))
        )

    above_mean = cube.where(F.col("n") > mean)
    is_significant = F.col("z") >= -NormalDist().inv_cdf(alpha / size)
    with interim_tables(cube.sparkSession) as keep:
        seeds = stored(
            above_mean.select(*lattice.keys, "n", lattice.cell_id().alias("cell"))
        )
        scored = _score_seeds(seeds, lattice, gi_star).where(is_significant)
        by_cluster = scored.groupBy("peak", "cells", "pickups", "fingerprint")
        cluster_stats = stored(
            scored.join(
                by_cluster.agg(F.min("seed").alias("seed")), "seed", "left_semi"
            )
        )
        members = _select_non_overlapping_clusters(
            seeds, cluster_stats, lattice, gi_star
        )
        ranked = with_rank(
            cluster_stats.join(members, "seed", "left_semi"), [F.desc("z"), "seed"]
        )
        output_cols = ("n", "cell = seed AS is_seed", "cells", "pickups", "z")
        cluster_cells = lookup_join(members.join(seeds, "cell"), ranked, ["seed"])
        return keep(
            cluster_cells.selectExpr("rank AS cluster_id", *lattice.keys, *output_cols)
        )


class Terrain:
    """The seed cells in one task's tiles, sorted by descending count."""

    def __init__(
        self, table: pa.Table, lattice: Lattice, score_fn: ScoreFunction
    ) -> None:
        self.table = table.sort_by([("n", "descending"), ("cell", "ascending")])
        self.ids, self.counts = (
            self.table["cell"].to_numpy(),
            self.table["n"].to_numpy(),
        )
        self.taken = np.zeros(len(table), bool)
        self.seeds_at_once = max(1, MOST_FLAGS // len(table))
        self.addresses = as_matrix(self.table, lattice.keys)
        self._neighbours = neighbour_rows(self.addresses, facing(lattice))
        self._score = score_fn

    def grow(self, starts: np.ndarray) -> np.ndarray:
        """Grow a cluster from each start row and return a (cluster, row) membership mask.

        A cluster stops growing once it contains a ``taken`` cell.
        """
        counts, size = self.counts, len(self.counts)
        cluster, row = np.arange(len(starts)), starts
        cells = np.ones(len(starts))
        pickups = counts[starts].astype(float)
        visited, members = np.zeros((2, len(starts), size), bool)
        visited[cluster, row] = members[cluster, row] = True
        while len(cluster):
            cluster = np.repeat(cluster, self._neighbours.shape[1])
            row = self._neighbours[row].ravel()
            unvisited = (row >= 0) & ~visited[cluster, row]
            cluster, row = np.divmod(np.unique((cluster * size + row)[unvisited]), size)
            visited[cluster, row] = True

            cells_after = cells[cluster] + _grouped_cumsum(np.ones(len(row)), cluster)
            pickups_after = pickups[cluster] + _grouped_cumsum(counts[row], cluster)
            score_before = self._score(pickups_after - counts[row], cells_after - 1)
            no_improvement = self._score(pickups_after, cells_after) <= score_before
            accepted = _grouped_cumsum(no_improvement, cluster) == 0

            cluster, row = cluster[accepted], row[accepted]
            members[cluster, row] = True
            np.add.at(cells, cluster, 1)
            np.add.at(pickups, cluster, counts[row])
            is_active = ~np.isin(cluster, cluster[self.taken[row]])
            cluster, row = cluster[is_active], row[is_active]
        return members


def _score_seeds(
    seeds: DataFrame, lattice: Lattice, score_fn: ScoreFunction
) -> DataFrame:
    """Compute each seed's cluster statistics, peak cell, bounding box and membership hash."""
    keys = lattice.keys
    axis_min, axis_max = np.array([(axis.first, axis.last) for axis in lattice.axes]).T

    def score_group(table: pa.Table) -> pa.Table:
        terrain = Terrain(table, lattice, score_fn)
        starts = np.flatnonzero(terrain.table["grows_here"].to_numpy())
        assigned_seeds = terrain.table.take(starts)
        coords = terrain.addresses
        low = as_matrix(assigned_seeds, [f"low_{key}" for key in keys]).min(axis=0)
        high = as_matrix(assigned_seeds, [f"high_{key}" for key in keys]).max(axis=0)
        on_boundary = (coords <= low) & (low > axis_min) | (coords >= high) & (
            high < axis_max
        )
        terrain.taken = on_boundary.any(axis=1)
        aggregations = [
            (np.add, np.ones(len(table), np.int64)),
            (np.add, terrain.counts),
            (np.bitwise_xor, terrain.table["mark"].to_numpy()),
            (np.logical_or, terrain.taken),
            *(
                (ufunc, coord)
                for coord in coords.T
                for ufunc in (np.minimum, np.maximum)
            ),
        ]
        batches = []
        for offset in range(0, len(starts), terrain.seeds_at_once):
            seed_rows = starts[offset : offset + terrain.seeds_at_once]
            clusters, rows = np.nonzero(terrain.grow(seed_rows))
            cluster_offsets = np.searchsorted(clusters, np.arange(len(seed_rows)))
            cells, pickups, *other_cols = (
                f.reduceat(values[rows], cluster_offsets) for f, values in aggregations
            )
            seed_cols = [
                terrain.ids[seed_rows],
                terrain.ids[rows[cluster_offsets]],
                score_fn(pickups, cells),
            ]
            batches.append(
                pa.record_batch(
                    [*seed_cols, cells, pickups, *other_cols], names=schema.names
                )
            )
        return pa.Table.from_batches(batches)

    schema = StructType.fromDDL(
        "seed long, peak long, z double, cells long, pickups long, fingerprint long,"
        f" stopped boolean, {', '.join(f'low_{key} int, high_{key} int' for key in keys)}"
    )
    hashed_seeds = seeds.withColumn("mark", F.xxhash64("cell"))
    pending = seeds.selectExpr("cell AS seed")
    radius = TILE_WIDTH
    completed = []
    while not completed or not pending.isEmpty():
        bounds = {"room": F.lit(radius)}
        for axis, coord in zip(lattice.axes, lattice.cell_at("seed"), strict=True):
            bounds[f"low_{axis.name}"] = F.greatest(coord - radius, F.lit(axis.first))
            bounds[f"high_{axis.name}"] = F.least(coord + radius, F.lit(axis.last))
        seed_groups = _partition_seeds(
            hashed_seeds, pending.withColumns(bounds), lattice
        )
        scored = stored(seed_groups.applyInArrow(score_group, schema))
        completed.append(scored.where("NOT stopped").withColumn("room", F.lit(radius)))
        pending = scored.where("stopped").select("seed")
        radius = radius * WIDENING
    return reduce(DataFrame.unionByName, completed)


def _partition_seeds(
    cells: DataFrame, pending: DataFrame, lattice: Lattice
) -> GroupedData:
    """Group the ``pending`` seeds with the ``cells`` of all tiles their bounding boxes overlap.

    Seeds are grouped together only if they have the same search radius (``room``) and lie within
    that distance of each other.
    """
    bucket_coords = (
        F.floor(coord / F.col("room")) for coord in lattice.cell_at("seed")
    )
    bucketed = pending.withColumn("home", F.xxhash64("room", *bucket_coords))
    seed_index = F.row_number().over(Window.partitionBy("home").orderBy("seed")) - 1
    assignments = bucketed.withColumn(
        "share", F.xxhash64("home", F.floor(seed_index / SEEDS_PER_TASK))
    )

    tiles = {f"tile_{key}": F.floor(F.col(key) / TILE_WIDTH) for key in lattice.keys}
    tile_range_sql = (
        "sequence(floor(min(low_{0}) / {1}), floor(max(high_{0}) / {1})) AS tile_{0}"
    )
    seed_groups = assignments.groupBy("share")
    required_tiles = seed_groups.agg(
        *(F.expr(tile_range_sql.format(key, TILE_WIDTH)) for key in lattice.keys)
    )
    for tile in tiles:
        required_tiles = required_tiles.withColumn(tile, F.explode(tile))
    num_partitions = max(
        4 * core_count(cells.sparkSession), pending.count() // (8 * SEEDS_PER_TASK)
    )
    tile_cells = lookup_join(
        required_tiles.repartition(num_partitions, "share"),
        cells.withColumns(tiles),
        list(tiles),
    )
    assigned_seeds = assignments.withColumnRenamed("seed", "cell").withColumn(
        "grows_here", F.lit(True)
    )
    joined = lookup_join(tile_cells, assigned_seeds, ["share", "cell"], "left").fillna(
        {"grows_here": False}
    )
    return joined.repartition(num_partitions, "share").groupBy("share")


def _select_non_overlapping_clusters(
    seeds: DataFrame,
    cluster_stats: DataFrame,
    lattice: Lattice,
    score_fn: ScoreFunction,
) -> DataFrame:
    """Return the ``(seed, cell)`` rows that greedy selection by descending score would produce.

    In each pass, pending clusters that do not overlap a selected cluster claim their cells. A
    cluster with the best score on all of its cells is selected, since no better cluster can still
    claim them. Most rejected clusters have their peak cell in a selected one and are not regrown.
    """

    def claim_cells(table: pa.Table) -> pa.Table:
        terrain = Terrain(table, lattice, score_fn)
        terrain.taken = terrain.table["owner"].is_valid().to_numpy()
        scores = terrain.table["z"].to_numpy()
        seed_rows = np.flatnonzero(terrain.table["grows_here"].to_numpy())
        seed_rows = seed_rows[np.lexsort((terrain.ids[seed_rows], -scores[seed_rows]))]
        best_seed = np.full(len(table), -1)
        is_free = np.zeros(len(table), bool)
        for offset in range(0, len(seed_rows), terrain.seeds_at_once):
            starts = seed_rows[offset : offset + terrain.seeds_at_once]
            members = terrain.grow(starts)
            is_free[starts] = ~(members & terrain.taken).any(axis=1)
            members &= is_free[starts, None]
            newly_claimed = members.any(axis=0) & (best_seed < 0)
            best_seed[newly_claimed] = starts[members[:, newly_claimed].argmax(axis=0)]
        claims = [terrain.ids, is_free, terrain.ids[best_seed], scores[best_seed]]
        return pa.table(claims, names=["cell", "is_free", "seed", "z"]).filter(
            best_seed >= 0
        )

    pending, members = stored(cluster_stats), stored(
        seeds.selectExpr("cell AS seed", "cell").limit(0)
    )
    while not pending.isEmpty():
        cells = seeds.join(members.withColumnRenamed("seed", "owner"), "cell", "left")
        claims = stored(
            _partition_seeds(
                cells, pending.drop("peak", "cells", "pickups", "fingerprint"), lattice
            )
            .applyInArrow(
                claim_cells, "cell long, is_free boolean, seed long, z double"
            )
            .groupBy("cell")
            .agg(
                F.expr("max_by(seed, struct(z, -seed)) AS seed"),
                F.expr("any(is_free) AS free"),
            )
        )
        claim_counts = claims.groupBy("seed").agg(F.count("*").alias("cells"))
        selected = claims.join(
            claim_counts.join(cluster_stats, ["seed", "cells"]), "seed", "left_semi"
        )
        previous_tables = (pending, members, claims)
        members = stored(members.union(selected.select("seed", "cell")))
        eligible = pending.join(
            claims.where("free").selectExpr("cell AS seed"), "seed", "left_semi"
        )
        pending = stored(
            eligible.join(members.selectExpr("cell AS peak"), "peak", "left_anti")
        )
        release_tables(*previous_tables)
    return members


def _grouped_cumsum(values: np.ndarray, sorted_groups: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``values`` within each group."""
    sums = np.cumsum(values)
    return sums - (sums - values)[np.searchsorted(sorted_groups, sorted_groups)]
