"""Apply late-arriving fixes to stored trips and to a stored cube.

A trip's latest fix, ordered by ``issued_at`` and then ``fix_id``, replaces its entire record. Both
stores retain that fix, even if it voids the trip. Duplicate fixes and stale fixes that arrive out
of order are therefore no-ops, and applying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.analyses.hotspots import TOP_K
from hotcells.grid import CITY_GRID, Grid
from hotcells.lattice import Axis, Lattice
from hotcells.operators.cube import all_cells, assign_cells, count_cells
from hotcells.operators.lookup import make_id_filter
from hotcells.operators.points import IS_POINT, parse_points, valid_points
from hotcells.operators.ranking import top_k, with_rank
from hotcells.operators.scoring import score_ranking_order, sparse_scores
from hotcells.runtime import checkpoint, stored
from hotcells.sources.id_index import ROWS_PER_FILE, IdIndex
from hotcells.sources.versioned import KeyedTable, VersionedStore

FIX_COLUMNS = ["trip_id", "ts", "lon", "lat", "voided", "fix"]
FIX_SCHEMA = (
    "trip_id bigint, ts timestamp_ntz, lon double, lat double, voided boolean,"
    " fix struct<issued_at: timestamp_ntz, fix_id: bigint>"
)


class PickupTable:
    """A stored table with one current row per trip."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = VersionedStore(spark, root)
        self._rows = KeyedTable(
            self._store, "pickups", f"{FIX_SCHEMA}, origin string", ["trip_id"]
        )

    def read(self) -> DataFrame:
        """Return the non-voided trips; ``origin`` is ``original``, ``amended`` or ``added``."""
        return self._rows.read().where("NOT voided").drop("voided", "fix")

    def create(self, trips: DataFrame) -> None:
        """Create the table from each trip's most recently received record, unless it exists."""
        order = [F.desc("received_at"), *map(F.asc_nulls_last, ("ts", "lon", "lat"))]
        latest = top_k(parse_points(trips), order, 1, by=["trip_id"]).selectExpr(
            "trip_id", "ts", "lon", "lat", "false AS voided", "'original' AS origin"
        )
        _create_if_absent(self._rows, latest)

    def apply(self, fixes: DataFrame) -> None:
        """Upsert and soft-delete trips, writing only the changed rows."""
        _require_created(self._store)
        origin = "IF(replaced.origin != 'added', 'amended', 'added') AS origin"
        with self._store.committing("fixes") as version:
            latest = _newest(fixes)
            updates = _filter_superseding_fixes(
                latest, self._rows.read(only=make_id_filter(latest, "trip_id"))
            )
            if not updates.isEmpty():
                self._rows.upsert(version, updates.selectExpr(*FIX_COLUMNS, origin))

    def compact(self) -> None:
        """Compact the applied fixes into the base rows, so that reads are a plain scan again."""
        self._rows.compact()


class StoredCube:
    """A stored count cube and the fixes that have been applied to it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grid: Grid = CITY_GRID,
        ids_per_file: int = ROWS_PER_FILE,
    ) -> None:
        keys = grid.lattice.keys
        schema = "".join(f"{key} int, " for key in keys) + "n bigint"
        self._grid = grid
        self._store = VersionedStore(spark, root, settings=grid.name)
        self._cells = KeyedTable(self._store, "cells", schema, keys)
        self._fixes = IdIndex(self._store, "fixes", FIX_SCHEMA, ids_per_file)
        trip_store = VersionedStore(spark, f"{root}/trips", settings=grid.name)
        self._trips = IdIndex(
            trip_store, "cells", f"trip_id long, {schema}", ids_per_file
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the non-empty cells, unaffected by later fixes."""
        return self._cells.read().where("n > 0")

    def create(self, trips: DataFrame) -> None:
        """Create the cube from the uncorrected trips, unless it already exists."""
        _create_if_absent(self._cells, count_cells(valid_points(trips), self._grid))

    def apply(self, fixes: DataFrame, trips: DataFrame) -> None:
        """Retract superseded records and add their replacements, updating only affected cells.

        ``trips`` must be the data the cube was created from. The first call scans it to build a
        trip-to-cell index. Later calls read only the parts of the index covering their trip IDs.
        """
        _require_created(self._store)
        self._index(trips)
        with self._store.committing("fixes") as version:
            latest = _newest(fixes)
            applied_fixes = self._fixes.open(latest)
            updates = _filter_superseding_fixes(latest, applied_fixes.found)
            if not updates.isEmpty():
                self._cells.upsert(version, self._changed_cells(updates))
                applied_fixes.upsert(version, updates.select(*FIX_COLUMNS))

    def _index(self, trips: DataFrame) -> None:
        with self._trips.store.committing("trips") as version:
            if not self._trips.store.latest():
                cells = stored(
                    count_cells(valid_points(trips), self._grid, by=["trip_id"])
                )
                self._trips.write(version, cells, replaced_files=[])

    def _changed_cells(self, updates: DataFrame) -> DataFrame:
        keys = self._grid.lattice.keys

        def to_cell_deltas(fixes: DataFrame, delta: int) -> DataFrame:
            points = fixes.where(f"NOT voided AND {IS_POINT}")
            return assign_cells(points, self._grid).selectExpr(
                *keys, f"{delta}L AS change"
            )

        original_counts = self._trips.open(updates.where("replaced IS NULL")).found
        return (
            original_counts.selectExpr(*keys, "-n AS change")
            .unionByName(to_cell_deltas(updates.select("replaced.*"), -1))
            .unionByName(to_cell_deltas(updates, 1))
            .groupBy(*keys)
            .agg(F.expr("sum(change) AS change"))
            .where("change != 0")
            .join(self._cells.read(), keys, "left")
            .selectExpr(*keys, "nvl(n, 0) + change AS n")
        )


def compare_rankings(
    before: DataFrame, after: DataFrame, lattice: Lattice, k: int = TOP_K
) -> DataFrame:
    """Return the before and after count, score and rank of each cell in either cube's top ``k``."""
    combined = before.selectExpr("*", "0 AS side").unionByName(
        after.selectExpr("*", "1 AS side")
    )
    cells = all_cells(before.sparkSession, Lattice((Axis("side", 2), *lattice.axes)))
    scores = checkpoint(sparse_scores(combined, lattice, by=["side"], also=cells))
    ranked = with_rank(scores, ["side", *score_ranking_order(lattice)]).withColumn(
        "rank", F.expr(f"IF(z IS NULL, NULL, int(rank % {lattice.size}))")
    )
    agg_exprs = (
        F.expr(f"max({metric}) FILTER (WHERE side = {side}) AS {metric}_{suffix}")
        for metric in ("n", "z", "rank")
        for side, suffix in enumerate(("before", "after"))
    )
    pivoted = ranked.groupBy(*lattice.keys).agg(*agg_exprs)
    return pivoted.where(f"least(rank_before, rank_after) < {k:d}")


def _newest(fixes: DataFrame) -> DataFrame:
    """Return the latest fix per trip. Structs sort nulls first, so an undated fix is the oldest."""
    versioned = parse_points(fixes).withColumn("fix", F.struct("issued_at", "fix_id"))
    return checkpoint(
        top_k(versioned, [F.desc("fix")], 1, by=["trip_id"]).select(*FIX_COLUMNS)
    )


def _filter_superseding_fixes(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop stale or already applied fixes and attach the existing row, if any, as ``replaced``."""
    joined = latest.join(
        existing.selectExpr("trip_id", "struct(*) AS replaced"), "trip_id", "left"
    )
    return checkpoint(joined.where("replaced.fix IS NULL OR fix > replaced.fix"))


def _create_if_absent(table: KeyedTable, df: DataFrame) -> None:
    with table.store.committing("trips") as version:
        if not table.store.latest():
            table.upsert(version, df)


def _require_created(store: VersionedStore) -> None:
    if not store.latest():
        raise RuntimeError("store the trips with create() before applying fixes")
