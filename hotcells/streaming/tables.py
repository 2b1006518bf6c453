"""Streaming jobs that maintain a table without a watermark, accepting arbitrarily late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hotcells.analyses.hotspots import TOP_K, to_geo_coordinates
from hotcells.grid import CITY_GRID, Grid
from hotcells.jobs.corrections import StoredCube
from hotcells.operators.cube import count_cells
from hotcells.operators.points import IS_POINT, parse_points, valid_points
from hotcells.operators.ranking import top_k
from hotcells.operators.scoring import top_cells
from hotcells.runtime import checkpoint
from hotcells.sources.id_index import ROWS_PER_FILE, IdIndex
from hotcells.sources.versioned import VersionedStore
from hotcells.streaming.job import (
    RAW_PICKUP_SCHEMA,
    StatefulJob,
    StreamJob,
    make_idempotent_batch_writer,
)

PICKUP_SCHEMA = "trip_id bigint, ts timestamp_ntz, lon double, lat double, received_at timestamp_ntz"
RANKING_SCHEMA = "rank int, lat double, lon double, day int, z double"


class DeduplicatingIngest(StreamJob):
    """Ingest the first valid record of each trip into a typed table and quarantine invalid rows.

    Duplicates can arrive at any time, so streaming state could never be evicted. Seen IDs are
    instead stored in an index alongside the table, and each batch reads only the files it needs.
    """

    def __init__(
        self, spark: SparkSession, root: str, ids_per_file: int = ROWS_PER_FILE
    ) -> None:
        super().__init__(spark, root)
        self._store = VersionedStore(spark, f"{root}/pickups")
        self._seen = IdIndex(self._store, "ids", "trip_id bigint", ids_per_file)

    def result(self) -> DataFrame:
        return self._store.read_all("pickups", PICKUP_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the raw records that have an invalid timestamp or position."""
        return self._table("quarantine", self.feed_schema)

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        points = valid_points(feed).select("trip_id", "ts", "lon", "lat", "received_at")
        invalid = parse_points(feed).where(f"NOT ({IS_POINT})").select(*feed.columns)
        return {
            "pickups": points.writeStream.foreachBatch(
                make_idempotent_batch_writer(self._store, self._append)
            ),
            "quarantine": self._to_table(invalid, "quarantine"),
        }

    def _append(self, points: DataFrame, version_dir: str) -> None:
        order_by = ["received_at", "ts", "lon", "lat"]
        deduplicated = checkpoint(
            top_k(points, order_by, 1, by=["trip_id"]).drop("rank")
        )
        id_lookup = self._seen.open(deduplicated)
        deduplicated.join(id_lookup.found, "trip_id", "left_anti").write.parquet(
            f"{version_dir}/pickups"
        )
        id_lookup.upsert(version_dir, deduplicated.select("trip_id"))


class LiveHotspots(StatefulJob):
    """Publish the top ``k`` hotspots after each micro-batch, based on running cell counts."""

    def __init__(
        self, spark: SparkSession, root: str, grid: Grid = CITY_GRID, k: int = TOP_K
    ) -> None:
        super().__init__(spark, root)
        self._grid = grid
        self._k = k
        self._store = VersionedStore(spark, f"{root}/rankings")

    def result(self) -> DataFrame:
        return self._store.read_latest("ranking", RANKING_SCHEMA)

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        cube_writer = count_cells(
            valid_points(feed), self._grid
        ).writeStream.outputMode("complete")
        return {
            "rankings": cube_writer.foreachBatch(
                make_idempotent_batch_writer(self._store, self._publish)
            )
        }

    def _publish(self, cube: DataFrame, version_dir: str) -> None:
        hotspots = top_cells(checkpoint(cube), self._grid.lattice, self._k)
        to_geo_coordinates(hotspots, self._grid).write.parquet(f"{version_dir}/ranking")


class CubeFixes(StreamJob):
    """Apply a stream of possibly out-of-order fixes to the count cube of static ``trips``."""

    feed_schema = f"fix_id bigint, trip_id bigint, issued_at timestamp_ntz, voided boolean, {RAW_PICKUP_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trips: DataFrame,
        grid: Grid = CITY_GRID,
        ids_per_file: int = ROWS_PER_FILE,
    ) -> None:
        super().__init__(spark, root)
        self._trips = trips
        self._cube = StoredCube(spark, f"{root}/cube", grid, ids_per_file)

    def result(self) -> DataFrame:
        return self._cube.read()

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        self._cube.create(self._trips)
        return {"cube": feed.writeStream.foreachBatch(self._apply)}

    def _apply(self, fixes: DataFrame, _batch_id: int) -> None:
        """Apply a batch of fixes. This is idempotent, so replays need no special handling."""
        self._cube.apply(fixes, self._trips)
