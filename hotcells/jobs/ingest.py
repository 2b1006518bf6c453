"""Validate raw trips, load them into a typed point table and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hotcells.functions.literals import identifier
from hotcells.grid import DAY_OF_MONTH, STUDY_AREA, Envelope
from hotcells.operators.points import (
    PICKUP,
    MalformedRecords,
    PointColumns,
    classify_records,
)
from hotcells.sources.tables import require_columns
from hotcells.sources.versioned import VersionedStore

RECORD_SCHEMA = (
    "trip_id bigint, ts timestamp_ntz, lon double, lat double, t int, status string,"
    " reason string, raw struct<time: string, lon: string, lat: string>, kind string, day int"
)
TYPED_COLUMNS = ["trip_id", "ts", "lon", "lat", "t", "status"]


class PickupArchive:
    """A point table partitioned by day of month, and its quarantine table.

    Both are partitions of a single write, so the trips are read once and both commit atomically.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = VersionedStore(spark, root)

    def ingest(
        self,
        trips: DataFrame,
        strict: bool = False,
        area: Envelope = STUDY_AREA,
        columns: PointColumns = PICKUP,
    ) -> None:
        """Overwrite the archive with ``trips``, skipping the write if the content is unchanged.

        In ``strict`` mode any malformed record fails the job, and nothing is published.
        """
        require_columns(trips, ["trip_id", *columns])
        records = _to_archive_records(trips, area, columns)
        if self._store.latest() and _compute_checksum(records) == _compute_checksum(
            self._records()
        ):
            if strict:
                _fail_on_malformed(self._records())
            return
        with self._store.committing("ingest") as version:
            rebalanced = records.hint("rebalance", "kind", "day")
            rebalanced.write.partitionBy("kind", "day").parquet(f"{version}/records")
            if strict:
                _fail_on_malformed(
                    self._store.read([f"{version}/records"], RECORD_SCHEMA)
                )

    def points(self, day: int | None = None) -> DataFrame:
        """Return the ``ok`` and ``outside`` rows; ``day`` prunes the scan to that partition."""
        df = self._records().where("kind = 'points'")
        return (df if day is None else df.where(F.col("day") == day)).select(
            *TYPED_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the ``malformed`` rows with their rejection ``reason`` and ``raw`` text."""
        return (
            self._records()
            .where("kind = 'quarantine'")
            .select(*TYPED_COLUMNS, "reason", "raw")
        )

    def _records(self) -> DataFrame:
        return self._store.read_latest("records", RECORD_SCHEMA)


def _to_archive_records(
    trips: DataFrame, area: Envelope, columns: PointColumns
) -> DataFrame:
    raw = ", ".join(
        f"{identifier(name)} AS {field}" for field, name in columns._asdict().items()
    )
    with_raw = trips.selectExpr("*", f"struct({raw}) AS raw")
    return classify_records(with_raw, area, columns).selectExpr(
        "bigint(trip_id) AS trip_id",
        "ts",
        "lon",
        "lat",
        f"{DAY_OF_MONTH.position} AS t",
        "status",
        "reason",
        "IF(status = 'malformed', raw, NULL) AS raw",
        "IF(status = 'malformed', 'quarantine', 'points') AS kind",
        f"IF(status = 'malformed', 0, {DAY_OF_MONTH.position}) AS day",
    )


def _compute_checksum(records: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = "xxhash64(*, ts IS NULL, lon IS NULL, lat IS NULL)"
    return records.selectExpr(
        "count(*)", f"sum(CAST({row_hash} AS decimal(28, 0)))"
    ).first()


def _fail_on_malformed(records: DataFrame) -> None:
    if count := records.where("kind = 'quarantine'").count():
        raise MalformedRecords(count)
