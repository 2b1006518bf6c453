"""Streaming jobs windowed by pickup time, for a feed that arrives in ``received_at`` order.

A row is counted only if it arrives between its pickup time and ``LATENESS`` later. This filter
runs before the watermark, so a bad timestamp cannot advance the watermark, and every row that
passes is ahead of it. Results are therefore independent of micro-batch boundaries.

Each window is written once, when the watermark closes it, and its state is evicted. Open windows
are read from the job's state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hotcells.analyses.zones import filter_valid_zones
from hotcells.functions.clock import to_event_time, to_wall_clock, epoch_second
from hotcells.grid import CITY_GRID, Grid
from hotcells.operators.box_join import BoxJoin, spatial_spans
from hotcells.operators.cube import assign_cells
from hotcells.operators.points import valid_points
from hotcells.runtime import checkpoint
from hotcells.sources.versioned import VersionedStore
from hotcells.streaming.job import StatefulJob, make_idempotent_batch_writer

LATENESS = "24 hours"
ON_TIME = f"ts <= received_at AND received_at <= ts + INTERVAL {LATENESS}"

HOUR_SCHEMA = "cx int, cy int, hour_start timestamp_ntz, n bigint"
ALERT_SCHEMA = f"{HOUR_SCHEMA}, previous bigint"
SPELL_SCHEMA = "cx int, cy int, first_ts timestamp_ntz, last_ts timestamp_ntz, n bigint"
ZONE_WINDOW_SCHEMA = "zone_id bigint, window_start timestamp_ntz, n bigint"
SET_ASIDE_SCHEMA = (
    "trip_id bigint, ts timestamp_ntz, lon double, lat double, received_at timestamp_ntz,"
    " reason string"
)


class HourlyCounts(StatefulJob):
    """Count pickups per grid cell and clock hour, quarantining late and future-dated rows."""

    def __init__(self, spark: SparkSession, root: str, grid: Grid = CITY_GRID) -> None:
        super().__init__(spark, root)
        self._grid = grid

    def result(self) -> DataFrame:
        return self.closed_hours().unionByName(self.open_hours())

    def closed_hours(self) -> DataFrame:
        return self._table("counts", HOUR_SCHEMA)

    def open_hours(self) -> DataFrame:
        return self._open_state("counts", HOUR_SCHEMA, _hourly_counts_from_state)

    def set_aside(self) -> DataFrame:
        """Return the quarantined points with their ``reason``: ``late`` or ``future``."""
        return self._table("set_aside", SET_ASIDE_SCHEMA)

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        reason_expr = "IF(ts > received_at, 'future', 'late') AS reason"
        late_or_future = valid_points(feed).where(f"NOT ({ON_TIME})")
        quarantined = late_or_future.selectExpr(
            "trip_id", "ts", "lon", "lat", "received_at", reason_expr
        )
        return {
            "counts": self._to_table(
                _aggregate_hourly_counts(feed, self._grid), "counts"
            ),
            "set_aside": self._to_table(quarantined, "set_aside"),
        }


class SurgeAlerts(StatefulJob):
    """Flag hours with at least ``min_count`` pickups and over ``ratio`` times the recent mean."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grid: Grid = CITY_GRID,
        min_count: int = 3,
        ratio: int = 4,
        recent_hours: int = 24,
    ) -> None:
        super().__init__(spark, root)
        self._grid = grid
        self._recent_hours = recent_hours
        self._is_surge = (
            f"n >= {min_count:d} AND {recent_hours:d} * n > {ratio:d} * previous"
        )
        self._store = VersionedStore(spark, f"{root}/alerts")

    def result(self) -> DataFrame:
        open_hours = self._open_state("alerts", HOUR_SCHEMA, _hourly_counts_from_state)
        return self.emitted().unionByName(self._judge(self._after_recent(open_hours)))

    def emitted(self) -> DataFrame:
        """Return the finalized alerts for closed hours."""
        return self._store.read_all("alerts", ALERT_SCHEMA)

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_writer = _aggregate_hourly_counts(feed, self._grid).writeStream
        return {
            "alerts": hourly_writer.foreachBatch(
                make_idempotent_batch_writer(self._store, self._emit)
            )
        }

    def _emit(self, closed_hours: DataFrame, version_dir: str) -> None:
        """Write alerts for newly closed hours and save the lookback history for later batches."""
        hours = checkpoint(self._after_recent(closed_hours))
        self._judge(hours).write.parquet(f"{version_dir}/alerts")
        cutoff = hours.selectExpr(
            f"max(hour_start) - INTERVAL {self._recent_hours} HOURS"
        ).scalar()
        recent = hours.where(F.col("hour_start") > cutoff).drop("is_new")
        recent.hint("rebalance").write.parquet(f"{version_dir}/recent")

    def _after_recent(self, hours: DataFrame) -> DataFrame:
        recent = self._store.read_latest("recent", HOUR_SCHEMA).selectExpr(
            "*", "false AS is_new"
        )
        return hours.selectExpr("*", "true AS is_new").unionByName(recent)

    def _judge(self, hours: DataFrame) -> DataFrame:
        frame = f"RANGE BETWEEN {3600 * self._recent_hours} PRECEDING AND 1 PRECEDING"
        trailing_sum_expr = f"nvl(sum(n) OVER (PARTITION BY cx, cy ORDER BY second {frame}), 0) AS previous"
        return (
            hours.withColumn("second", epoch_second("hour_start"))
            .selectExpr("*", trailing_sum_expr)
            .where(f"is_new AND {self._is_surge}")
            .drop("is_new", "second")
        )


class ZoneWindows(StatefulJob):
    """Count points per zone in sliding windows aligned to multiples of ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, root)
        self._zones = zones
        self._window = F.window("event_time", length, slide)

    def result(self) -> DataFrame:
        open_windows = self._open_state(
            "counts", ZONE_WINDOW_SCHEMA, self._present_state
        )
        return self._table("counts", ZONE_WINDOW_SCHEMA).unionByName(open_windows)

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        points = _drop_late_points(valid_points(feed)).select(
            "lon", "lat", "event_time"
        )
        matches = BoxJoin(filter_valid_zones(self._zones), spatial_spans()).pairs(
            points
        )
        counts = matches.groupBy("zone_id", self._window).agg(
            F.expr("sum(copies) AS n")
        )
        return {"counts": self._to_table(self._present(counts), "counts")}

    def _present_state(self, state: DataFrame) -> DataFrame:
        return self._present(state.selectExpr("key.*", "value.sum AS n"))

    @staticmethod
    def _present(counts: DataFrame) -> DataFrame:
        return counts.select("zone_id", _window_start().alias("window_start"), "n")


class BusySpells(StatefulJob):
    """Sessionize pickups per grid cell, splitting on gaps longer than ``gap_seconds``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grid: Grid = CITY_GRID,
        gap_seconds: int = 600,
    ) -> None:
        super().__init__(spark, root)
        self._grid = grid
        # Timestamps are whole seconds, so the extra 500 ms only makes the gap limit inclusive.
        self._gap = f"{1000 * gap_seconds + 500} milliseconds"

    def result(self) -> DataFrame:
        open_sessions = self._open_state("spells", SPELL_SCHEMA, self._present_state)
        return self.closed_spells().unionByName(open_sessions)

    def closed_spells(self) -> DataFrame:
        return self._table("spells", SPELL_SCHEMA)

    def _settings(self) -> dict[str, str]:
        # Merge within each partition first, so a skewed cell shuffles sessions, not raw pickups.
        local_merge_key = (
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        )
        return {local_merge_key: "true"}

    def _writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        sessions = (
            _drop_late_points(assign_cells(valid_points(feed), self._grid.flat))
            .groupBy("cx", "cy", F.session_window("event_time", self._gap))
            .agg(
                F.expr("min(ts) AS first_ts"),
                F.expr("max(ts) AS last_ts"),
                F.expr("count(*) AS n"),
            )
        )
        return {"spells": self._to_table(sessions.drop("session_window"), "spells")}

    @staticmethod
    def _present_state(state: DataFrame) -> DataFrame:
        return state.selectExpr(
            "key.cx",
            "key.cy",
            "value.min AS first_ts",
            "value.max AS last_ts",
            "value.count AS n",
        )


def _drop_late_points(points: DataFrame) -> DataFrame:
    on_time_points = points.where(ON_TIME).withColumn("event_time", to_event_time("ts"))
    return on_time_points.withWatermark("event_time", LATENESS)


def _window_start() -> Column:
    return to_wall_clock("window.start")


def _aggregate_hourly_counts(feed: DataFrame, grid: Grid) -> DataFrame:
    pickups = _drop_late_points(assign_cells(valid_points(feed), grid.flat))
    return _format_hourly_counts(
        pickups.groupBy("cx", "cy", F.window("event_time", "1 hour")).count()
    )


def _hourly_counts_from_state(state: DataFrame) -> DataFrame:
    return _format_hourly_counts(state.select("key.*", "value.*"))


def _format_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "cx", "cy", _window_start().alias("hour_start"), F.expr("count AS n")
    )
