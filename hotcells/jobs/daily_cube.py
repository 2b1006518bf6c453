"""A stored cube of pickup counts per grid square and date, loaded incrementally by delivery."""

from __future__ import annotations

import re
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.grid import CITY_GRID, Grid
from hotcells.operators.cube import assign_cells
from hotcells.operators.points import valid_points
from hotcells.runtime import checkpoint
from hotcells.sources.versioned import KeyedTable, VersionedStore

MONTH_NAME = re.compile(r"\d{4}-(0[1-9]|1[0-2])-01")
CELL_KEYS = ["cx", "cy", "pickup_date"]
CELL_SCHEMA = "cx int, cy int, pickup_date date, n bigint, deliveries int, last_received timestamp_ntz"


class DailyCube:
    """A daily cube that commits each delivery's counts and ID atomically as a labelled version."""

    def __init__(self, spark: SparkSession, root: str, grid: Grid = CITY_GRID) -> None:
        self._grid = grid.flat
        self._store = VersionedStore(spark, root, settings=self._grid.name)
        self._cells = KeyedTable(self._store, "cells", CELL_SCHEMA, CELL_KEYS)

    def read(self) -> DataFrame:
        return self._cells.read()

    def loaded(self) -> list[str]:
        """Return the IDs of the deliveries already loaded."""
        return self._store.labels()

    def load(self, delivery_id: str, trips: DataFrame) -> bool:
        """Merge a delivery unless already loaded. Late rows count towards their pickup date."""
        if delivery_id in self.loaded():
            return False
        return self._merge(delivery_id, checkpoint(self._count(trips)))

    def load_months(self, trips: DataFrame) -> list[str]:
        """Load each missing ``received_at`` month as a delivery, oldest first.

        Each month is committed before the next is read, even if it has no pickups. Month filters
        are pushed down as range predicates, so an archive sorted by arrival time is read once and
        is not rescanned on restart.
        """
        loaded = [
            date.fromisoformat(name)
            for name in self.loaded()
            if MONTH_NAME.fullmatch(name)
        ]
        pending = reduce(
            DataFrame.where, (~_received_in_month(month) for month in loaded), trips
        )
        months = (
            pending.selectExpr("trunc(date(received_at), 'month')").dropna().distinct()
        )
        return [
            str(month)
            for (month,) in sorted(months.collect())
            if self.load(str(month), trips.where(_received_in_month(month)))
        ]

    def _count(self, trips: DataFrame) -> DataFrame:
        return (
            assign_cells(valid_points(trips), self._grid)
            .groupBy("cx", "cy", F.expr("date(ts) AS pickup_date"))
            .agg(
                F.expr("count(*) AS n"),
                F.expr("1 AS deliveries"),
                F.expr("max(received_at) AS last_received"),
            )
        )

    def _merge(self, delivery_id: str, counts: DataFrame) -> bool:
        with self._store.committing(delivery_id) as version:
            # A concurrent run may have loaded the delivery while this one was aggregating it.
            if delivery_id in self.loaded():
                return False
            affected_cells = self._cells.read().join(counts, CELL_KEYS, "left_semi")
            merged = (
                affected_cells.unionByName(counts)
                .groupBy(*CELL_KEYS)
                .agg(
                    F.expr("sum(n) AS n"),
                    F.expr("int(sum(deliveries)) AS deliveries"),
                    F.expr("max(last_received) AS last_received"),
                )
            )
            self._cells.upsert(version, merged)
        return True


def _received_in_month(month: date) -> Column:
    start = f"TIMESTAMP_NTZ '{month}'"
    return F.expr(
        f"received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH"
    )
