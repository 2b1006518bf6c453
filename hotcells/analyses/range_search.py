"""Run a large batch of saved space-time searches in one job.

Both inputs can be large, so searches must not be joined to every matching point. Searches are
deduplicated and evaluated together by traversing a tile pyramid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.clock import at_epoch_second, epoch_second, next_whole_second
from hotcells.functions.geometry import BOUNDS, is_rectangle
from hotcells.operators.lookup import lookup_join
from hotcells.operators.nearest import nearest_in_period
from hotcells.operators.pyramid import TilePyramid
from hotcells.runtime import checkpoint, stored

# Sentinel for open-ended periods: an epoch second beyond any valid timestamp.
UNBOUNDED_SECONDS = 10**15

PERIOD_COLUMNS = ["start", "stop"]


def count_points_by_window(points: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window's point count and first and last timestamps, in whole seconds.

    ``from_ts`` is inclusive, ``to_ts`` is exclusive, and null means unbounded. A window's interior
    is aggregated from whole tiles, and individual points are scanned only along its boundary.
    """
    search_keys = [*BOUNDS, *PERIOD_COLUMNS]
    windows_with_period = _with_period(windows)
    searches = _deduplicate_searches(windows_with_period, search_keys)
    partial_aggregates = TilePyramid(_aggregate_duplicate_points(points)).cover(
        searches
    )
    totals = (
        reduce(DataFrame.unionByName, partial_aggregates)
        .groupBy("search")
        .agg(
            *map(
                F.expr, ["sum(n) n", "min(first_second) first", "max(last_second) last"]
            )
        )
    )
    return lookup_join(
        windows_with_period,
        stored(searches.join(totals, "search")),
        search_keys,
        "left",
    ).select(
        "window_id",
        F.expr("nvl(n, 0) AS n"),
        at_epoch_second("first").alias("first_ts"),
        at_epoch_second("last").alias("last_ts"),
    )


def find_nearest_points(
    points: DataFrame, windows: DataFrame, k: int = 10
) -> DataFrame:
    """Find the ``k`` points in each window's period nearest to its centre, with no distance limit.

    Ties are broken by earliest time, then ``trip_id``, ``lon`` and ``lat``. Each duplicate gets its
    own ``rank``. Windows that are not valid rectangles produce no rows.
    """
    search_keys = ["x", "y", *PERIOD_COLUMNS]
    window_centres = _with_period(windows.where(is_rectangle())).selectExpr(
        "*", "(x1 + x2) / 2 AS x", "(y1 + y2) / 2 AS y"
    )
    searches = _deduplicate_searches(window_centres, search_keys)
    candidates = points.select(
        epoch_second("ts").alias("second"), "trip_id", "lon", "lat"
    )
    window_to_search = stored(
        lookup_join(window_centres, searches, search_keys).select("window_id", "search")
    )
    return lookup_join(
        window_to_search, nearest_in_period(candidates, searches, k), ["search"]
    ).select(
        "window_id",
        "rank",
        "trip_id",
        at_epoch_second("second").alias("ts"),
        "lon",
        "lat",
        F.expr("sqrt(d2) AS distance"),
    )


def _with_period(windows: DataFrame) -> DataFrame:
    return windows.select(
        "window_id",
        *BOUNDS,
        F.coalesce(next_whole_second("from_ts"), F.lit(-UNBOUNDED_SECONDS)).alias(
            "start"
        ),
        F.coalesce(next_whole_second("to_ts"), F.lit(UNBOUNDED_SECONDS)).alias("stop"),
    )


def _deduplicate_searches(windows: DataFrame, search_keys: list[str]) -> DataFrame:
    valid_windows = windows.where(is_rectangle() & F.expr("start < stop"))
    return checkpoint(
        valid_windows.groupBy(*search_keys).agg(F.expr("min(window_id) AS search"))
    )


def _aggregate_duplicate_points(points: DataFrame) -> DataFrame:
    group_keys = [epoch_second("ts").alias("second"), "lon", "lat"]
    return stored(points.groupBy(*group_keys).agg(F.expr("count(*) AS n")))
