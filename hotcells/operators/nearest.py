"""Exact k-nearest-neighbour search for a batch of queries, each with its own time range.

A tile that spans much longer than a query's time range cannot show which of its points match, so no
single tiling suits all queries. Points are therefore partitioned into time slabs, and each slab into
spatial blocks, with larger slabs in every pass. A pass answers the queries that span only a few of
its slabs. The others scan about one slab of their range to get a distance bound for the next pass.
Each query thus visits a few blocks per pass regardless of the length of its range, and each visit
emits at most ``k`` rows.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.operators.lookup import lookup_join
from hotcells.operators.pyramid import AXES, BlockPyramid, z_order_key
from hotcells.operators.ranking import top_k
from hotcells.runtime import interim_tables, release_tables, stored

# Number of points a task scans at a time. In the first pass, each slab is a single block.
BLOCK_POINTS = 2**14

# Slabs grow by this factor on each pass, as does the number of points within a bound.
THICKENING = 512

# A query is answered by the first pass in which it spans at most about this many slabs.
SLAB_COUNT_THRESHOLD = 4

# A block is replicated to one salt bucket per this many queries that visit it.
VISITS_PER_LANE = 2048

SEARCH_COLUMNS = ["search", "x", "y", "start", "stop"]
TIE_BREAK_COLUMNS = ["second", "trip_id", "lon", "lat"]

# Points at the same location are sorted by time, so the earliest ones share a block.
SPATIAL_ORDER = ["curve", "lon", "lat", "second", "trip_id"]


def nearest_in_period(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest points per ``search`` with their ``d2`` and ``rank``, materialised.

    A query has a centre ``(x, y)`` and a time range ``[start, stop)`` in seconds. Points are
    ``(second, trip_id, lon, lat)``, which is also the tie-break order. Duplicates rank separately.
    """
    spark = points.sparkSession
    with interim_tables(spark) as retain:
        point_counts = stored(
            points.groupBy(*TIE_BREAK_COLUMNS).agg(F.expr("count(*) AS n"))
        )
        valid_points = point_counts.dropna(subset=AXES)
        keyed_points = valid_points.withColumn(
            "curve", z_order_key(valid_points, ["lon", "lat"])
        )
        time_index = BlockPyramid(
            keyed_points, ["second", *SPATIAL_ORDER], BLOCK_POINTS
        )
        release_tables(point_counts)

        pending = time_index.with_block_range(
            queries.select(*SEARCH_COLUMNS)
        ).selectExpr("*", "CAST(NULL AS struct<d2: double, second: bigint>) AS bound")
        results, slab_size = [], 1
        while not (results and pending.isEmpty()):
            with interim_tables(spark) as retain_after_pass:
                pyramid = (
                    time_index
                    if slab_size == 1
                    else _build_slab_pyramid(time_index, slab_size)
                )
                is_short = F.expr(
                    f"last_block - first_block < {SLAB_COUNT_THRESHOLD * slab_size}"
                )
                short_queries, long_queries = pending.where(is_short), pending.where(
                    ~is_short
                )
                active = short_queries.unionByName(
                    _truncate_searches(long_queries, time_index, slab_size)
                )
                nearest = stored(
                    _find_nearest(pyramid, active.select(*SEARCH_COLUMNS, "bound"), k)
                )
                results.append(
                    retain_after_pass(
                        nearest.join(short_queries, "search", "left_semi")
                    )
                )
                bounds = nearest.where(f"rank = {k - 1:d}").selectExpr(
                    "search", "struct(d2, second) AS bound"
                )
                pending = retain_after_pass(
                    long_queries.drop("bound").join(bounds, "search", "left")
                )
            slab_size *= THICKENING
        return retain(reduce(DataFrame.unionByName, results))


def _build_slab_pyramid(time_index: BlockPyramid, slab_size: int) -> BlockPyramid:
    """Group every ``slab_size`` consecutive blocks into a slab and split it into spatial blocks."""
    slabs = time_index.points.withColumn("slab", F.expr(f"tile DIV {slab_size}")).drop(
        "tile"
    )
    return BlockPyramid(slabs, ["slab", *SPATIAL_ORDER], BLOCK_POINTS)


def _truncate_searches(
    queries: DataFrame, time_index: BlockPyramid, num_blocks: int
) -> DataFrame:
    """Truncate each query's time range after its first ``num_blocks`` full blocks."""
    stops = time_index.blocks.selectExpr(
        f"tile - {num_blocks} AS first_block", "last_second + 1 AS stop"
    )
    return lookup_join(queries.drop("stop"), stops, ["first_block"])


def _find_nearest(pyramid: BlockPyramid, queries: DataFrame, k: int) -> DataFrame:
    """Traverse the pyramid and scan the blocks that may hold each query's ``k`` nearest points."""
    candidates = pyramid.at_the_top(queries)
    for level in pyramid.levels:
        tiles = _prune_tiles(pyramid.children(candidates, level), k)
        candidates = stored(tiles.selectExpr(*queries.columns, "tile AS parent"))

    visits = candidates.withColumnRenamed("parent", "tile")
    bucket_counts = stored(
        visits.groupBy("tile").agg(F.expr(f"ceil(count(*) / {VISITS_PER_LANE}) lanes"))
    )
    salted_visits = lookup_join(visits, bucket_counts, ["tile"]).selectExpr(
        "tile",
        "pmod(xxhash64(search), lanes) lane",
        *SEARCH_COLUMNS,
        "nvl(bound.d2, double('inf')) reach",
    )
    replicated = lookup_join(pyramid.points, bucket_counts, ["tile"]).selectExpr(
        "tile", "explode(sequence(0L, lanes - 1)) AS lane", *TIE_BREAK_COLUMNS, "n"
    )
    schema = replicated.selectExpr(*TIE_BREAK_COLUMNS, "n", "0D AS d2").schema.add(
        visits.schema["search"]
    )
    cogrouped = replicated.groupBy("tile", "lane").cogroup(
        salted_visits.groupBy("tile", "lane")
    )
    matches = cogrouped.applyInArrow(partial(_scan_block, k), schema.toNullable())
    exploded = matches.selectExpr("*", f"explode(sequence(1, least(n, {k:d})))")
    return top_k(
        exploded.select("search", "d2", *TIE_BREAK_COLUMNS),
        ["d2", *TIE_BREAK_COLUMNS],
        k,
        by=["search"],
    )


def _prune_tiles(tiles: DataFrame, k: int) -> DataFrame:
    """Drop tiles whose best possible point ranks behind ``k`` points in other tiles.

    All of a tile's points are guaranteed to match if it lies within the time range, and at least
    one if it starts or ends there. Comparing times as well as distances limits co-located points,
    such as those at a taxi stand, to their earliest tiles. A query's ``bound`` is either null or
    known to be satisfied by ``k`` points, and it only ever tightens.
    """

    def squared_distance(delta_template: str) -> str:
        dx = delta_template.format("x", "west", "east")
        dy = delta_template.format("y", "south", "north")
        return f"{dx} * {dx} + {dy} * {dy}"

    min_d2 = squared_distance("greatest({1} - {0}, {0} - {2}, 0D)")
    max_d2 = squared_distance("greatest({0} - {1}, {2} - {0})")
    starts_within = "start <= first_second"
    ends_within = "last_second < stop"
    window_spec = "PARTITION BY search ORDER BY worst"
    upper_bound = "min(IF(is_enough, worst, NULL)) OVER (PARTITION BY search)"
    within_bound = "bound IS NULL OR best <= bound"
    return (
        tiles.where("start <= last_second AND first_second < stop")
        .selectExpr(
            "*",
            f"struct({min_d2} AS d2, first_second AS second) AS best",
            f"struct({max_d2} AS d2, last_second AS second) AS worst",
            f"IF({starts_within} AND {ends_within}, n, int({starts_within} OR {ends_within})) sure",
        )
        .where(within_bound)
        .selectExpr("*", f"sum(sure) OVER ({window_spec}) >= {k:d} AS is_enough")
        .withColumn("bound", F.expr(f"least(bound, {upper_bound})"))
        .where(within_bound)
    )


def _scan_block(k: int, points: pa.Table, visits: pa.Table) -> pa.Table:
    """Return the block's ``k`` nearest points within each query's time range and ``reach``."""
    points = points.sort_by(
        [(name, "ascending") for name in TIE_BREAK_COLUMNS], null_placement="at_start"
    )
    lon, lat, second = (points[axis].to_numpy() for axis in AXES)
    starts, ends = (
        np.searchsorted(second, visits[name].to_numpy()) for name in ("start", "stop")
    )
    query_params = (visits[name].to_numpy() for name in ("x", "y", "reach"))
    row_indices, squared_distances = [], []
    with np.errstate(over="ignore"):
        for start, end, x, y, max_d2 in zip(starts, ends, *query_params):
            d2 = np.square(lon[start:end] - x) + np.square(lat[start:end] - y)
            (candidates,) = np.nonzero(d2 <= max_d2)
            if len(candidates) > k:
                (candidates,) = np.nonzero(
                    d2 <= np.partition(d2[candidates], k - 1)[k - 1]
                )
            nearest = candidates[np.argsort(d2[candidates], kind="stable")[:k]]
            row_indices.append(start + nearest)
            squared_distances.append(d2[nearest])
    query_indices = np.repeat(np.arange(len(visits)), list(map(len, row_indices)))
    matches = points.select([*TIE_BREAK_COLUMNS, "n"]).take(np.concatenate(row_indices))
    with_distances = matches.append_column(
        "d2", pa.array(np.concatenate(squared_distances))
    )
    return with_distances.append_column("search", visits["search"].take(query_indices))
