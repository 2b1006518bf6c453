"""A pyramid of pre-aggregated space-time tiles, for range queries that cover many points.

Points are sorted along a Z-order curve. Every ``FAN_OUT`` consecutive points form a tile, every
``FAN_OUT`` tiles form a parent tile, and so on. Tiles therefore hold the same number of points
regardless of data skew, and no join key has more than ``FAN_OUT`` rows on the tile side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.functions.geometry import z_order
from hotcells.functions.literals import double
from hotcells.operators.lookup import ENTRY_BYTES, salted_join
from hotcells.operators.ranking import rank_and_count, sorted_runs, with_rank
from hotcells.runtime import BROADCAST_LIMIT_BYTES, core_count, stored

FAN_OUT = 16
AXES = ("lon", "lat", "second")

# Aggregate functions for a tile's minimum bounding box and point count.
TILE_AGGREGATES = {
    "west": "min",
    "east": "max",
    "south": "min",
    "north": "max",
    "first_second": "min",
    "last_second": "max",
    "n": "sum",
}
TILE_BYTES = 8 * (len(TILE_AGGREGATES) + 2) + ENTRY_BYTES

# Z-order resolution: bits per axis, and quantisation steps across an axis' interquartile range.
CURVE_BITS, STEPS_BETWEEN_QUARTILES = 21, 2**15


class TilePyramid:
    """A tile index over materialised ``(lon, lat, second, n)`` rows, which form its leaf level."""

    def __init__(
        self, points: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> None:
        self._broadcast_limit = broadcast_limit
        self.points, tiles = self._lowest_level(points)
        tile_count = tiles.count()
        self._levels = [(tiles, tile_count)]
        while tile_count > FAN_OUT:
            tiles = _merged(tiles, f"tile DIV {FAN_OUT}")
            tile_count = -(-tile_count // FAN_OUT)
            self._levels.append((tiles, tile_count))

    def _lowest_level(self, points: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the points with their ``tile`` ID, and the aggregates of those leaf tiles."""
        keyed = points.withColumn("curve", z_order_key(points))
        ranked = with_rank(keyed, ["curve", *points.columns]).drop("curve")
        tiled = stored(ranked.withColumnRenamed("rank", "tile"))
        return tiled, _point_aggregates(tiled)

    @property
    def levels(self) -> range:
        """The level indices, from the top level down to 0."""
        return range(len(self._levels) - 1, -1, -1)

    def at_the_top(self, queries: DataFrame) -> DataFrame:
        """Start each query at the root, ready for :meth:`children`.

        Repartitions across all cores because the rows are small but expensive to process.
        """
        num_partitions = max(
            core_count(queries.sparkSession), queries.rdd.getNumPartitions()
        )
        return queries.repartition(num_partitions).selectExpr("*", "0L AS parent")

    def children(self, queries: DataFrame, level: int) -> DataFrame:
        """Join each query to every child ``tile`` of its ``parent`` at the given level."""
        tiles, tile_count = self._levels[level]
        tiles = tiles.selectExpr("*", f"tile DIV {FAN_OUT} AS parent")
        if tile_count * TILE_BYTES <= self._broadcast_limit:
            return queries.join(F.broadcast(tiles), "parent").drop("parent")
        return salted_join(queries, tiles, ["parent"]).drop("parent")

    def cover(self, boxes: DataFrame) -> Iterator[DataFrame]:
        """Yield, per level, the largest tiles inside each box ``(x1, y1, x2, y2, start, stop)``.

        Only tiles that partially overlap a box are expanded. ``stop`` is exclusive.
        """
        intersects = """x1 <= east AND west <= x2 AND y1 <= north AND south <= y2
            AND start <= last_second AND first_second < stop"""
        contains = """x1 <= west AND east <= x2 AND y1 <= south AND north <= y2
            AND start <= first_second AND last_second < stop"""
        frontier = self.at_the_top(boxes)
        for level in self.levels[:-1]:
            hits = stored(self.children(frontier, level).where(intersects))
            yield hits.where(contains)
            frontier = hits.where(f"NOT ({contains})").selectExpr(
                *boxes.columns, "tile AS parent"
            )
        yield self.children(frontier, 0).where(contains)


class BlockPyramid(TilePyramid):
    """A pyramid whose leaf tiles are blocks of ``size`` consecutive points, sorted by ``order``."""

    def __init__(self, points: DataFrame, order: Sequence[str], size: int) -> None:
        self._order, self._size = order, size
        super().__init__(points)

    def _lowest_level(self, points: DataFrame) -> tuple[DataFrame, DataFrame]:
        ranked, _ = rank_and_count(sorted_runs(points, self._order, pin=stored))
        tiled = ranked.selectExpr(*points.columns, f"rank DIV {self._size:d} AS tile")
        return tiled, _merged(_point_aggregates(tiled), "tile")

    @property
    def blocks(self) -> DataFrame:
        """The aggregates of the leaf tiles."""
        return self._levels[0][0]

    def with_block_range(self, periods: DataFrame) -> DataFrame:
        """Return distinct periods that overlap a block, with ``first_block`` and ``last_block``.

        Blocks must be sorted by time. Only a period's first and last tiles are expanded.
        """
        frontier = self.at_the_top(periods)
        range_aggs = [
            F.expr("min(tile) AS first_block"),
            F.expr("max(tile) AS last_block"),
        ]
        for level in self.levels:
            hits = self.children(frontier, level).where(
                "start <= last_second AND first_second < stop"
            )
            ranges = stored(hits.groupBy(*periods.columns).agg(*range_aggs))
            frontier = ranges.selectExpr(
                *periods.columns,
                "explode(array_distinct(array(first_block, last_block))) parent",
            )
        return ranges


def _point_aggregates(points: DataFrame) -> DataFrame:
    source_cols = ["lon", "lon", "lat", "lat", "second", "second", "n"]
    return points.select("tile", *source_cols).toDF("tile", *TILE_AGGREGATES)


def _merged(tiles: DataFrame, group_expr: str) -> DataFrame:
    aggs = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in TILE_AGGREGATES.items()
    )
    return stored(tiles.groupBy(F.expr(f"{group_expr} AS tile")).agg(*aggs))


def z_order_key(points: DataFrame, axes: Sequence[str] = AXES) -> Column:
    """Build the Z-order sort key of each point.

    Axes are scaled by their interquartile range, so outliers neither compress the range of the
    other values nor affect any result.
    """
    quartiles = points.select(
        *(F.percentile_approx(axis, [0.25, 0.75], 100) for axis in axes)
    )
    coordinates = []
    for axis, axis_quartiles in zip(axes, quartiles.first()):
        q1, q3 = axis_quartiles or (0, 1)
        half_iqr = double((q3 / 2 - q1 / 2) or 1)
        scaled = (
            f"({axis} / 2 - {double(q1 / 2)}) / {half_iqr} * {STEPS_BETWEEN_QUARTILES}"
        )
        centred = f"{scaled} + {2 ** (CURVE_BITS - 1)}"
        coordinates.append(
            f"bigint(least(greatest({centred}, 0), {2**CURVE_BITS - 1}))"
        )
    return z_order(*coordinates, bits=CURVE_BITS)
