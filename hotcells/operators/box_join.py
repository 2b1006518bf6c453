"""Range join of points to the axis-aligned boxes that contain them, as an equi-join on tiles.

A range condition alone would run as a nested loop join. Instead, each box is indexed under every
tile it overlaps, and each point probes only its own tile. Tiles form a hierarchy of levels, each 16
times coarser than the previous one. A box is assigned to the level that matches its size, so both
tiny and huge boxes overlap only a few tiles. A point has one tile per level, so the join produces
no duplicate pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.functions.literals import double
from hotcells.operators.lookup import estimate_row_bytes, salted_join
from hotcells.runtime import BROADCAST_LIMIT_BYTES, stored

LEVEL_RATIO = 16
FINEST_LEVEL = -2

# Coordinates are clamped to this magnitude for tiling only, which allows infinite bounds.
MAX_COORDINATE = 1e15

# Skew cannot be measured in advance on a stream, so every tile gets this many salt buckets.
STREAM_SALT_BUCKETS = 16

# One level per scale; together they determine a box's tile size in each dimension.
Tier = tuple[int, ...]


@dataclass(frozen=True)
class Span:
    """The column names for one dimension of the join condition, ``low <= point <= high``.

    ``tile`` is the tile size at level 0 and defaults to the median extent of the boxes. It affects
    performance only.
    """

    point: str
    low: str
    high: str
    tile: float | None = None

    @property
    def extent(self) -> str:
        return f"({_clamp_sql(self.high)} - {_clamp_sql(self.low)})"


def spatial_spans(tile: float | None = None) -> list[Span]:
    """Return the spans for joining points ``(lon, lat)`` to rectangles ``(x1, y1, x2, y2)``."""
    return [Span("lon", "x1", "x2", tile), Span("lat", "y1", "y2", tile)]


class BoxJoin:
    """A tile index over a DataFrame of boxes, with a join strategy chosen for each tier.

    Each of ``scales`` is a list of spans that share a tile level, such as the two spatial
    dimensions, or time alone. Bounds must satisfy ``low <= high`` and be neither null nor NaN, and
    boxes and points must not share column names.

    Tiers are broadcast, smallest first, while their total size fits ``broadcast_limit``. This covers
    the rare huge boxes, whose few tiles would be the most skewed keys in a shuffle. Larger tiers are
    shuffled by tile after deduplicating the points, and any tile that is still skewed is salted.
    For regularly laid out boxes, ``tier_bounds`` can map every tier to an upper bound on its size
    in bytes; size estimation is skipped if those bounds together fit the limit.
    """

    def __init__(
        self,
        boxes: DataFrame,
        *scales: Sequence[Span],
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        tier_bounds: Mapping[Tier, int] | None = None,
    ) -> None:
        spans = _with_tile_sizes(boxes, [span for scale in scales for span in scale])
        scale_indices = [index for index, scale in enumerate(scales) for _ in scale]
        self._scale_of = dict(zip(spans, scale_indices))
        self._levels = [f"level_{index}" for index in range(len(scales))]
        self._keys = [*self._levels, *(f"tile_{span.point}" for span in spans)]
        self._box_columns = boxes.columns
        self._boxes = boxes.selectExpr("*", *map(self._level_sql, range(len(scales))))
        self.broadcast_tiers: list[Tier] = []
        self.shuffled_tiers: list[Tier] = []
        bounds_fit_limit = tier_bounds and sum(tier_bounds.values()) <= broadcast_limit
        for tier, size in (
            tier_bounds.items() if bounds_fit_limit else self._tier_sizes()
        ):
            broadcast_limit -= size
            (
                self.broadcast_tiers if broadcast_limit >= 0 else self.shuffled_tiers
            ).append(tier)

    def pairs(self, points: DataFrame, keep_points: bool = False) -> DataFrame:
        """Join each point to every box that contains it.

        Each row represents ``copies`` identical points; pre-aggregated input supplies that column
        itself. With ``keep_points``, every point is also emitted once with null box columns, which
        lets a caller count points and matches in the same pass.
        """
        is_aggregated = "copies" in points.columns
        counted = points if is_aggregated else points.selectExpr("*", "1L AS copies")
        results = []
        if self.broadcast_tiers or keep_points or not self.shuffled_tiers:
            results.append(self._match_by_broadcast(counted, keep_points))
        if self.shuffled_tiers:
            if not is_aggregated and not points.isStreaming:
                counted = stored(
                    points.groupBy(*points.columns).agg(F.expr("count(*) AS copies"))
                )
            results.append(self._match_by_shuffle(counted))
        return reduce(DataFrame.unionByName, results)

    def first_match(
        self, points: DataFrame, fields: Sequence[str], weight: str = "1"
    ) -> DataFrame:
        """Add ``first``, the minimum ``fields`` struct among each point's boxes, and ``matches``.

        ``matches`` sums ``weight``, a column name or SQL expression, over the matching boxes.
        """
        hit = F.expr(
            f"struct(struct({', '.join(fields)}) AS fields, bigint({weight}) AS weight)"
        )
        if self.shuffled_tiers or not self.broadcast_tiers:
            return self._first_match_by_shuffle(points, hit)
        return self._first_match_in_place(points, hit)

    def _first_match_in_place(self, points: DataFrame, hit: Column) -> DataFrame:
        """Broadcast per-tile box lists to avoid shuffling points; all tiers must fit the limit."""
        bounds = [bound for span in self._scale_of for bound in (span.low, span.high)]
        boxes = F.collect_list(F.struct(hit.alias("hit"), *bounds)).alias("boxes")
        lookup = F.broadcast(
            self._entries(self.broadcast_tiers).groupBy(*self._keys).agg(boxes)
        )
        enriched, hits = points, []
        for index, tier in enumerate(self.broadcast_tiers):
            joined = self._probes(enriched, [tier]).join(lookup, self._keys, "left")
            enriched = joined.selectExpr(*enriched.columns, f"boxes AS boxes_{index}")
            hits.append(
                f"nvl(filter(boxes_{index}, b -> {self._holds('b.')}).hit, array())"
            )
        return enriched.selectExpr(
            *points.columns, f"concat({', '.join(hits)}) AS hits"
        ).selectExpr(
            *points.columns,
            "aggregate(hits.weight, 0L, (total, weight) -> total + weight) AS matches",
            "array_min(hits.fields) AS first",
        )

    def _first_match_by_shuffle(self, points: DataFrame, hit: Column) -> DataFrame:
        coord_columns = [span.point for span in self._scale_of]
        matches = (
            self.pairs(points.select(*coord_columns).distinct())
            .groupBy(*coord_columns)
            .agg(
                F.sum(hit["weight"]).alias("matches"),
                F.min(hit["fields"]).alias("first"),
            )
        )
        return salted_join(points, matches, coord_columns, "left").selectExpr(
            *points.columns, "nvl(matches, 0) AS matches", "first"
        )

    def _match_by_shuffle(self, points: DataFrame) -> DataFrame:
        tiers = self.shuffled_tiers
        probes = self._probes(points, tiers)
        entries = self._entries(tiers)
        if points.isStreaming:
            salted = probes.selectExpr(
                "*", f"int(pmod(xxhash64(*), {STREAM_SALT_BUCKETS})) AS lane"
            )
            replicated = entries.selectExpr(
                "*", f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1})) AS lane"
            )
            joined = salted.join(replicated, [*self._keys, "lane"])
        else:
            joined = salted_join(probes, entries, self._keys)
        return joined.where(self._holds()).select(*points.columns, *self._box_columns)

    def _match_by_broadcast(self, points: DataFrame, keep_points: bool) -> DataFrame:
        tiers = self.broadcast_tiers
        entries = F.broadcast(self._entries(tiers))
        # Probing an empty tier makes the left join emit each point exactly once with a null box.
        empty_tier = (FINEST_LEVEL - 1,) * len(self._levels)
        probes = self._probes(
            points, [*tiers, empty_tier] if keep_points or not tiers else tiers
        )
        predicate = self._holds()
        if keep_points:
            predicate += f" OR {self._levels[0]} = {empty_tier[0]}"
        joined = probes.join(entries, self._keys, "left" if keep_points else "inner")
        return joined.where(predicate).select(*points.columns, *self._box_columns)

    def _probes(self, points: DataFrame, tiers: list[Tier]) -> DataFrame:
        """Explode each point into one row per tier, with its tile's join key in that tier."""
        structs = []
        for tier in tiers:
            sizes = (
                s.tile * LEVEL_RATIO ** tier[scale]
                for s, scale in self._scale_of.items()
            )
            structs.append(
                f"struct({', '.join([*map(str, tier), *map(double, sizes)])})"
            )
        aliases = ", ".join(
            [*self._levels, *(f"size_{span.point}" for span in self._scale_of)]
        )
        tile_exprs = (
            f"floor({_clamp_sql(span.point)} / size_{span.point}) AS tile_{span.point}"
            for span in self._scale_of
        )
        exploded = points.selectExpr(
            "*", f"inline(array({', '.join(structs)})) AS ({aliases})"
        )
        return exploded.selectExpr(*points.columns, *self._levels, *tile_exprs)

    def _entries(self, tiers: list[Tier]) -> DataFrame:
        """Explode each box in ``tiers`` into one row per tile that it overlaps."""
        predicates = (
            " AND ".join(map("{} = {}".format, self._levels, tier)) for tier in tiers
        )
        entries = self._boxes
        if len(tiers) < len(self.broadcast_tiers) + len(self.shuffled_tiers):
            entries = entries.where(" OR ".join(["false", *predicates]))
        for span in self._scale_of:
            low, high = self._tile_range(span)
            tile_expr = f"explode(sequence({low}, {high})) AS tile_{span.point}"
            entries = entries.selectExpr("*", tile_expr)
        return entries

    def _tier_sizes(self) -> list[tuple[Tier, int]]:
        """Collect the tiers in use (at most a few hundred) with estimated bytes, smallest first."""
        counts = (
            f"({high} - {low} + 1)"
            for low, high in map(self._tile_range, self._scale_of)
        )
        size_bytes = F.sum(
            F.expr(" * ".join(counts)) * estimate_row_bytes(self._box_columns)
        )
        rows = self._boxes.groupBy(*self._levels).agg(size_bytes).collect()
        return sorted(
            ((row[:-1], row[-1]) for row in rows), key=lambda pair: pair[::-1]
        )

    def _level_sql(self, scale: int) -> str:
        """Build the SQL expression for a box's tile level on the given scale.

        Level 0 covers boxes from 1/32 of a tile to 8 tiles across, which is usually most of them.
        """
        spans = [span for span, index in self._scale_of.items() if index == scale]
        ratios = ", ".join(f"2 * {span.extent} / {double(span.tile)}" for span in spans)
        min_ratio = double(LEVEL_RATIO ** (FINEST_LEVEL - 0.5))
        return f"int(log({LEVEL_RATIO}, greatest({ratios}, {min_ratio}))) AS {self._levels[scale]}"

    def _tile_range(self, span: Span) -> tuple[str, str]:
        size = f"({double(span.tile)} * pow({LEVEL_RATIO}, {self._levels[self._scale_of[span]]}))"
        return (
            f"floor({_clamp_sql(span.low)} / {size})",
            f"floor({_clamp_sql(span.high)} / {size})",
        )

    def _holds(self, box_prefix: str = "") -> str:
        return " AND ".join(
            f"{box_prefix}{span.low} <= {span.point} AND {span.point} <= {box_prefix}{span.high}"
            for span in self._scale_of
        )


def _clamp_sql(value: str) -> str:
    return f"least(greatest(double({value}), {double(-MAX_COORDINATE)}), {double(MAX_COORDINATE)})"


def _with_tile_sizes(boxes: DataFrame, spans: list[Span]) -> list[Span]:
    """Default missing tile sizes to the median box extent, ignoring zero and unbounded extents."""
    if all(span.tile for span in spans):
        return spans
    in_range = f"BETWEEN {double(1 / MAX_COORDINATE)} AND {double(MAX_COORDINATE / 2)}"
    medians = boxes.selectExpr(
        *(
            f"percentile_approx(IF({s.extent} {in_range}, {s.extent}, NULL), 0.5, 100)"
            for s in spans
        )
    ).first()
    return [
        replace(span, tile=span.tile or median or 1.0)
        for span, median in zip(spans, medians)
    ]
