"""Detect service regions: groups of squares with more internal rides than their volumes predict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.analyses.traffic import filter_rides_within
from hotcells.grid import CITY_GRID, Grid
from hotcells.operators.graphs import merge_linked
from hotcells.operators.lookup import lookup_join
from hotcells.operators.modularity import find_communities
from hotcells.runtime import interim_tables, stored


def detect_flow_communities(points: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Return the community and endpoint count (``ends``) of each square where rides start or end.

    ``inner_ends`` counts endpoints of rides within the community. Each community is connected by
    its internal rides and identified by its lowest square id. Rides are aggregated per pair of
    squares before any shuffle, so graph size is bounded by the grid regardless of trip volume.
    """
    origin, destination = (
        (square["cx"].cast("long") * grid.ny + square["cy"])
        for square in (grid.square_of(), grid.square_of("to_lon", "to_lat"))
    )
    routes = (
        filter_rides_within(points, grid.area)
        .groupBy(origin.alias("a"), destination.alias("b"))
        .count()
    )
    bidirectional = routes.selectExpr("stack(2, a, b, b, a) AS (a, b)", "count")
    with interim_tables(points.sparkSession) as keep:
        edges = stored(
            bidirectional.groupBy("a", "b").agg(F.sum("count").alias("weight"))
        )
        labels, labelled = find_communities(edges), edges
        for side in "ab":
            labelled = lookup_join(labelled, labels.toDF(side, f"label_{side}"), [side])
        components = merge_linked(
            stored(labelled.where("label_a = label_b").select("a", "b"))
        )
        squares = labelled.groupBy(F.col("a").alias("node")).agg(
            F.expr("sum(weight) AS ends"),
            F.expr("sum(IF(label_a = label_b, weight, 0)) AS inner_ends"),
        )
        community = F.expr("int(coalesce(root, node)) AS community_id")
        assignments = squares.join(components, "node", "left")
        coords = grid.flat.lattice.cell_at("node")
        return keep(assignments.select(*coords, community, "ends", "inner_ends"))
