"""Compute connected components of a document graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.operators.graphs import local_connected_components, merge_linked
from hotcells.runtime import stored

LINK_SCHEMA = "a long, b long"
LINKS_PER_TASK = 2**19


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce edges to a star forest that links each node to the minimum id in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        local_connected_components(
            len(nodes), endpoints[: len(src)], endpoints[len(src) :]
        )
    ]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Materialize ``(doc_id, component_id)`` for each id with an ``(a, b)`` edge to another id.

    Edges are hash-partitioned into buckets of bounded size. Each bucket is contracted to stars
    independently, and the stars are then merged across buckets with joins.
    """
    edges = stored(edges.where("a != b").distinct())
    num_buckets = max(1, math.ceil(edges.count() / edges_per_task))

    def contract_bucket(bucket: pa.Table) -> pa.Table:
        stars = contract_to_stars(bucket["a"].to_numpy(), bucket["b"].to_numpy())
        roots = stars["b"].unique()
        return pa.concat_tables([stars, pa.table({"a": roots, "b": roots})])

    bucketed = edges.withColumn("share", F.pmod(F.xxhash64("a"), F.lit(num_buckets)))
    stars = stored(bucketed.groupBy("share").applyInArrow(contract_bucket, LINK_SCHEMA))
    return (stored(merge_linked(stars)) if num_buckets > 1 else stars).toDF(
        "doc_id", "component_id"
    )
