"""Community detection in a weighted graph by multilevel modularity optimisation.

While the graph has too many edges for one task, each task runs local moving on its partition of the
nodes and Spark aggregates the resulting groups. The coarsened graph is then optimised from several
random starts in parallel, in the style of the Leiden algorithm (Traag, Waltman and van Eck, 2019),
and the result with the highest modularity is returned.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.operators.lookup import lookup_join
from hotcells.runtime import interim_tables, stored

EDGES_PER_TASK = 2**19
NUM_STARTS = 8

# Each start perturbs this fraction of the nodes per iteration. Small graphs get more iterations.
SHAKEN_SHARE = 0.25
FEWEST_CYCLES = 3
NODE_CYCLES = 600

# A move must gain more than this fraction of the node's degree, so rounding cannot cause a loop.
MIN_GAIN = 1e-12


def find_communities(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the community of each node as ``(node, label)``.

    ``edges`` must be materialised ``(a, b, weight)`` rows that list each edge in both directions.
    The result depends only on the edges, not on their partitioning or order.
    """
    ((num_edges, total),) = edges.agg(F.count("*"), F.sum("weight")).collect()

    def move_nodes(partition: pa.Table) -> pa.Table:
        nodes, graph = Graph.read(partition, total)
        graph.degrees[np.searchsorted(nodes, partition["b"])] = partition[
            "degree"
        ].to_numpy()
        labels = graph.moved(np.arange(len(nodes)), np.random.default_rng(0))
        return pa.table({"node": nodes, "label": nodes[labels]}).filter(
            np.isin(nodes, partition["a"])
        )

    def run_search(replica: pa.Table) -> pa.Table:
        nodes, graph = Graph.read(replica, total)
        start = replica["start"][: len(nodes)]
        labels = graph.searched(np.random.default_rng(start[0].as_py()))
        quality = np.full(len(nodes), graph.quality(labels))
        return pa.table(
            {"node": nodes, "label": nodes[labels], "quality": quality, "start": start}
        )

    with interim_tables(edges.sparkSession) as retain:
        labels = edges.selectExpr("a AS node", "a AS label").distinct()
        while num_edges > links_per_task:
            degrees = edges.groupBy(F.col("a").alias("b")).agg(
                F.sum("weight").alias("degree")
            )
            partition_key = F.pmod(
                F.xxhash64("a"), F.lit(math.ceil(num_edges / links_per_task))
            ).alias("share")
            partitions = (
                lookup_join(edges, stored(degrees), ["b"])
                .select("*", partition_key)
                .groupBy("share")
            )
            groups = stored(
                partitions.applyInArrow(move_nodes, "node long, label long")
            )
            grouped_edges = _relabel(_relabel(edges, "a", groups), "b", groups).groupBy(
                "a", "b"
            )
            edges = stored(grouped_edges.agg(F.sum("weight").alias("weight")))
            labels = stored(_relabel(labels, "label", groups))
            if num_edges == (num_edges := edges.count()):
                return retain(labels)
        replicas = edges.selectExpr("*", f"explode(sequence(1, {NUM_STARTS})) AS start")
        starts = replicas.repartition(4 * NUM_STARTS, "start").groupBy("start")
        trials = starts.applyInArrow(
            run_search, "node long, label long, quality double, start int"
        )
        best = trials.groupBy("node").agg(
            F.expr("max_by(label, struct(quality, start)) AS label")
        )
        return retain(_relabel(labels, "label", stored(best)))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "renamed"), [column])
    return joined.withColumn(column, F.col("renamed")).select(*df.columns)


class Graph:
    """In-memory graph with zero-based node ids, weighted ``degrees`` and no self-loops."""

    def __init__(
        self,
        endpoints: np.ndarray,
        weights: np.ndarray,
        degrees: np.ndarray,
        total: int,
    ):
        non_loop = endpoints[0] != endpoints[1]
        edge_keys = endpoints[0, non_loop] * len(degrees) + endpoints[1, non_loop]
        unique_keys, inverse = np.unique(edge_keys, return_inverse=True)
        self.ends = np.array(divmod(unique_keys, len(degrees)))
        self.degrees = degrees
        self.total = total
        self.weights = np.bincount(inverse, weights[non_loop])
        self._offsets = np.searchsorted(self.ends[0], np.arange(len(degrees) + 1))

    @classmethod
    def read(cls, edges: pa.Table, total: int) -> tuple[np.ndarray, Graph]:
        """Build a graph from an edge table and return ``(original node ids, graph)``."""
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        weights = edges["weight"].to_numpy()
        return nodes, cls(
            endpoints, weights, np.bincount(endpoints[0], weights, len(nodes)), total
        )

    def quality(self, labels: np.ndarray) -> float:
        """Return the modularity, excluding the constant contribution of self-loops."""
        coverage = (
            self.weights[labels[self.ends[0]] == labels[self.ends[1]]].sum()
            / self.total
        )
        return (
            coverage - np.square(np.bincount(labels, self.degrees) / self.total).sum()
        )

    def searched(self, rng: np.random.Generator) -> np.ndarray:
        """Return the best labels found by iterated local search with random perturbation."""
        num_nodes = len(self.degrees)
        best = self.improved(np.arange(num_nodes), rng)
        for _ in range(max(FEWEST_CYCLES, NODE_CYCLES // num_nodes)):
            random_labels = rng.choice(
                np.append(best, rng.integers(num_nodes)), num_nodes
            )
            perturbed = np.where(
                rng.random(num_nodes) < SHAKEN_SHARE, random_labels, best
            )
            best = max(
                (self.improved(start, rng) for start in (best, perturbed)),
                key=self.quality,
            )
        return best

    def moved(self, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Move single nodes to a neighbouring or empty community until modularity stops rising."""
        labels, num_nodes = labels.copy(), len(labels)
        volumes = np.bincount(labels, self.degrees, num_nodes)
        is_queued = np.ones(num_nodes, bool)
        queue = deque(rng.permutation(np.unique(self.ends[0])).tolist())
        while queue:
            node = queue.popleft()
            edge_slice = slice(*self._offsets[node : node + 2])
            degree = self.degrees[node]
            neighbours, old_label, is_queued[node] = (
                self.ends[1, edge_slice],
                labels[node],
                False,
            )
            volumes[old_label] -= degree
            candidates = np.concatenate(
                [[old_label, volumes.argmin()], labels[neighbours]]
            )
            weight_by_label = np.bincount(
                candidates[2:], self.weights[edge_slice], num_nodes
            )
            gains = (
                weight_by_label[candidates] - degree * volumes[candidates] / self.total
            )
            gains[0] += MIN_GAIN * degree
            labels[node] = candidates[gains.argmax()]
            volumes[labels[node]] += degree
            if labels[node] != old_label:
                queue.extend(neighbours[~is_queued[neighbours]].tolist())
                is_queued[neighbours] = True
        return labels

    def improved(self, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Run local moving, refine each community into groups and recurse on the coarse graph."""
        labels = self.moved(labels, rng)
        internal = labels[self.ends[0]] == labels[self.ends[1]]
        subgraph = Graph(
            self.ends[:, internal], self.weights[internal], self.degrees, self.total
        )
        groups = subgraph.moved(np.arange(len(labels)), rng)
        _, first_nodes, groups = np.unique(
            groups, return_index=True, return_inverse=True
        )
        if len(first_nodes) == len(labels):
            return labels
        degrees = np.bincount(groups, self.degrees)
        coarse = Graph(groups[self.ends], self.weights, degrees, self.total)
        return coarse.improved(
            np.unique(labels[first_nodes], return_inverse=True)[1], rng
        )[groups]
