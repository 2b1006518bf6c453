"""An LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted entries instead of tries.

Each tree encodes a set as a path of MinHash values. When sorted by path, the sets under any trie
node are contiguous, so a set is adjacent to its nearest neighbours. Range partitioning also spreads
an oversized node across as many tasks as needed. In such a node, any number of other sets can lie
between two similar ones, so its members are passed on to an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.components import LINK_SCHEMA, contract_to_stars
from hotcells.llm.words import (
    Ragged,
    concat_bytes,
    minhash_signatures,
    positions_in_sequences,
    rows_as_bytes,
)
from hotcells.operators.graphs import local_connected_components
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import stored

# Number of MinHash values in a sketch, which stores two bits of each.
SKETCH_HASHES = 256
LOW_BITS_MASK = 0x5555555555555555

# A pair exactly at the threshold fails the prefilter only if its sketch mismatch count is this many
# standard deviations above the mean.
PREFILTER_STDDEVS = 5.5

# Two sets that share a node at this depth are always compared, regardless of the node's size.
GUARANTEED_DEPTH = 3
NODE_BYTES = 1 + 4 * GUARANTEED_DEPTH

SCAN_RESULT_SCHEMA = (
    f"{LINK_SCHEMA}, path binary, doc_id long, sketch binary, crowded binary"
)

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` trees with paths of ``depth`` MinHash values.

    Each entry's search region holds at least ``neighbours`` other entries. A pair with similarity
    ``s`` collides in a tree with probability at least ``s ** GUARANTEED_DEPTH``, regardless of the
    other sets. With the defaults, a pair at 0.8 is missed by every tree with probability below 1 in
    10 million. A node at that depth is prefiltered by sketch if it has at most ``node_entries``
    entries, and is flagged as oversized (``crowded``) otherwise.
    """

    trees: int = 24
    depth: int = 6
    neighbours: int = 4
    node_entries: int = 1024

    def __post_init__(self) -> None:
        if min(self.trees, self.depth, self.neighbours) < 1 or self.trees > 256:
            raise ValueError(
                "a forest needs 1 to 256 trees, and positive depth and neighbours"
            )
        if self.node_entries < self.neighbours:
            raise ValueError("a node must have room for the neighbours")

    def signatures(self, sets: Ragged) -> dict[str, pa.Array]:
        """Return each set's ``paths``, concatenated across all trees, and its ``sketch``."""
        num_path_hashes = self.trees * self.depth
        minhashes = minhash_signatures(sets, max(num_path_hashes, SKETCH_HASHES))
        bit_pairs = (
            (minhashes[:, :SKETCH_HASHES] & 3)
            .astype(np.uint8)
            .reshape(len(minhashes), -1, 4)
        )
        sketches = (bit_pairs << np.arange(0, 8, 2, dtype=np.uint8)).sum(
            axis=2, dtype=np.uint8
        )
        return {
            "paths": rows_as_bytes(minhashes[:, :num_path_hashes]),
            "sketch": rows_as_bytes(sketches),
        }

    def scan(
        self, batches: Iterator[pa.RecordBatch], threshold: float, node_entries: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the links, oversized nodes and boundary entries of one sorted partition."""
        num_neighbours = self.neighbours
        head = None
        tail = None
        for batch in filter(len, batches):
            entries = batch if tail is None else pa.concat_batches([tail, batch])
            if head is None or len(head) < num_neighbours:
                head = entries[:num_neighbours]
            paths = _as_matrix(entries["path"], np.uint8)
            nodes = paths[:, :NODE_BYTES]
            starts = np.flatnonzero(
                np.append(True, (nodes[1:] != nodes[:-1]).any(axis=1))
            )
            sizes = np.diff(starts, append=len(entries))
            tail = entries[-np.clip(sizes[-1], num_neighbours, node_entries + 1) :]

            is_oversized = sizes > node_entries
            pairs = chain(
                [self.relatives(paths)],
                _pairs_within_nodes(starts[~is_oversized], sizes[~is_oversized]),
            )
            links = _filter_pairs_by_sketch(entries, pairs, threshold)
            oversized_nodes = rows_as_bytes(nodes[starts[is_oversized]])
            yield from _build_scan_batches(
                links, pa.table(entries[:0]), oversized_nodes
            )
        if head is not None:
            boundary_entries = pa.Table.from_batches([head, tail[-num_neighbours:]])
            yield from _build_scan_batches(
                links[:0], boundary_entries, oversized_nodes[:0]
            )

    def relatives(self, paths: np.ndarray) -> Pairs:
        """Return the index pairs of sorted entries where one lies in the other's search region.

        An entry's region is its deepest ancestor node that holds ``neighbours`` other entries. It
        is deep where sets are dense, shallow where they are sparse, and never the root. Adjacent
        entries under any common node are also paired, which connects sibling regions.
        """
        num_entries = len(paths)
        num_neighbours = self.neighbours
        prefix_bytes = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        adjacent_depths = np.pad(np.maximum(prefix_bytes - 1, 0) // 4, num_neighbours)
        windows = np.lib.stride_tricks.sliding_window_view(
            adjacent_depths, 2 * num_neighbours
        )[:num_entries]
        prev_depths = np.minimum.accumulate(
            windows[:, num_neighbours - 1 :: -1], axis=1
        )
        next_depths = np.minimum.accumulate(windows[:, num_neighbours:], axis=1)
        region_depth = np.sort(np.hstack([prev_depths, next_depths]), axis=1)[
            :, -num_neighbours
        ]
        left_idx, offsets = np.nonzero(next_depths)
        right_idx = left_idx + offsets + 1
        min_depth = np.minimum(region_depth[left_idx], region_depth[right_idx])
        is_candidate = (next_depths[left_idx, offsets] >= min_depth) | (offsets == 0)
        return left_idx[is_candidate], right_idx[is_candidate]


def find_candidates(
    signatures: DataFrame, forest: LSHForest, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidate links ``(a, b)`` and the ``doc_id`` of every member of an oversized node.

    ``signatures`` has the columns ``(doc_id, paths, sketch)``. Each task scans one range partition
    of the sorted trees. The few boundary entries of all partitions are then scanned together so
    that no neighbours are missed; a larger node that spans a boundary is treated as oversized.
    """
    path_bytes, tree = 4 * forest.depth, F.col("tree")
    tree_path = F.substring("paths", tree * path_bytes + 1, F.lit(path_bytes))
    exploded = signatures.withColumn(
        "tree", F.expr(f"explode(sequence(0, {forest.trees - 1}))")
    )
    entries = exploded.select(
        F.concat(F.unhex(F.hex(tree)), tree_path).alias("path"), "doc_id", "sketch"
    )

    def scan_partitions(df: DataFrame, node_entries: int) -> DataFrame:
        sorted_df = df.sortWithinPartitions("path", "doc_id")
        scan_func = partial(forest.scan, threshold=threshold, node_entries=node_entries)
        return stored(sorted_df.mapInArrow(scan_func, SCAN_RESULT_SCHEMA))

    partition_results = scan_partitions(
        entries.repartitionByRange("path", "doc_id"), forest.node_entries
    )
    boundary_entries = partition_results.where("path IS NOT NULL").select(
        entries.columns
    )
    results = partition_results.unionByName(
        scan_partitions(boundary_entries.repartition(1).distinct(), forest.neighbours)
    )
    oversized_nodes = results.where("crowded IS NOT NULL").select("crowded").distinct()
    nodes = entries.select(
        "doc_id", F.substring("path", 1, NODE_BYTES).alias("crowded")
    )
    oversized_members = (
        lookup_join(nodes, oversized_nodes, ["crowded"]).select("doc_id").distinct()
    )
    return results.where("a IS NOT NULL").select("a", "b"), oversized_members


def _as_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(concat_bytes(values)[0], dtype).reshape(len(values), -1)


def _pairs_within_nodes(starts: np.ndarray, sizes: np.ndarray) -> Iterator[Pairs]:
    """Yield the index pairs of entries in the same node, grouped by distance in the sort order."""
    positions = positions_in_sequences(sizes)
    indices = starts.repeat(sizes) + positions
    for distance in range(1, sizes.max(initial=0)):
        indices = indices[positions >= distance]
        positions = positions[positions >= distance]
        yield indices - distance, indices


def _filter_pairs_by_sketch(
    entries: pa.RecordBatch, pairs: Iterable[Pairs], threshold: float
) -> pa.Table:
    """Return a minimal set of links connecting the ``pairs`` that pass the sketch prefilter."""
    words = _as_matrix(entries["sketch"], np.uint64)
    even, odd = np.ascontiguousarray(words.reshape(len(entries), -1, 2).T)
    # Split the two bits of each value into separate words so that one operation compares 64 values.
    mask = np.uint64(LOW_BITS_MASK)
    low_bits = even & mask | (odd & mask) << 1
    high_bits = even >> 1 & mask | odd & ~mask
    max_mismatches = _max_mismatches(threshold)
    rows = np.arange(len(entries))
    roots = rows
    for left_idx, right_idx in pairs:
        is_disconnected = roots[left_idx] != roots[right_idx]
        left_idx = left_idx[is_disconnected]
        right_idx = right_idx[is_disconnected]
        mismatches = low_bits.take(left_idx, 1) ^ low_bits.take(right_idx, 1)
        mismatches |= high_bits.take(left_idx, 1) ^ high_bits.take(right_idx, 1)
        is_similar = np.bitwise_count(mismatches).sum(axis=0) <= max_mismatches
        if is_similar.any():
            roots = local_connected_components(
                len(rows), roots[left_idx[is_similar]], roots[right_idx[is_similar]]
            )[roots]
    ids = entries["doc_id"].to_numpy()
    return contract_to_stars(ids[roots != rows], ids[roots[roots != rows]])


def _max_mismatches(threshold: float) -> float:
    """Return the maximum number of sketch mismatches that the prefilter allows.

    When two MinHash values differ, their two stored bits differ with probability 0.75.
    """
    mismatch_prob = 0.75 * (1 - threshold)
    stddev = math.sqrt(SKETCH_HASHES * mismatch_prob * (1 - mismatch_prob))
    return SKETCH_HASHES * mismatch_prob + PREFILTER_STDDEVS * stddev


def _build_scan_batches(
    links: pa.Table, entries: pa.Table, oversized_nodes: pa.Array
) -> list[pa.RecordBatch]:
    """Union links, entries and nodes into record batches, filling missing columns with nulls."""
    tables = [links, entries, pa.table({"crowded": oversized_nodes})]
    return pa.concat_tables(tables, promote_options="default").to_batches()
