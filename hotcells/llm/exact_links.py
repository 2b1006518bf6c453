"""Exact Jaccard verification within candidate neighbourhoods, in blocks of bounded size.

A neighbourhood is a connected set of candidates. It is split into blocks, and the full shingle sets
of a block pair are compared in one task. Each block pair yields one link per connected member
rather than every matching pair. Each set belongs to at most two block pairs; the remaining pairs
of a large neighbourhood are handled by :mod:`hotcells.llm.prefix_join`.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.llm.components import LINK_SCHEMA, connected_components, contract_to_stars
from hotcells.llm.prefix_join import LEAST_WEIGHT, similarity_join
from hotcells.llm.words import Ragged
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import stored

BLOCK_SHINGLES = 2**20
SORT_KEYS = [("place", "ascending"), ("doc_id", "ascending")]

# Number of shingles (columns) and sets (rows) per matrix operation.
COLUMNS_AT_ONCE, ROWS_AT_ONCE = 2048, 256


def verify_links(
    members: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return links ``(a, b)`` with the same components as all pairs at or above ``threshold``.

    ``members`` is a materialised table of ``(doc_id, neighbourhood, crowded, n_shingles,
    shingles)``. Each block of a neighbourhood is first compared with the next one in a ring. This
    covers all pairs for up to three blocks, and connects a near-duplicate cluster of any size in
    linear time. Members of larger rings and ``crowded`` members, whose neighbourhood may be null,
    then go through the prefix join to find links between the components found so far.
    """
    neighbours = members.where("neighbourhood IS NOT NULL")
    block_counts = stored(_count_blocks(neighbours, block_shingles))
    block_pair_ids = F.expr("array_distinct(array(block, (block + 1) % blocks))")
    links = _compare_block_pairs(
        _assign_blocks(neighbours, block_counts), block_pair_ids, threshold
    )
    unresolved = lookup_join(members, block_counts, ["neighbourhood"], "left").where(
        "crowded OR blocks > 3"
    )
    if unresolved.isEmpty():
        return links

    def link_components(
        group: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> pa.Table:
        component_ids = group["part"].to_numpy()
        return contract_to_stars(component_ids[left_idx], component_ids[right_idx])

    components = connected_components(links)
    with_components = lookup_join(unresolved, components, ["doc_id"], "left")
    sets = with_components.selectExpr(
        "coalesce(component_id, doc_id) AS part", "shingles"
    )
    return similarity_join(
        sets, threshold, block_shingles, link_components, LINK_SCHEMA
    ).union(components)


def verify_later_duplicates(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return the ``doc_id`` of each member whose similarity to an earlier one meets ``threshold``.

    ``members`` is as for :func:`verify_links`, with unique ids, and is ranked by a ``place`` column
    and then by id. Most members of a large cluster match an earlier duplicate in their own block.
    The rest are reassigned to new blocks for as long as each pass halves their number. The prefix
    join handles the remainder.
    """

    def find_block_duplicates(group: pa.Table) -> pa.Table:
        group = group.sort_by(SORT_KEYS)
        sets = Ragged.from_arrow(group["shingles"].combine_chunks())
        overlaps = _intersection_sizes(sets)
        sizes = sets.lengths
        is_duplicate = []
        for row, size in enumerate(sizes):
            intersection = overlaps[row, :row].astype(np.int64)
            union = size + sizes[:row] - intersection
            is_duplicate.append(
                (
                    threshold.denominator * intersection >= threshold.numerator * union
                ).any()
            )
        return group.select(["doc_id"]).filter(np.array(is_duplicate))

    def select_later_ids(
        group: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> pa.Table:
        ranks = np.argsort(pc.sort_indices(group, SORT_KEYS))
        rows = np.where(ranks[left_idx] > ranks[right_idx], left_idx, right_idx)
        return group.select(["doc_id"]).take(np.unique(rows))

    oversized = stored(_count_blocks(members, block_shingles))
    remaining = members
    block_counts = oversized
    duplicates = members.select("doc_id").limit(0)
    while True:
        by_block = _assign_blocks(remaining, block_counts).groupBy(
            "neighbourhood", "block"
        )
        new_duplicates = stored(
            by_block.applyInArrow(find_block_duplicates, "doc_id long")
        )
        duplicates = duplicates.union(new_duplicates)
        if block_counts.isEmpty():
            break
        multi_block_members = lookup_join(
            remaining, block_counts.select("neighbourhood"), ["neighbourhood"]
        )
        remaining = stored(
            multi_block_members.join(new_duplicates, "doc_id", "left_anti")
        )
        if new_duplicates.count() <= remaining.count():
            break
        block_counts = stored(_count_blocks(remaining, block_shingles))
    if oversized.isEmpty():
        return duplicates

    # Known duplicates need not be compared with each other. Shingles are salted so that different
    # neighbourhoods share none.
    oversized_members = lookup_join(members, oversized, ["neighbourhood"])
    sets = lookup_join(
        oversized_members,
        duplicates.withColumn("is_copy", F.lit(True)),
        ["doc_id"],
        "left",
    ).selectExpr(
        "doc_id",
        "place",
        f"IF(is_copy, {2**63 - 1}, doc_id) AS part",
        "transform(shingles, shingle -> shingle ^ neighbourhood) AS shingles",
    )
    cross_block_duplicates = similarity_join(
        sets, threshold, block_shingles, select_later_ids, "doc_id long"
    )
    return duplicates.union(cross_block_duplicates).distinct()


def _count_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the number of ``blocks`` for each neighbourhood too large for one block pair."""
    weight = F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT)))
    num_blocks = F.ceil(weight / block_shingles).alias("blocks")
    return members.groupBy("neighbourhood").agg(num_blocks).where("blocks > 2")


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    return (
        lookup_join(members, block_counts, ["neighbourhood"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.expr("pmod(xxhash64(doc_id, shingles), blocks)"))
    )


def _compare_block_pairs(
    members: DataFrame, block_pair_ids: Column, threshold: Fraction
) -> DataFrame:
    """Replicate each member to its ``block_pair_ids`` and link similar members in each group."""

    def link_block_pair(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = group["shingles"].combine_chunks()
        return _link_similar_sets(ids, Ragged.from_arrow(sets), threshold)

    exploded = members.select(
        "neighbourhood", F.explode(block_pair_ids).alias("at"), "doc_id", "shingles"
    )
    return exploded.groupBy("neighbourhood", "at").applyInArrow(
        link_block_pair, LINK_SCHEMA
    )


def _link_similar_sets(ids: np.ndarray, sets: Ragged, threshold: Fraction) -> pa.Table:
    overlaps = _intersection_sizes(sets)
    sizes = sets.lengths
    stars = []
    for start in range(0, len(ids), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        intersection = overlaps[rows, : rows.stop].astype(np.int64)
        union = sizes[rows, None] + sizes[: rows.stop] - intersection
        left_idx, right_idx = np.nonzero(
            threshold.denominator * intersection >= threshold.numerator * union
        )
        stars.append(contract_to_stars(ids[rows][left_idx], ids[right_idx]))
    links = pa.concat_tables(stars)
    return (
        contract_to_stars(links["a"].to_numpy(), links["b"].to_numpy())
        if len(stars) > 1
        else links
    )


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute intersection sizes of different sets from the incidence matrix of shared shingles."""
    order = np.argsort(sets.values)
    repeats = np.concatenate([[False], np.diff(sets.values[order]) == 0, [False]])
    is_shared = repeats[:-1] | repeats[1:]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~repeats[:-1][is_shared]) - 1
    num_sets = len(sets.lengths)
    num_columns = columns.max(initial=-1) + 1
    overlaps = np.zeros((num_sets, num_sets), np.int32)
    for start in range(0, num_columns, COLUMNS_AT_ONCE):
        cells = slice(*np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (num_sets, min(COLUMNS_AT_ONCE, num_columns - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
