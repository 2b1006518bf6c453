"""Exact set similarity join using prefix filtering, for near-duplicate clusters of any size.

Under a global shingle ordering, the first shingle that two similar sets share lies in a short prefix
of both (Chaudhuri, Ganti and Kaushik, 2006), and its position bounds the size of the other set (Xiao
et al., 2008). Shingles are ordered rarest first, so pages that share only a template are never
compared: their common shingles fall outside the prefix. The cost scales with the number of pairs
that pass these filters.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.words import Ragged, lengths_to_offsets
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import interim_tables, stored
from hotcells.sources.tables import create_empty_df

# Each set counts as at least this many shingles, which caps the number of sets per block.
LEAST_WEIGHT = 1024

# Builds result rows from a task's sets and the left and right row indices of its similar pairs.
ResultBuilder = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def similarity_join(
    sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    build_result: ResultBuilder,
    schema: str,
) -> DataFrame:
    """Find all pairs with different ``part`` values whose ``shingles`` meet a Jaccard ``threshold``.

    Candidates are verified on the full sets, in groups of at most two blocks. Each pair appears in
    one or two groups and is processed there; only the output of ``build_result`` is returned.
    """

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        return build_result(block_pair, *_verify_candidates(block_pair, threshold))

    with interim_tables(sets.sparkSession) as store_result:
        indexed_sets = stored(
            sets.withColumn("member", F.monotonically_increasing_id())
        )
        entries = stored(_prefix_entries(indexed_sets, threshold))
        if entries.isEmpty():
            return create_empty_df(sets.sparkSession, schema)
        assignments = _assign_block_pairs(
            stored(_candidate_pairs(entries)), block_shingles
        )
        return store_result(
            assignments.join(indexed_sets, "member")
            .groupBy("at")
            .applyInArrow(verify_block_pair, schema)
        )


def _prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a similar set.

    Each entry includes the ``previous`` shingle and the ``largest`` partner size that the remaining
    shingles can still match, given a required overlap of ``t / (1 + t)`` of the combined sizes.
    Shingles that occur in only one part are treated as sorting first and are then dropped.
    """
    numerator, denominator = threshold.as_integer_ratio()
    exploded = sets.selectExpr(
        "member",
        "part",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    frequency_aggs = (
        F.expr("count(*) AS holders"),
        F.expr("min(part) < max(part) AS is_shared"),
    )
    shared_shingles = stored(
        exploded.groupBy("shingle")
        .agg(*frequency_aggs)
        .where("is_shared")
        .drop("is_shared")
    )
    prefix_length = f"int(size(ordered) - ({numerator} * size + {denominator - 1}) DIV {denominator} + 1)"
    entry_expr = f"""(shingle, at) -> struct(shingle AS shingle, get(ordered, at - 1) AS previous,
        ({numerator + denominator}L * (size(ordered) - at)) DIV {numerator} - size AS largest)"""
    return (
        lookup_join(exploded, shared_shingles, ["shingle"])
        .groupBy("member", "part", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS ordered"
            )
        )
        .selectExpr(
            "*",
            f"inline(transform(slice(ordered, 1, greatest({prefix_length}, 0)), {entry_expr}))",
        )
        .drop("ordered")
    )


def _candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return pairs ``(a, b)`` of member/size structs that pass the size bounds at a shared shingle.

    Entries in a shingle's most frequent (``main``) part are never joined to each other, so a large
    cluster of near duplicates adds no pairs of its own; only ``b`` can come from that part. An entry
    goes on the smaller side of the join only if its bound allows a set of its own size, and entries
    that cannot match any on the opposite side are pruned.
    """
    part_counts = entries.groupBy("shingle", "part").count()
    part_aggs = (
        F.expr("max_by(part, struct(count, part)) AS main"),
        F.expr("count(*) AS parts"),
    )
    main_parts = stored(
        part_counts.groupBy("shingle").agg(*part_aggs).where("parts > 1").drop("parts")
    )
    join_sides_expr = """inline(filter(array(
        struct(true AS is_smaller, part = main AS main_is_smaller, size <= largest AS fits),
        struct(false AS is_smaller, false AS main_is_smaller, true AS fits),
        struct(false AS is_smaller, true AS main_is_smaller, part != main AS fits)
    ), place -> place.fits))"""
    entries_by_side = lookup_join(entries, main_parts, ["shingle"]).selectExpr(
        *entries.columns, join_sides_expr
    )

    join_keys = ["shingle", "main_is_smaller"]
    opposite_bounds = entries_by_side.groupBy(
        *join_keys, F.expr("NOT is_smaller AS is_smaller")
    ).agg(
        F.min("size").alias("least_opposite"), F.max("largest").alias("most_admitted")
    )
    eligible = stored(
        lookup_join(
            entries_by_side, stored(opposite_bounds), [*join_keys, "is_smaller"]
        )
        .where("least_opposite <= largest AND size <= most_admitted")
        .selectExpr(
            *join_keys,
            "is_smaller",
            "struct(member, part, size, previous, largest) AS entry",
        )
    )
    smaller = eligible.where("is_smaller").selectExpr(*join_keys, "entry AS x")
    larger = eligible.where("NOT is_smaller").selectExpr(*join_keys, "entry AS y")
    x = "struct(x.member, x.size)"
    y = "struct(y.member, y.size)"
    return (
        lookup_join(larger, smaller, join_keys)
        .where("x.part != y.part AND (x.size, x.member) < (y.size, y.member)")
        .where("x.size <= y.largest AND y.size <= x.largest")
        .where("nvl(x.previous != y.previous, true)")
        .selectExpr(
            f"IF(main_is_smaller, {y}, {x}) AS a", f"IF(main_is_smaller, {x}, {y}) AS b"
        )
    )


def _assign_block_pairs(pairs: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per ``member`` and block pair (``at``), with the ``partners`` to verify.

    Each side of the pairs is hashed into blocks, and a pair is assigned by its two block ids.
    """
    members_by_side = pairs.selectExpr(
        "posexplode(array(a, b)) AS (side, one)"
    ).distinct()
    total_weight = F.sum(F.greatest("one.size", F.lit(LEAST_WEIGHT)))
    side_weights = dict(members_by_side.groupBy("side").agg(total_weight).collect())
    a_blocks, b_blocks = (
        math.ceil(side_weights.get(side, 1) / block_shingles) for side in (0, 1)
    )
    assignments = pairs.selectExpr(
        f"array(pmod(xxhash64(a.member), {a_blocks}), pmod(xxhash64(b.member), {b_blocks})) AS at",
        "stack(2, a.member, b.member, b.member, NULL) AS (member, partner)",
    )
    return assignments.groupBy("at", "member").agg(
        F.collect_set("partner").alias("partners")
    )


def _verify_candidates(
    block_pair: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    sets = Ragged.from_arrow(block_pair["shingles"].combine_chunks())
    partners = Ragged.from_arrow(block_pair["partners"].combine_chunks())
    left_rows = partners.owners
    right_rows = pd.Index(block_pair["member"].to_numpy()).get_indexer(partners.values)
    shingles = sets.sequences()
    sizes = sets.lengths
    intersection = np.zeros(len(left_rows), np.int64)
    for row in np.flatnonzero(partners.lengths):
        pair_slice = slice(*partners.offsets[row : row + 2])
        partner_shingles = np.concatenate(
            [shingles[partner] for partner in right_rows[pair_slice]]
        )
        is_common = pd.Index(shingles[row]).get_indexer(partner_shingles) >= 0
        intersection[pair_slice] = Ragged(
            is_common, lengths_to_offsets(sizes[right_rows[pair_slice]])
        ).reduce(np.add)
    union = sizes[left_rows] + sizes[right_rows] - intersection
    is_similar = threshold.denominator * intersection >= threshold.numerator * union
    return left_rows[is_similar], right_rows[is_similar]
