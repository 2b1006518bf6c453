"""Repair chat logs so that user and assistant turns alternate after an optional system turn.

Each task repairs a *segment* of bounded length; nearly every conversation fits in one segment. For
longer conversations, each segment is reduced to the minimum-cost paths between every pair of states.
The same search runs hierarchically over those paths to resolve the segment boundary states, so the
result matches repairing the conversation as a whole. Text stays in the JVM; the search receives
only a two-character signature per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcells.llm.frames import text_or_empty
from hotcells.llm.tasks import make_arrow_udf
from hotcells.llm.turn_edits import (
    END,
    START,
    Edge,
    Stage,
    best_path,
    merge_stages,
    repaired_turns,
    row_stage,
)
from hotcells.llm.words import WHITE_SPACE
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.lookup import broadcast_if_small, lookup_join
from hotcells.operators.ranking import with_rank
from hotcells.runtime import interim_tables, stored

SEGMENT_ROWS = 1024
SEGMENT = ("key", "segment")

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

EDGES = "array<struct<source: int, target: int, cost: long, letters: string>>"
EDGE_FIELDS = dict(zip(Edge._fields, (pa.int32(), pa.int32(), pa.int64(), pa.string())))
EDITS = (
    "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
)
EDIT_FIELDS = {
    "cost": pa.int64(),
    "audit": pa.string(),
    "turns": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()})),
}


@dataclass(frozen=True)
class RepairResult:
    """Materialized per-segment results, from which the repaired turns and report are derived."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return repaired ``(conv_id, turn, role, text)`` with sort keys ``segment`` and ``place``.

        Inserted rows have a null ``turn`` and empty text.
        """
        exploded = self.segments.selectExpr(
            "conv_id", "segment", "posexplode(turns) AS (place, one)"
        )
        return exploded.select("conv_id", "segment", "place", "one.*")

    def report(self) -> DataFrame:
        """Return fault counts and the repair ``cost`` and ``audit`` for each conversation.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions
        between adjacent rows. ``audit`` contains the first letter of each edit, in order.
        """
        audit = F.expr(
            "array_join(sort_array(collect_list(struct(segment, audit))).audit, '')"
        )
        sums = (F.sum(name).alias(name) for name in COUNTS)
        return self.segments.groupBy("conv_id").agg(*sums, audit.alias("audit"))


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Edit ``(conv_id, turn, role, text)`` at minimum cost so role initials match ``(s?(ua)+)?``.

    Each row gets the first fault that applies: ``blank``, ``duplicate`` (same role and text as an
    earlier row) or ``truncated`` (no closing ``.``, ``!`` or ``?``). Keeping a row costs 0. Changing
    its role to user or assistant costs 2, as does inserting an empty turn. Deleting costs 3 and is
    required for blanks and duplicates; retaining a truncated row costs 1 extra. Ties are broken by
    choosing the audit string that sorts first in ASCII order.

    Rows are ordered by turn (nulls first), role and text, so a repeated row counts as a duplicate.
    Null roles and texts are treated as empty strings, and rows with a null id form one conversation.
    Conversations and texts may have any length. Other columns are ignored, and empty input produces
    empty output.
    """
    if segment_rows < 2:
        raise ValueError("a segment needs room for two rows")
    normalized = turns.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("long"),
        F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
            "role"
        ),
        text_or_empty().alias("text"),
    )
    with interim_tables(turns.sparkSession) as store_result:
        long_counts = stored(
            normalized.groupBy("key").count().where(F.col("count") > segment_rows)
        )
        with_counts = lookup_join(normalized, long_counts, ["key"], "left")
        short_conversations = with_counts.where("count IS NULL").selectExpr(
            *normalized.columns, "0L segment", "false seen"
        )
        boundary_exprs = (
            f"{START} entry",
            f"{END} goal",
            "bigint(NULL) turn",
            "string(NULL) role",
        )
        segments = _collect_segment_rows(
            short_conversations.repartition("key")
        ).selectExpr("*", *boundary_exprs)
        if not long_counts.isEmpty():
            split_segments = _split_into_segments(
                with_counts.where("count IS NOT NULL").select(normalized.columns),
                segment_rows,
            )
            segments = segments.unionByName(split_segments)
        return RepairResult(store_result(_repair_segments(segments)))


def _collect_segment_rows(df: DataFrame) -> DataFrame:
    """Collect each segment's sorted ``rows`` with their faults. ``seen`` flags known duplicates."""
    duplicate_window = Window.partitionBy(*SEGMENT, "role", "text").orderBy(
        "turn", "seen"
    )
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE.decode())), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("seen"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
        .otherwise("none")
    )
    row = F.struct("turn", "role", "text", "seen", fault.alias("fault"))
    return (
        df.withColumn(
            "seen", F.col("seen") | (F.row_number().over(duplicate_window) > 1)
        )
        .groupBy(*SEGMENT)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )


def _split_into_segments(df: DataFrame, segment_rows: int) -> DataFrame:
    """Split long conversations into segments, each with its boundary states and preceding row.

    Identical rows may appear in any order, so the source partition id is added as a tiebreaker
    that lets the sort split them across partitions.
    """
    with_partition_id = df.withColumn("origin", F.spark_partition_id())
    ranked = with_rank(with_partition_id, with_partition_id.columns).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    dedup_keys = ["key", "role", "digest"]
    occurrences = ranked.groupBy(*dedup_keys).agg(
        F.expr("min(rank) AS first"), F.expr("count(*) AS uses")
    )
    flagged = lookup_join(
        ranked, stored(occurrences.where("uses > 1")), dedup_keys, "left"
    ).selectExpr(
        *df.columns,
        f"rank DIV {segment_rows:d} AS segment",
        "nvl(rank > first, false) AS seen",
    )
    segments = stored(_collect_segment_rows(flagged.repartition(*SEGMENT)))

    def compute_segment_edges(signatures: pa.Array) -> pa.Array:
        edges = [merge_stages(_build_stages(shape)) for shape in signatures.to_pylist()]
        return pa.array(edges, pa.list_(pa.struct(EDGE_FIELDS)))

    edges = make_arrow_udf(compute_segment_edges, EDGES)(_role_fault_signature()).alias(
        "edges"
    )
    boundary_states = _resolve_boundary_states(
        stored(segments.select(*SEGMENT, edges)), segment_rows
    )
    preceding_rows = ranked.where(f"(rank + 1) % {segment_rows:d} = 0").selectExpr(
        "key", f"(rank + 1) DIV {segment_rows:d} AS segment", "turn", "role"
    )
    context = stored(boundary_states.join(preceding_rows, list(SEGMENT), "left"))
    return segments.join(broadcast_if_small(context), list(SEGMENT))


def _resolve_boundary_states(segment_edges: DataFrame, fan_in: int) -> DataFrame:
    """Return each segment's ``entry`` and ``goal`` states on the cheapest path over ``edges``."""

    def parse_stages(parts: list[dict]) -> list[list[Edge]]:
        return [[Edge(**edge) for edge in part["edges"]] for part in parts]

    def merge_chain_edges(chains: pa.Array) -> pa.Array:
        edges = [merge_stages(parse_stages(parts)) for parts in chains.to_pylist()]
        return pa.array(edges, pa.list_(pa.struct(EDGE_FIELDS)))

    def resolve_chain_states(chains: pa.Array) -> pa.Array:
        states = []
        for chain in chains.to_pylist():
            path = best_path(
                parse_stages(chain["parts"]), chain["entry"], chain["goal"]
            )
            states.append(
                [edge.source for edge in path[: len(chain["parts"])]] + [chain["goal"]]
            )
        return pa.array(states, pa.list_(pa.int32()))

    parts = F.sort_array(F.collect_list(F.struct("segment", "edges"))).alias("parts")
    grouped = segment_edges.groupBy(
        "key", F.expr(f"segment DIV {fan_in:d} AS chain")
    ).agg(parts)
    chains = stored(grouped.withColumnRenamed("chain", "segment"))
    if chains.groupBy("key").count().where("count > 1").isEmpty():
        chains = chains.selectExpr("*", f"{START} AS entry", f"{END} AS goal")
    else:
        edges = make_arrow_udf(merge_chain_edges, EDGES)(F.col("parts")).alias("edges")
        parent_states = _resolve_boundary_states(
            stored(chains.select(*SEGMENT, edges)), fan_in
        )
        chains = chains.join(parent_states, list(SEGMENT))
    states = make_arrow_udf(resolve_chain_states, "array<int>")(
        F.struct("parts", "entry", "goal")
    )
    boundary_expr = """(part, at) -> struct(
        part.segment AS segment, states[at] AS entry, states[at + 1] AS goal)"""
    return stored(
        with_expensive_columns(chains, states=states).selectExpr(
            "key", f"inline(transform(parts, {boundary_expr}))"
        )
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Repair each segment. The ``turn`` and ``role`` columns describe the preceding row, if any."""

    def compute_edits(batch: pa.StructArray) -> pa.Array:
        @cache
        def find_best_repair(shape: str, entry: int, goal: int) -> tuple:
            path = best_path(_build_stages(shape), entry, goal)
            cost = sum(edge.cost for edge in path)
            audit = "".join(edge.letters for edge in path)
            return cost, audit, repaired_turns(path)

        columns = (column.to_pylist() for column in batch.flatten())
        return pa.array(list(map(find_best_repair, *columns)), pa.struct(EDIT_FIELDS))

    edits_udf = make_arrow_udf(compute_edits, EDITS)
    gap_expr = (
        "(r, at) -> greatest(r.turn - IF(at = 0, turn, rows[at - 1].turn) - 1, 0)"
    )
    transition_expr = (
        "concat(left(IF(at = 0, role, rows[at - 1].role), 1), left(r.role, 1))"
    )
    repaired_turn_expr = """t -> struct(rows[t.row].turn AS turn, nvl(t.role, rows[t.row].role) AS role,
        nvl(rows[t.row].text, '') AS text)"""
    udf_input = F.struct(_role_fault_signature().alias("shape"), "entry", "goal")
    return segments.withColumn("edits", edits_udf(udf_input)).selectExpr(
        "key.conv_id",
        "segment",
        f"aggregate(transform(rows, {gap_expr}), 0L, (total, gap) -> total + gap) AS gaps",
        *(
            f"bigint(size(filter(rows, r -> r.fault = '{name}'))) AS {name}"
            for name in FAULTS
        ),
        f"bigint(size(filter(rows, (r, at) -> {transition_expr} NOT IN ('su', 'ua', 'au')))) AS illegal",
        "edits.cost",
        "edits.audit",
        f"transform(edits.turns, {repaired_turn_expr}) AS turns",
    )


def _role_fault_signature() -> Column:
    """Encode each row of a segment as two characters: the initials of its role and fault."""
    return F.expr(
        "array_join(transform(rows, r -> concat(rpad(r.role, 1), left(r.fault, 1))), '')"
    )


def _build_stages(shape: str) -> list[Stage]:
    role_fault_pairs = list(zip(shape[::2], shape[1::2], strict=True))
    stages = {
        pair: row_stage(pair[0], pair[1] in "bd", pair[1] == "t")
        for pair in set(role_fault_pairs)
    }
    return [stages[pair] for pair in role_fault_pairs]
