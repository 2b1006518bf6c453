"""Test conversation repair against a brute-force edit search. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from hotcells.llm import conversations, turn_edits
from hotcells.llm.conversations import FAULTS, repair_conversations
from hotcells.llm.turn_edits import END, START
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.samples import create_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TURN_KIND_STRATEGY = st.tuples(
    st.sampled_from("suax"), st.sampled_from([None, None, "blank", "truncated"])
)


def brute_force_min_cost_edits(rows):
    """Find the cheapest valid edit script for ``(role, text, fault)`` rows, breaking ties by audit."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, turns = heapq.heappop(heap)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(turns)
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in rows[position : position + 1]:
            edits.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                edits.append((bool(fault), "K", 1, [(role, text)]))
                edits += [
                    (2 + bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, step, added in edits:
            added_initials = "".join(role[:1] or "-" for role, _ in added)
            script = (
                cost + edit_cost,
                audit + op,
                position + step,
                initials + added_initials,
                (*turns, *added),
            )
            heapq.heappush(heap, script)


def reference_repairs(input_rows):
    """Return the expected report row and repaired turns for each conversation ID."""
    turns_by_conv_id, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in input_rows:
        turns_by_conv_id[conv_id].append(
            (turn is not None, turn, role or "", text or "")
        )
    for conv_id, unsorted_turns in turns_by_conv_id.items():
        rows, turn_numbers = [], {
            turn for has_turn, turn, *_ in unsorted_turns if has_turn
        }
        for *_, role, text in sorted(unsorted_turns):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault_flags = (
                not last_char,
                (role, text) in [row[:2] for row in rows],
                last_char not in ".!?",
            )
            rows.append(
                (
                    role,
                    text,
                    next((f for f, flag in zip(FAULTS, fault_flags) if flag), None),
                )
            )
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [sum(row[2] == name for row in rows) for name in FAULTS]
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, turns = brute_force_min_cost_edits(rows)
        repairs[conv_id] = (
            (gaps, *fault_counts, illegal_transitions, cost, audit),
            turns,
        )
    return repairs


def collect_repairs(turns_df, **options):
    repairs = repair_conversations(turns_df, **options)
    repaired_turns = defaultdict(list)
    for row in repairs.turns().orderBy("segment", "place").collect():
        repaired_turns[row.conv_id].append((row.role, row.text))
    return {
        row.conv_id: (row[1:], repaired_turns[row.conv_id])
        for row in repairs.report().collect()
    }


def generate_random_turns(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    endings = [".", ".", "!", "? \n", "", ". "]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            rng.choice(
                [None, " \t", *(f"{n}{rng.choice(endings)}" for n in range(length * 2))]
            ),
        )
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]


def get_row_stages(turn_kinds):
    return [
        turn_edits.row_stage(role, f == "blank", f == "truncated")
        for role, f in turn_kinds
    ]


@settings(deadline=None, max_examples=1_000)
@for_all(st.lists(TURN_KIND_STRATEGY, max_size=9))
def test_best_path_minimizes_cost_then_audit(turn_kinds):
    path = turn_edits.best_path(get_row_stages(turn_kinds), START, END)
    cost, audit, _ = brute_force_min_cost_edits(
        [(role, "", fault) for role, fault in turn_kinds]
    )
    assert (sum(e.cost for e in path), "".join(e.letters for e in path)) == (
        cost,
        audit,
    )


def test_path_weight_packs_cost_and_padded_audit():
    stages = [
        *get_row_stages([("a", "truncated"), ("u", None)]),
        turn_edits.CLOSING_EDGES,
    ]
    # DKI, IKKI and RR all cost 5. DKI sorts first and encodes as 1, 3, 2, padded to six octal digits.
    assert turn_edits.min_path_weights(stages, END)[START] == 0o5_132000


@settings(deadline=None, max_examples=500)
@for_all(st.lists(st.lists(TURN_KIND_STRATEGY, min_size=1, max_size=4), max_size=5))
def test_merged_stages_preserve_segment_boundary_states(segments):
    full_path = turn_edits.best_path(get_row_stages(sum(segments, [])), START, END)
    stages = [turn_edits.merge_stages(get_row_stages(segment)) for segment in segments]
    offsets = [sum(map(len, segments[:i])) for i in range(len(segments) + 1)]
    merged_path = turn_edits.best_path(stages, START, END)
    assert [edge.source for edge in merged_path] == [
        full_path[offset].source for offset in offsets
    ]


def test_short_conversations_with_nulls_ties_and_duplicate_rows(spark):
    rows = generate_random_turns(
        0, {None: 5} | {conv_id: 1 + conv_id % 11 for conv_id in range(400)}
    )
    rows += rows[::9] + [(-1, None, "user", text) for text in EDGE_CASE_TEXTS]
    turns_df = add_conflicting_columns(
        create_df(spark, rows, TURN_SCHEMA), "segment", "rows", "seen", "cost", "rank"
    )
    assert collect_repairs(turns_df.repartition(3)) == reference_repairs(rows)


def test_segmented_repair_matches_unsegmented_reference(
    spark, either_join, stored_tables
):
    rows = (
        generate_random_turns(1, {None: 30, 1: 150, 2: 7, 3: 8, 4: 41})
        + [(5, 0, "user", "Again.")] * 20
    )
    turns_df = create_df(spark, rows, TURN_SCHEMA).repartition(3)
    assert collect_repairs(turns_df, segment_rows=7) == reference_repairs(rows)
    assert stored_tables() == 1


def test_large_conversation_is_split_into_bounded_segments(spark):
    role_expr = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(1, 30_000).selectExpr(
        "7 conv_id", "id turn", role_expr, "concat(id, '.') text"
    )
    repairs = repair_conversations(turns_df)
    assert repairs.report().collect() == [(7, 0, 0, 0, 0, 0, 2, "I" + "K" * 29_999)]
    assert repairs.segments.selectExpr("max(size(turns))").first()[0] <= 1_025
    assert repairs.turns().where("turn IS NULL").select("role", "text").collect() == [
        ("user", "")
    ]


def test_duplicate_rows_do_not_skew_sort_partitions(
    spark, many_partitions, monkeypatch
):
    def with_rank_spy(df, order, with_rank=conversations.with_rank):
        ranked_df = with_rank(df, order)
        counts_df = (
            ranked_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())
        return ranked_df

    partition_sizes = []
    range_df = spark.range(8_000, numPartitions=16)
    monkeypatch.setattr(conversations, "with_rank", with_rank_spy)
    turns_df = range_df.selectExpr(
        "7 conv_id", "0 turn", "'user' role", "'Again.' text"
    )
    report_df = repair_conversations(turns_df).report().select("duplicate", "audit")
    assert (
        report_df.collect() == [(7_999, "K" + "D" * 7_999 + "I")]
        and max(partition_sizes) <= 2_000
    )


def test_empty_input_and_invalid_segment_size(spark):
    assert collect_repairs(create_df(spark, [], TURN_SCHEMA)) == {}
    with pytest.raises(ValueError, match="two rows"):
        repair_conversations(create_df(spark, [], TURN_SCHEMA), segment_rows=1)
