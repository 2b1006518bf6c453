"""Minimum-cost edits that make a conversation's roles alternate, as a shortest path in a DAG.

The nodes are the states of the pattern ``(s?(ua)+)?`` before each row. A path's weight is packed
into one big integer. The high bits hold the cost, and a fixed number of low octal digits encode the
audit string (the edit script), one edit code per digit, left-aligned and zero-padded. Edit codes
are numbered from 1 in ASCII order, so the minimum weight gives the cheapest repair, with ties
broken by the lexicographically smallest audit string.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# States: no turns yet, then after a system, user or assistant turn. END follows the trailing inserts.
START, BRIEFED, ASKED, ANSWERED, END = range(5)

# Maps each state to the expected role and the next state.
EXPECTED_TRANSITIONS = {
    START: ("user", ASKED),
    BRIEFED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}

# Costs of Delete, Insert, Keep and Reassign role, in ASCII order, and the penalty for keeping a truncated row.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

EDIT_CODES = "".join(EDIT_COSTS)
TO_DIGITS = str.maketrans(EDIT_CODES, "1234")
FROM_DIGITS = str.maketrans("1234", EDIT_CODES, "0")
DIGIT_BITS, DIGITS_PER_STAGE = 3, 2


class Edge(NamedTuple):
    source: int
    target: int
    cost: int
    letters: str


# The edges between two adjacent layers. Edit codes of edges with the same source are prefix-free.
Stage = Sequence[Edge]

CLOSING_EDGES = [
    Edge(state, END, EDIT_COSTS["I"] * missing, "I" * missing)
    for state, missing in ((START, 0), (BRIEFED, 2), (ASKED, 1), (ANSWERED, 0))
]


def row_stage(role_initial: str, must_delete: bool, is_truncated: bool) -> Stage:
    """Build the edges that consume one row, with and without a preceding insert.

    Two consecutive inserts would only form a cycle, and an insert before a deletion can be moved
    after it at the same cost, so neither case needs an edge.
    """
    penalty = TRUNCATION_COST * is_truncated
    retain_edges = [Edge(START, BRIEFED, EDIT_COSTS["K"] + penalty, "K")] * (
        role_initial == "s"
    )
    for state, (role, next_state) in EXPECTED_TRANSITIONS.items():
        code = "K" if role_initial == role[0] else "R"
        retain_edges.append(Edge(state, next_state, EDIT_COSTS[code] + penalty, code))
    retain_edges += [
        Edge(state, edge.target, EDIT_COSTS["I"] + edge.cost, "I" + edge.letters)
        for state, (_, next_state) in EXPECTED_TRANSITIONS.items()
        for edge in retain_edges
        if edge.source == next_state
    ]
    return [
        Edge(state, state, EDIT_COSTS["D"], "D") for state in EXPECTED_TRANSITIONS
    ] + ([] if must_delete else retain_edges)


def min_path_weights(stages: Sequence[Stage], goal: int) -> dict[int, int]:
    """Return the minimum path weight through all ``stages`` to ``goal``, keyed by start state."""
    bits = _audit_bits(stages)
    weights, audit_mask = {goal: 0}, (1 << bits) - 1
    for stage in reversed(stages):
        next_weights, weights = weights, {}
        for source, target, cost, codes in stage:
            if target in next_weights:
                edge_audit = int("0" + codes.translate(TO_DIGITS), 8) << bits
                audit = (
                    edge_audit | next_weights[target] & audit_mask
                ) >> DIGIT_BITS * len(codes)
                weight = (cost + (next_weights[target] >> bits)) << bits | audit
                weights[source] = min(weight, weights.get(source, weight))
    return weights


def best_path(stages: Sequence[Stage], start: int, goal: int) -> list[Edge]:
    """Decode the shortest path from its weight: one edge per stage, plus a closing edge for ``END``."""
    stages = [*stages, CLOSING_EDGES] if goal == END else stages
    _, audit = _decode_weight(min_path_weights(stages, goal)[start], stages)
    path, state, offset = [], start, 0
    for stage in stages:
        edge = next(
            e
            for e in stage
            if e.source == state and audit.startswith(e.letters, offset)
        )
        path.append(edge)
        state, offset = edge.target, offset + len(edge.letters)
    return path


def merge_stages(stages: Sequence[Stage]) -> Stage:
    """Collapse several stages into one, with an edge for the shortest path between each state pair.

    Paths from the same source diverge within these stages, so later stages cannot change the order
    of their audit strings. One code per edge, assigned in that order, therefore breaks ties just as
    the full audit strings would.
    """
    by_goal = {goal: min_path_weights(stages, goal) for goal in EXPECTED_TRANSITIONS}
    edges = []
    for source in EXPECTED_TRANSITIONS:
        paths = [
            (*_decode_weight(w[source], stages), goal)
            for goal, w in by_goal.items()
            if source in w
        ]
        paths.sort(key=lambda path: path[1])
        edges += [
            Edge(source, goal, cost, rank)
            for (cost, _, goal), rank in zip(paths, EDIT_CODES)
        ]
    return edges


def repaired_turns(path: Sequence[Edge]) -> list[tuple[int | None, str | None]]:
    """Return ``(row index, new role)`` for each turn produced by a path over row stages.

    The index is ``None`` for an inserted turn, and the role is ``None`` if it is unchanged.
    """
    turns = []
    for row_index, edge in enumerate(path):
        state = edge.source
        for code in edge.letters.replace("D", ""):
            role, state = EXPECTED_TRANSITIONS[state]
            turns.append(
                (None if code == "I" else row_index, None if code == "K" else role)
            )
    return turns


def _audit_bits(stages: Sequence[Stage]) -> int:
    return DIGIT_BITS * DIGITS_PER_STAGE * len(stages)


def _decode_weight(weight: int, stages: Sequence[Stage]) -> tuple[int, str]:
    """Unpack a path weight into its cost and audit string."""
    bits = _audit_bits(stages)
    return weight >> bits, f"{weight & (1 << bits) - 1:o}".translate(FROM_DIGITS)
