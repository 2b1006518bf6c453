"""Test ranks, running totals and medians across multiple partitions."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hotcells.operators.ranking import (
    top_k,
    weighted_median,
    with_rank,
    with_running_total,
)
from tests.samples import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = random.Random(0)
ROWS = [
    (id_, RNG.choice(["big"] * 8 + ["small", None]), RNG.randrange(60))
    for id_ in range(500)
]
SCHEMA = "id int, team string, value int"


def test_rank_matches_global_sort_order(spark):
    ranked_df = with_rank(create_df(spark, ROWS, SCHEMA), [F.desc("value"), "id"])
    expected = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert collect_sorted_rows(ranked_df, "rank", "id") == [
        (rank, row[0]) for rank, row in enumerate(expected)
    ]


@pytest.mark.parametrize(("rows", "k"), [(20, 50), (10**6, 10**6)])
def test_top_k_when_known_row_count_is_at_most_k(spark, rows, k):
    top_df = top_k(
        spark.range(rows).selectExpr("id", f"id * 7 % {rows} AS h"), ["h"], k
    )
    assert top_df.where("rank = h").count() == rows


def test_top_k_per_group(spark):
    top_rows = top_k(
        create_df(spark, ROWS, SCHEMA), ["value", "id"], 3, by=["team"]
    ).collect()
    for team in ("big", "small", None):
        expected = sorted(
            (value, id_) for id_, row_team, value in ROWS if row_team == team
        )[:3]
        actual = sorted(
            (row.rank, (row.value, row.id)) for row in top_rows if row.team == team
        )
        assert actual == list(enumerate(expected))


def test_running_totals_restart_per_group_and_include_ties(spark):
    rows = with_running_total(
        create_df(spark, ROWS, SCHEMA), ["value"], "id", by=["team"]
    ).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        team_rows = [(id_, value) for id_, team, value in ROWS if team == row.team]
        assert row.running == sum(id_ for id_, value in team_rows if value <= row.value)
        assert row.total == sum(id_ for id_, _ in team_rows)


def test_median_is_exact(spark):
    groups = {
        0: [5.0],
        1: [1.0, 2.0],
        2: [-3.0, -3.0, 4.0, 9.0],
        3: [float(r[2]) for r in ROWS[:301]],
    }
    counts = [
        (group, *entry)
        for group, values in groups.items()
        for entry in Counter(values).items()
    ]
    histogram_df = create_df(spark, counts, "team int, fare double, trips bigint")
    medians = dict(weighted_median(histogram_df, "fare", "trips", ["team"]).collect())
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }
