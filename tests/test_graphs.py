"""Tests for connected components and parent pointer chains that span many tiles."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hotcells.operators import graphs
from hotcells.operators.batches import rebatch_by_group
from tests import brute_force
from tests.samples import (
    array_to_cube,
    create_df,
    make_lattice,
    collect_sorted_rows,
    generate_skewed_counts,
)


@pytest.mark.parametrize("limit", [0, 2**20])
def test_resolves_roots_of_long_chains(spark, limit):
    pointers = [(node, max(node - 1, 0)) for node in range(150)] + [
        (900, 900),
        (901, 149),
    ]
    paths = graphs.resolve_roots(
        create_df(spark, pointers, "node bigint, parent bigint"), limit
    )
    expected_chain = [(node, 0, node) for node in range(150)]
    assert collect_sorted_rows(paths) == [*expected_chain, (900, 900, 0), (901, 0, 150)]


def test_randomly_ordered_path_merges_into_one_component(spark):
    nodes = random.Random(2).sample(range(10, 70), 60)
    edges_df = create_df(spark, [*zip(nodes, nodes[1:]), (2, 1)], "a bigint, b bigint")
    assert dict(graphs.merge_linked(edges_df).collect()) == dict.fromkeys(nodes, 10) | {
        1: 1,
        2: 1,
    }


@pytest.mark.parametrize(
    ("shape", "occupied", "offsets", "neighbours"),
    [
        ((60, 45), 0.42, graphs.touching, brute_force.around),
        ((14, 13, 12), 0.3, graphs.facing, brute_force.side_by_side),
    ],
)
def test_connected_components_match_flood_fill(
    spark, monkeypatch, shape, occupied, offsets, neighbours
):
    monkeypatch.setattr(graphs, "CELLS_PER_TILE", 64)
    counts = generate_skewed_counts(shape, seed=4, occupied=occupied)
    lattice = make_lattice(shape)
    labelled_df = graphs.label_components(
        array_to_cube(spark, counts), lattice, offsets(lattice)
    )
    assert collect_sorted_rows(labelled_df, *lattice.keys, "component") == sorted(
        (*cell, np.ravel_multi_index(min(component), shape))
        for component in brute_force.find_connected_components(counts > 0, neighbours)
        for cell in component
    )


@pytest.mark.parametrize("batch_size", [1, 2, 3, 5, 100])
def test_rebatch_by_group_preserves_groups_and_limits_batch_size(batch_size):
    keys = [1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 4, 4, 5, 5, 6]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=batch_size)
    rebatched = [
        (table["key"].to_pylist(), group_ids)
        for table, group_ids in rebatch_by_group(batches, ["key"])
    ]
    assert [key for batch_keys, _ in rebatched for key in batch_keys] == keys
    assert sum(len(set(batch_keys)) for batch_keys, _ in rebatched) == len(set(keys))
    for batch_keys, group_ids in rebatched:
        assert group_ids.tolist() == [key - batch_keys[0] for key in batch_keys]
        assert len(batch_keys) <= batch_size + keys.count(1)
