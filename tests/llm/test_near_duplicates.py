"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hotcells.llm import prefix_join, queries
from hotcells.llm.components import connected_components
from hotcells.llm.exact_links import verify_later_duplicates, verify_links
from hotcells.llm.lsh_forest import LSHForest
from hotcells.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from hotcells.runtime import session_settings, stored
from hotcells.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    LOWER_ASCII,
    collect_by_doc_id,
    documents,
    generate_words,
    word_ngrams,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
    words_of,
)
from tests.samples import create_df


def reference_component_labels(num_nodes, links):
    labels = list(range(num_nodes))
    for a, b in links:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(texts, width):
    shingle_sets = []
    for text in texts:
        words = words_of((text or "").translate(LOWER_ASCII))
        shingle_sets.append(
            set(word_ngrams(words, width) or [tuple(words)] * bool(words))
        )
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    labels = reference_component_labels(len(texts), links)
    return [
        (n, len(shingle_sets[n]), label, label == n) for n, label in enumerate(labels)
    ]


def mutate_words(words, num_changes, seed):
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def test_input_document_groups_match_reference_sql(spark, given):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, given)
    assert_same_rows(queries.near_duplicate_groups(spark, given), expected)


@pytest.mark.parametrize("width", [2, 5])
def test_edge_case_texts_match_brute_force(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "A \n B",
        "a b a b",
    ]
    texts.append(mutate_words(generate_words(2, 60_000), 900, seed=0))
    groups_df = group_near_duplicates(documents(spark, texts), width)
    assert sorted(groups_df.collect()) == brute_force_near_duplicates(texts, width)


def test_links_pairs_at_jaccard_threshold_but_not_below(spark, many_partitions):
    texts = []
    for pair_id in range(400):
        words = [f"{pair_id}-{i}" for i in range(50)]
        texts += [" ".join(words[:45]), " ".join(words[5 + pair_id % 2 :])]
    component_ids = collect_by_doc_id(
        group_near_duplicates(documents(spark, texts), 1), "component_id"
    )
    assert component_ids == {n: n - (n % 4 == 1) for n in range(800)}


def test_finds_neighbours_across_partition_and_batch_boundaries(spark, many_partitions):
    texts = [mutate_words(generate_words(n // 2, 60), 1, seed=n) for n in range(4)]
    settings = {
        "spark.sql.shuffle.partitions": "96",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with session_settings(spark, settings):
        actual = group_near_duplicates(documents(spark, texts), 2).collect()
    assert sorted(actual) == brute_force_near_duplicates(texts, 2)


def test_cluster_spanning_many_blocks_matches_brute_force(spark, either_join):
    base_words = generate_words(3, 150)
    texts = [mutate_words(base_words, 1 + n % 14, seed=n) for n in range(300)] + [
        " ".join(base_words)
    ] * 100
    texts += [mutate_words(texts[n].split(), 2, seed=-n) for n in range(13, 300, 14)]
    expected = brute_force_near_duplicates(texts, 2)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    groups_df = group_near_duplicates(
        documents(spark, texts), 2, block_shingles=30 * 1024
    )
    assert sorted(groups_df.collect()) == expected


@pytest.mark.parametrize("planted", [(1_000, 11_000), range(1_000, 20_000, 2_000)])
def test_finds_pairs_among_many_documents_with_shared_passage(spark, planted):
    def make_text(doc_id, num_unique_words):
        return " ".join(
            [generate_text(7, 100), *(f"{doc_id}-{i}" for i in range(num_unique_words))]
        )

    # Only texts with 10 unique words meet the threshold, with a Jaccard similarity of 0.83.
    texts = [make_text(n, 10 if n in planted else 80) for n in range(20_000)]
    duplicates_df = group_near_duplicates(documents(spark, texts), 2).where("NOT kept")
    assert collect_by_doc_id(duplicates_df, "component_id") == dict.fromkeys(
        planted[1:], planted[0]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_prefix_join_matches_brute_force_for_cross_part_pairs(
    spark, either_join, threshold
):
    rng, shingle_sets = random.Random(2), []
    for _ in range(300):
        start = rng.randrange(12)
        shingle_sets.append(
            {start, *rng.sample(range(start, start + 14), rng.randint(0, 14))}
        )
    part_ids = [0 if n % 3 == 0 else n // 2 for n in range(len(shingle_sets))]
    rows = zip(range(len(shingle_sets)), part_ids, map(list, shingle_sets))

    def build_pair_table(candidates, left_indices, right_indices):
        doc_ids = candidates["doc_id"].to_numpy()[[left_indices, right_indices]]
        return pa.table({"a": doc_ids.min(axis=0), "b": doc_ids.max(axis=0)})

    shingles_df = create_df(spark, rows, "doc_id long, part long, shingles array<long>")
    pairs_df = prefix_join.similarity_join(
        shingles_df, threshold, 40 * 1024, build_pair_table, "a long, b long"
    )
    assert sorted(set(pairs_df.collect())) == [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if part_ids[a] != part_ids[b] and len(x & y) >= threshold * len(x | y)
    ]


@pytest.mark.parametrize(("own_words", "copies"), [(50, 1), (20, 2)])
def test_materialized_rows_scale_linearly_for_templated_pages(
    spark, monkeypatch, own_words, copies
):
    def make_page(doc_id):
        content_words = (f"{doc_id // copies}-{i}" for i in range(own_words))
        return " ".join([generate_text(7, 100), *content_words, f"end{doc_id}"])

    def stored_spy(df):
        stored_df = stored(df)
        row_counts[-1] += stored_df.count()
        return stored_df

    row_counts = []
    monkeypatch.setattr(prefix_join, "stored", stored_spy)
    for num_pages in (1_500, 3_000):
        row_counts.append(0)
        docs_df = documents(spark, map(make_page, range(num_pages)))
        groups_df = group_near_duplicates(
            docs_df, 2, 0.8, LSHForest(node_entries=32), 32 * 1024
        )
        assert collect_by_doc_id(groups_df, "component_id") == {
            n: n - n % copies for n in range(num_pages)
        }
    assert 0 < row_counts[1] <= min(2.3 * row_counts[0], 200 * 3_000)


def test_oversized_lsh_nodes_preserve_recall_and_release_intermediate_tables(
    spark, stored_tables
):
    texts = [
        f"{generate_text(7, 40)} {mutate_words(generate_words(n % 30, 3 + n % 30), 2, n)}"
        for n in range(200)
    ]
    forest = LSHForest(depth=1, neighbours=1, node_entries=1)
    groups_df = group_near_duplicates(documents(spark, texts), 2, forest=forest)
    assert (
        sorted(groups_df.collect()) == brute_force_near_duplicates(texts, 2)
        and stored_tables() == 1
    )


def test_five_word_shingles_reach_full_recall_on_input_documents(spark, given):
    bigram_sql = queries.NEAR_DUPLICATE_GROUPS_SQL
    five_gram_sql = bigram_sql.replace("len(words), 2", "len(words) - 3, 2").replace(
        "i + 1]", "i + 4]"
    )
    groups_df = group_near_duplicates(read_table(spark, given, "documents"), 5)
    assert_same_rows(groups_df, run_sql(five_gram_sql, given))


def test_heavily_duplicated_rows_are_compared_once(spark):
    docs_df = documents(spark, [generate_text(0, 30), generate_text(0, 31)])
    duplicated_df = docs_df.selectExpr("*", "explode(sequence(1, 40000))")
    counts_df = (
        group_near_duplicates(duplicated_df).groupBy("doc_id", "component_id").count()
    )
    assert sorted(counts_df.collect()) == [(0, 0, 40_000), (1, 0, 40_000)]


def test_transitive_links_form_one_component(spark):
    words = [f"w{i}" for i in range(1_000)]
    texts = [" ".join(words[start : start + 100]) for start in range(0, 900, 9)]
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(
        documents(spark, texts), 2, block_shingles=10 * 1024
    )
    assert set(collect_by_doc_id(groups_df, "component_id").values()) == {0}


def test_link_count_is_linear_in_cluster_size(spark):
    members_df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "0L AS neighbourhood",
        "false AS crowded",
        "41L AS n_shingles",
        "array_append(sequence(1L, 40L), -id) AS shingles",
    )
    links_df = verify_links(members_df, Fraction(4, 5), block_shingles=100 * 1024)
    assert links_df.count() <= 2 * 3_000
    assert connected_components(links_df).groupBy("component_id").count().collect() == [
        (0, 3_000)
    ]


def test_finds_later_duplicates_across_blocks(spark):
    starts = random.Random(1).choices(range(400), k=150)
    rows = [
        (-n, n, 0, 45, list(range(start, start + 45))) for n, start in enumerate(starts)
    ]
    schema = "doc_id long, place long, neighbourhood long, n_shingles long, shingles array<long>"
    duplicates_df = verify_later_duplicates(
        create_df(spark, rows, schema), Fraction(4, 5), 20 * 1024
    )
    expected = [
        -n
        for n, offset in enumerate(starts)
        if any(abs(offset - s) <= 5 for s in starts[:n])
    ]
    assert sorted(row.doc_id for row in duplicates_df.collect()) == sorted(expected)


def test_lsh_forest_uses_longer_prefixes_in_dense_regions():
    signatures = [(1, 1, n) for n in range(6)] + [(1, 2, n) for n in range(6)]
    signatures += [(2, 0, 0), (2, 1, 0), (2, 2, 0), (3, 0, 0)]
    paths = np.pad(np.array(signatures, ">u4").view(np.uint8), ((0, 0), (1, 0)))
    pairs = set(zip(*LSHForest(depth=3, neighbours=2).relatives(paths)))
    assert {(3, 5), (5, 6), (12, 14)} <= pairs
    assert not {(4, 6), (5, 7), (11, 12), (14, 15)} & pairs


def test_connected_components_across_many_partitions(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    labels = dict(
        connected_components(create_df(spark, links, "a long, b long"), 40).collect()
    )
    assert [
        labels.get(node, node) for node in range(400)
    ] == reference_component_labels(400, links)


def test_duplicate_and_null_ids_with_conflicting_columns(spark, either_join):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (4, text_a),
        (4, text_a),
        (7, text_a),
        (7, text_b),
        (9, text_b),
        (None, text_a),
        (2, None),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "kept", "component_id", "a"
    )
    groups_df = (
        group_near_duplicates(docs_df)
        .orderBy("doc_id")
        .select("doc_id", "component_id", "kept")
    )
    assert groups_df.collect() == [
        (None, None, True),
        (2, 2, True),
        *[(4, 4, True)] * 2,
        *[(7, 4, False)] * 2,
        (9, 4, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        2,
        4,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
