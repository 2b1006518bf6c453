"""Test spelling variant grouping against an all-pairs comparison. Misspellings are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from hotcells.llm import spelling_variants
from hotcells.llm.edit_scan import SortedLists
from hotcells.llm.spelling_variants import group_spelling_variants, word_occurrences
from hotcells.llm.words import Ragged, lengths_to_offsets
from tests.llm.corpus import documents, add_conflicting_columns, create_documents_df
from tests.samples import create_df

SORTED_WORDS = st.sets(st.text("ab🙂", min_size=1, max_size=5), min_size=1).map(sorted)


def are_spelling_variants(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def reference_variants(counts, variant_pairs):
    """Return the expected rows given ``{word: count}`` and the word pairs at edit distance 1."""
    neighbors = defaultdict(list)
    preferred_forms = {}
    rows = []
    for a, b in variant_pairs:
        neighbors[a].append(b)
        neighbors[b].append(a)
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        if counts[most_frequent] >= 2 * counts[word]:
            preferred_forms[word] = most_frequent
    for word, count in sorted(counts.items()):
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        rows.append((word, form, root, count, len(neighbors[word]), counts.get(form)))
    return rows


def create_occurrences_df(spark, counts):
    counts_df = create_df(spark, counts.items(), "word string, n int")
    return counts_df.selectExpr("word", "explode(sequence(1, n)) AS n")


def build_sorted_lists(*word_lists):
    words = [word for word_list in word_lists for word in word_list]
    sizes = [len(word_list) for word_list in word_lists]
    code_points = np.array([ord(char) for word in words for char in word], np.uint32)
    ragged = Ragged(code_points, lengths_to_offsets([len(word) for word in words]))
    return words, SortedLists(ragged, lengths_to_offsets(sizes)[:-1].repeat(sizes))


@settings(deadline=None, max_examples=300)
@for_all(st.lists(SORTED_WORDS, min_size=1))
def test_scan_matches_brute_force_pairs_within_each_list(word_lists):
    words, scanner = build_sorted_lists(*word_lists)
    actual = [(words[a], words[b]) for a, b in zip(*scanner.near_pairs())]
    expected = [
        pair
        for word_list in word_lists
        for pair in combinations(word_list, 2)
        if are_spelling_variants(*pair)
    ]
    assert sorted(actual) == sorted(expected)


def test_scan_reuses_edit_distance_rows_and_prunes_nonmatching_ranges():
    def count_computed_rows(*words):
        _, scanner = build_sorted_lists(words)
        scanner.near_pairs()
        return scanner.rows_computed

    short_prefix_words = [
        "aa" + "".join(letters) for letters in product("abcd", repeat=4)
    ]
    assert (
        count_computed_rows(*short_prefix_words, "zzzzzz")
        - count_computed_rows(*short_prefix_words)
        == 2
    )
    long_prefix_words = ["a" * 50 + letter for letter in "abcdef"]
    assert (
        count_computed_rows(*long_prefix_words)
        - count_computed_rows(*long_prefix_words[:-1])
        == 50 + 5
    )


@pytest.mark.parametrize("list_words", [2048, 12])
def test_matches_reference_on_dense_vocabulary_with_ties(
    spark, either_join, list_words
):
    rng = random.Random(0)
    words = ["".join(rng.choices("abÿ", k=rng.randint(3, 7))) for _ in range(900)]
    counts = {word: rng.choice([1, 2, 3, 3, 5, 6, 12, 12, 24, 50]) for word in words}
    result_df = group_spelling_variants(
        create_occurrences_df(spark, counts), 4, 3, list_words=list_words
    )
    counts = {word: n for word, n in counts.items() if len(word) >= 4 and n >= 3}
    pairs = [pair for pair in combinations(counts, 2) if are_spelling_variants(*pair)]
    assert sorted(result_df.collect()) == reference_variants(counts, pairs)


def test_common_prefix_and_suffix_do_not_skew_candidate_blocks(spark):
    word_counts = [
        ("prefix" + "".join(middle) + "suffix", 3)
        for middle in product("abcd", repeat=5)
    ]
    blocks_df = spelling_variants._build_candidate_blocks(
        create_df(spark, word_counts, "word string, n long"), 5, 64
    )
    block_sizes = [len(row.words) for row in blocks_df.collect()]
    assert max(block_sizes) <= 64 and sum(block_sizes) < 8 * len(word_counts)


def test_variant_chain_resolves_to_root(spark, stored_tables):
    counts = {"x" * (5 + step): 3 * 2**step for step in range(12)}
    result_rows = group_spelling_variants(
        create_occurrences_df(spark, counts)
    ).collect()
    assert {row.root for row in result_rows} == {"x" * 16} and stored_tables() == 1


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    long_word = "ab" * 3_000
    rows = [
        (None, f"ÉCOLE,école2ÉcolesĀÉcole x {long_word} {long_word} {long_word}c")
    ] * 3
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*rows, (1, None), (2, "")]), "word", "run", "n"
    )
    occurrences_df = word_occurrences(docs_df)
    counts = {"École": 6, "école": 3, "Écoles": 3, long_word: 6, f"{long_word}c": 3}
    assert Counter(row.word for row in occurrences_df.collect()) == counts | {"x": 3}
    with_nulls_df = occurrences_df.union(
        create_df(spark, [(1, None)] * 3, "doc_id long, word string")
    )
    result_df = group_spelling_variants(
        add_conflicting_columns(with_nulls_df, "n", "form", "frame")
    )
    pairs = [("École", "école"), ("École", "Écoles"), (long_word, f"{long_word}c")]
    assert sorted(result_df.collect()) == reference_variants(counts, pairs)


def test_handles_empty_input(spark):
    assert (
        group_spelling_variants(word_occurrences(documents(spark, []))).collect() == []
    )
