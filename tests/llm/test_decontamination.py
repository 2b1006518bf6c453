"""Test n-gram containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import pytest
import regex

from hotcells.llm import queries
from hotcells.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_input_rows,
    read_input_texts,
    generate_words,
    word_ngrams,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
)
from tests.samples import create_df

ITEM_SCHEMA = "item_id long, text string"


def brute_force_leaks(texts, items, percent=80):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    item_words = [
        (item_id, words) for item_id, text in sorted(items) if (words := tokenize(text))
    ]
    widths = {min(5, len(words)) for _, words in item_words}
    leaks = {}
    for doc_id, text in texts.items():
        doc_ngrams = {
            ngram for width in widths for ngram in word_ngrams(tokenize(text), width)
        }
        leaks[doc_id] = []
        for item_id, words in item_words:
            item_ngrams = set(word_ngrams(words, min(5, len(words))))
            if 100 * len(item_ngrams & doc_ngrams) >= percent * len(item_ngrams):
                leaks[doc_id].append(
                    (item_id, len(item_ngrams & doc_ngrams) / len(item_ngrams))
                )
    return leaks


def test_leaks_in_input_documents_match_brute_force(spark, given):
    items = [
        (row["item_id"], row["text"]) for row in read_input_rows(given, "benchmark")
    ]
    expected = brute_force_leaks(read_input_texts(given), items)
    assert any(expected.values())
    rows = queries.benchmark_leaks(spark, given).collect()
    assert {row.doc_id: (row.contaminated, row["items"]) for row in rows} == {
        doc_id: (bool(leaks), ",".join(str(item_id) for item_id, _ in leaks))
        for doc_id, leaks in expected.items()
    }


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_containment_threshold_across_item_sizes(spark, percent):
    sizes = [1, 2, 4, 5, 6, 9, 14, 19, 20, 36, 68, 104, 1_004]
    items = [
        [f"i{size}{word}" for word in generate_words(size, size)] for size in sizes
    ]
    texts = list(EDGE_CASE_TEXTS)
    for words in items:
        min_words = -(-percent * (len(words) - 4) // 100) + 4
        for length in (len(words), min_words, min_words - 1):
            quote = ",\n".join(words[:length]).upper()
            texts += [
                quote,
                f"{generate_text(0, 3_000)} {quote}! {generate_text(1, 50)}",
            ]
    benchmark_rows = [
        *enumerate(map(" ".join, items)),
        (90, ""),
        (91, "?!"),
        (92, "漢字とかな 한글"),
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, benchmark_rows, ITEM_SCHEMA),
        5,
        percent / 100,
    )
    assert collect_by_doc_id(leaks_df, "leaks") == brute_force_leaks(
        dict(enumerate(texts)), benchmark_rows, percent
    )


def test_duplicate_and_null_ids_with_conflicting_columns(spark, either_join):
    item_text = generate_text(1, 20)
    benchmark_df = create_df(
        spark,
        [(1, item_text), (1, item_text), (None, item_text), (2, None)],
        ITEM_SCHEMA,
    )
    rows = [(None, item_text), (3, item_text), (3, item_text), (3, "clean"), (4, None)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "leaks", "item", "hash"
    )
    actual = (
        find_leaks(docs_df, add_conflicting_columns(benchmark_df, "size"))
        .orderBy("doc_id", "text")
        .collect()
    )
    expected_leaks = [(None, 1.0), (1, 1.0)]
    assert [row.leaks for row in actual] == [
        expected_leaks * (row.text == item_text) for row in actual
    ]
    assert len(actual) == len(rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_by_doc_id(clean_df, "text") == {3: "clean", 4: None}


def test_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), create_df(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    leaks_df = find_leaks(documents(spark, ["a b"]), create_df(spark, [], ITEM_SCHEMA))
    assert collect_by_doc_id(leaks_df, "leaks") == {0: []}
