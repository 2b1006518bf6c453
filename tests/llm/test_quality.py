"""Test the quality rules against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

from hotcells.llm import queries
from hotcells.llm.quality import QualityRules, evaluate_quality, compute_text_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_input_rows,
    word_ngrams,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
    words_of,
)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FOOTER = "Subscribe to our newsletter"


def reference_measures(text):
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = word_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a a a a", "a b c d e", "a b c d e x a b c d e"]
    texts.append("x\n \nx\n \nx \n")
    metrics_df = (
        compute_text_metrics(documents(spark, texts)).orderBy("doc_id").select(MEASURES)
    )
    assert metrics_df.collect() == [reference_measures(text) for text in texts]


def test_quality_verdicts_match_reference_on_sample_data(spark, given):
    docs = read_input_rows(given)
    texts_by_source_line = defaultdict(set)
    for doc in docs:
        lines = (" ".join(words_of(line.lower())) for line in doc["text"].split("\n"))
        doc["lines"] = [line for line in lines if line]
        for line in doc["lines"]:
            texts_by_source_line[doc["source"], line].add(doc["text"])
    expected = []
    for doc in docs:
        metrics = n_words, *_, n_repeats = reference_measures(doc["text"])
        base_failed = n_words < 10 or 100 * n_repeats > 20 * n_words
        removed_lines = [
            line
            for line in doc["lines"]
            if len(texts_by_source_line[doc["source"], line]) > 10
        ]
        n_removed_words = sum(len(words_of(line)) for line in removed_lines)
        is_kept = not base_failed and n_words - n_removed_words >= max(10, n_words / 4)
        expected.append(
            (
                doc["doc_id"],
                *metrics,
                base_failed,
                is_kept,
                len(removed_lines),
                n_removed_words,
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(queries.quality_verdicts(spark, given).collect()) == sorted(expected)


def test_boilerplate_detection_counts_distinct_documents_per_host(spark, either_join):
    bodies = [generate_text(seed, 30) for seed in range(20)]
    rows = [(n, f"{bodies[n]}\n{FOOTER}\nOK", "shop") for n in range(3)]
    rows += [(3, f"\t{FOOTER.upper().replace(' ', '  ')}\r\n\n{bodies[3]}\nOK", "shop")]
    rows += [(4, f"only eight words are left of this text\n{FOOTER}", "shop")]
    rows += [(n, f"{bodies[n]}\n{FOOTER}", "blog") for n in (5, 6, 7, 7, 7)]
    rows += [(n, f"{bodies[n or 11]}\n{FOOTER}", None) for n in (8, 9, 10, None)]
    result_rows = evaluate_quality(
        create_documents_df(spark, rows), QualityRules(max_line_documents=3)
    ).collect()
    assert len(result_rows) == len(rows)
    clean_texts = {row.doc_id: row.clean_text for row in result_rows}
    assert clean_texts[0] == bodies[0] and clean_texts[3] == f"\n{bodies[3]}"
    assert clean_texts[7] == f"{bodies[7]}\n{FOOTER}"
    assert clean_texts[8] == bodies[8] and clean_texts[None] == bodies[11]
    assert [(row.doc_id, row.base_failed) for row in result_rows if not row.kept] == [
        (4, False)
    ]


def test_removes_short_boilerplate_lines_but_keeps_blank_and_rare_lines(spark):
    bodies = [f"{generate_text(n, 30)}\n\n \t\nNo. {n}" for n in range(11)]
    quality_df = evaluate_quality(
        documents(spark, (f"Home\nAbout us\n{body}\n>" for body in bodies))
    )
    result_df = quality_df.orderBy("doc_id").select(
        "clean_text", "removed_lines", "n_removed_words"
    )
    assert result_df.collect() == [(body, [0, 1, 6], 4) for body in bodies]


def test_boilerplate_must_also_exceed_host_share_threshold(spark):
    texts = [generate_text(n, 30) + f"\n{FOOTER}" * (n < 5) for n in range(20)]
    for max_share, expected_removed_words in ((0.25, 0), (0.24, 20)):
        rules = QualityRules(max_line_documents=2, max_line_share=max_share)
        quality_df = evaluate_quality(documents(spark, texts), rules)
        assert (
            sum(collect_by_doc_id(quality_df, "n_removed_words").values())
            == expected_removed_words
        )


def test_duplicate_documents_do_not_affect_boilerplate_detection(spark):
    article = f"{generate_text(50, 30)}\n{generate_text(51, 30)}"
    bodies = [generate_text(seed, 30) for seed in range(11)] + [article] * 2_000
    quality_df = evaluate_quality(
        documents(spark, (f"{body}\n{FOOTER}" for body in bodies))
    )
    assert collect_by_doc_id(quality_df.where("kept"), "clean_text") == dict(
        enumerate(bodies)
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [None, generate_text(0, 10)]),
        "kept",
        "n_words",
        "host",
        "line",
    )
    quality_df = evaluate_quality(docs_df).orderBy("doc_id")
    assert quality_df.select("key", "line", "n_words", "kept").collect() == [
        ("theirs", "theirs", 0, False),
        ("theirs", "theirs", 10, True),
    ]
    assert evaluate_quality(documents(spark, [])).collect() == []
