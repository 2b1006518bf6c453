"""Test the per-class language models against a dict-based reference and on held-out labels."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex

from hotcells.llm import hash_buckets, queries, term_table, toxicity
from hotcells.llm.kneser_ney import StoredModels
from hotcells.llm.toxicity import fit_toxicity, score_toxicity
from hotcells.operators import lookup
from hotcells.runtime import session_settings
from hotcells.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_input_rows,
    generate_words,
    word_ngrams,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
)
from tests.samples import create_df

LABEL_SCHEMA = "doc_id long, toxic int"


def fit(spark, examples, **options):
    texts, labels = zip(*examples)
    return fit_toxicity(
        documents(spark, texts),
        create_df(spark, enumerate(labels), LABEL_SCHEMA),
        **options,
    )


def tokenize_lowercase(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def count_and_select_ngrams(examples, ngram_size):
    """Return per-class n-gram counts and the n-grams with a G statistic of at least 12."""
    ngram_counts = (Counter(), Counter())
    doc_freqs = (Counter(), Counter())
    for text, label in examples:
        ngram_counts[label].update(
            ngrams := word_ngrams(tokenize_lowercase(text), ngram_size)
        )
        doc_freqs[label].update(set(ngrams))
    class_shares = [
        (freqs.total() + 1) / (doc_freqs[0].total() + doc_freqs[1].total() + 2)
        for freqs in doc_freqs
    ]

    def g_statistic(ngram):
        observed = [freqs[ngram] for freqs in doc_freqs]
        return 2 * sum(
            n * math.log(n / (sum(observed) * share))
            for n, share in zip(observed, class_shares)
            if n
        )

    return ngram_counts, {
        ngram for ngram in ngram_counts[0] + ngram_counts[1] if g_statistic(ngram) >= 12
    }


def reference_log_ratios(examples, texts):
    """Compute mean log-likelihood ratios using dict-based interpolated Kneser-Ney models.

    The discount is 0.75, and None represents any out-of-vocabulary word.
    """
    (unigram_counts, unigrams), (bigram_counts, bigrams) = (
        count_and_select_ngrams(examples, n) for n in (1, 2)
    )
    vocabulary = {word for ngram in unigrams | bigrams for word in ngram}
    word_counts = [Counter(), Counter()]
    continuations = []
    discounted_counts = []
    for label in (0, 1):
        for (word,), count in unigram_counts[label].items():
            word_counts[label][word if word in vocabulary else None] += count
        continuations.append(Counter(word_counts[label]))
        for bigram in bigrams:
            continuations[label][bigram[1]] -= max(bigram_counts[label][bigram] - 1, 0)
        discounted_counts.append(
            Counter(
                {word: max(continuations[label][word] - 0.75, 0) for word, in unigrams}
            )
        )
    residual_counts = {
        w: [c[w] - d[w] for c, d in zip(continuations, discounted_counts)]
        for w in [*vocabulary, None]
    }
    pooled_counts = {
        word: sum(residuals) + 1 for word, residuals in residual_counts.items()
    }

    def probability(label, prev_word, word):
        total = continuations[label].total()
        backoff = (
            (1 - discounted_counts[label].total() / total)
            * pooled_counts[word]
            / sum(pooled_counts.values())
        )
        successor_counts = {
            b: n
            for (a, b), n in bigram_counts[label].items()
            if a == prev_word and (a, b) in bigrams
        }
        bigram_probs = {
            successor: (n - 0.75) / word_counts[label][prev_word]
            for successor, n in successor_counts.items()
        }
        return bigram_probs.get(word, 0) + (1 - sum(bigram_probs.values())) * (
            discounted_counts[label][word] / total + backoff
        )

    def log_ratio(text):
        words = [
            word if word in vocabulary else None for word in tokenize_lowercase(text)
        ]
        transition_counts = Counter(pairwise([None, *words])).items()
        total = sum(
            n * math.log(probability(1, *pair) / probability(0, *pair))
            for pair, n in transition_counts
        )
        return total / max(len(words), 1)

    assert unigrams and bigrams
    return dict(enumerate(map(log_ratio, texts)))


def collect_scores(spark, model, texts):
    scores = collect_by_doc_id(score_toxicity(documents(spark, texts), model), "score")
    return [scores[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic insults: one word, and one phrase of individually neutral words."""
    non_toxic = [(f"get {generate_text(n, 30)} lost", 0) for n in range(400)]
    with_toxic_word = [
        (f"{generate_text(n, 15)} blorp {generate_text(-n, 15)}", 1)
        for n in range(400, 450)
    ]
    with_toxic_phrase = [
        (f"{generate_text(n, 30)} get lost", 1) for n in range(450, 500)
    ]
    near_duplicates = [
        (f"{generate_text(500, 200)} blorp copy{n}", 1) for n in range(300)
    ]
    return fit(spark, non_toxic + with_toxic_word + with_toxic_phrase + near_duplicates)


def test_conditional_probabilities_are_positive_and_sum_to_one(model):
    models = model.models
    word_ids = np.arange(models.vocabulary.size)
    contexts = {
        0,
        1,
        models.vocabulary.other,
        *(models.pair_numbers // models.vocabulary.size),
    }
    assert len(models.pair_numbers)
    for context in contexts:
        probabilities = models.probabilities(np.full(len(word_ids), context), word_ids)
        assert probabilities.min() > 0
        np.testing.assert_allclose(probabilities.sum(axis=0), 1)


def test_detects_toxic_words_and_phrases_without_overfitting_to_duplicates(
    spark, model
):
    body = generate_text(999, 30)
    texts = [
        f"{body} “BLORP”!",
        f"{body} Get lost.",
        f"lost {body} get",
        body,
        generate_text(500, 30),
    ]
    assert [score > 0.5 for score in collect_scores(spark, model, texts)] == [
        True
    ] * 2 + [False] * 3


def test_detects_toxic_phrase_of_rare_neutral_words(spark):
    # A synthetic insult whose words are equally frequent in both classes.
    def generate_body(seed):
        return " ".join(generate_words(seed, 400, vocabulary=2_500))

    non_toxic = [
        (f"snarf {generate_body(n)} wibble" if n < 20 else generate_body(n), 0)
        for n in range(250)
    ]
    toxic = [
        (generate_body(250 + n) + " snarf wibble" * (n < 20), 1) for n in range(250)
    ]
    docs_df = documents(spark, ["snarf wibble", "wibble snarf"])
    log_ratios = collect_by_doc_id(
        score_toxicity(docs_df, fit(spark, non_toxic + toxic)), "log_ratio"
    )
    assert log_ratios[0] > 1 and abs(log_ratios[1]) < 0.1


@pytest.mark.parametrize("is_large", [False, True])
def test_log_ratios_match_reference_for_broadcast_and_joined_models(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(toxicity, "is_small", lambda _: False)
        monkeypatch.setattr(lookup, "is_small", lambda *_: False)
        monkeypatch.setattr(hash_buckets, "FAN_OUT_BITS", 5)
        monkeypatch.setattr(term_table, "HEAD_TERMS", 3)
    # The same synthetic insults as in the model fixture.
    examples = [
        (f"get {generate_text(n, 30)} lost{' blorp' * (n < 3)}", 0) for n in range(200)
    ]
    examples += [
        (f"blorp {generate_text(n // 2, 30)}, get lost! Blorp blorp", 1)
        for n in range(400, 450)
    ]
    model = fit(spark, examples, copy_similarity=None)
    assert isinstance(model.models, StoredModels) == is_large
    assert (model.n_examples, model.n_copies) == (250, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        examples[0][0],
        examples[-1][0],
        "get",
        "lost get",
        *["get lost blorp"] * 999,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "log_ratio", "word", "source"
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf):
        scored_rows = (
            score_toxicity(docs_df, model)
            .selectExpr("*", "spark_partition_id() task")
            .collect()
        )
    actual = {row.doc_id: row.log_ratio for row in scored_rows}
    assert actual == pytest.approx(reference_log_ratios(examples, texts), abs=1e-9)
    assert len({row.task for row in scored_rows if row.text == texts[-1]}) >= 3


def test_model_reports_dropped_duplicate_count(model):
    assert (model.n_examples, model.n_copies) == (501, 299)


def test_drops_only_near_duplicates_of_an_earlier_text_in_same_class(spark):
    words = [f"w{i}" for i in range(120)]
    first, middle, last = (" ".join(words[start : start + 104]) for start in (0, 8, 16))
    retained = [
        (f"{generate_text(0, 60)} {generate_text(n, 30)}", True) for n in range(1, 40)
    ]
    retained += [(first, True), (last, True), (first, False)]
    near_duplicates = [
        (middle, True),
        (f"{first.upper()}!", True),
        (f"{first} more", False),
    ]
    rows = [
        (doc_id, *example) for doc_id, example in enumerate(retained + near_duplicates)
    ]
    labelled_df = create_df(
        spark, rows[::-1], "doc_id long, text string, toxic boolean"
    )
    assert sorted(
        toxicity._drop_near_duplicates(labelled_df, 0.8, 5).collect()
    ) == sorted(retained)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    assert all(
        0 <= score < 0.5 for score in collect_scores(spark, model, EDGE_CASE_TEXTS)
    )
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, "blorp")] * 2), "score", "toxic"
    )
    rows = score_toxicity(docs_df, model).collect()
    assert [(row.score > 0.5, row.toxic) for row in rows] == [(True, "theirs")] * 2
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_predicts_non_toxic_without_valid_labels(spark, stored_tables):
    docs_df = add_conflicting_columns(
        documents(spark, ["a b", None]), "toxic", "example"
    )
    model = fit_toxicity(
        docs_df, create_df(spark, [(0, None), (None, 1), (7, 1)], LABEL_SCHEMA)
    )
    assert collect_scores(spark, model, ["a b", ""]) == pytest.approx([1 / 3] * 2)
    assert stored_tables() == 0


def test_handles_conflicting_labels_and_single_class(spark, either_join):
    labels_df = create_df(spark, [(n // 2, n % 2) for n in range(40)], LABEL_SCHEMA)
    model = fit_toxicity(
        documents(spark, [None, *(generate_text(n, 9) for n in range(19))]), labels_df
    )
    assert collect_scores(spark, model, ["anything"])[0] > 0.5


def test_held_out_accuracy_on_sample_data(spark, data_dirs):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(data_dirs["sf0.1"], "labels")
    }
    rows = queries.toxicity_scores(spark, data_dirs["sf0.1"]).collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_held_out_labels_do_not_leak_into_scores(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.001"]
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, str(d)) for d in (data_dir, tmp_path))
    )
