"""Test term sums against a dict-based reference across head/tail splits. Terms are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from hotcells.llm import term_table
from hotcells.llm.term_table import BloomFilter, TermTable
from hotcells.llm.toxicity import _hashes_from_arrow
from hotcells.llm.words import Ragged, mix_hashes, lengths_to_offsets
from tests.samples import create_df

TERM_SCHEMA = "before long, word long, term double, backoff_term double, uses long"
WORD_HASHES = mix_hashes(np.arange(1, 60_001, dtype=np.uint64)).view(np.int64).tolist()


def build_term_table(spark, terms):
    return TermTable.of(
        create_df(
            spark, [(*ngram, *values) for ngram, values in terms.items()], TERM_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("head_terms", "blocks"), [(0, 1), (40, 1_000), (1_000, 1_000)]
)
def test_means_are_independent_of_head_and_filter_size_limits(
    spark, monkeypatch, head_terms, blocks
):
    monkeypatch.setattr(term_table, "HEAD_TERMS", head_terms)
    monkeypatch.setattr(term_table, "FILTER_BLOCKS", blocks)
    rng, words = random.Random(0), WORD_HASHES[:30]
    terms = {
        (None, w): (rng.random(), rng.random(), rng.randint(1, 999)) for w in words[:20]
    }
    bigrams = (tuple(rng.choices(words, k=2)) for _ in range(100))
    terms |= {bigram: (-rng.random(), 0.0, rng.randint(1, 999)) for bigram in bigrams}
    texts = [rng.choices(words, k=length) for length in [0, 1, 2, 0, 5_000, *range(40)]]

    def reference_mean(text):
        ngrams = [(None, word) for word in text] + list(pairwise(text))
        total = sum(terms[ngram][0] for ngram in ngrams if ngram in terms)
        return (total + sum(terms.get((None, w), (0, 0))[1] for w in text[:-1])) / len(
            text
        )

    table = build_term_table(spark, terms)
    assert (
        len(table.head.expressions) <= head_terms
        and len(table.head.tail.blocks) <= blocks
    )
    input_df = create_df(
        spark, [*enumerate(texts)] * 3, "key long, source array<long>"
    ).repartition(3)
    expected = {key: reference_mean(text) for key, text in enumerate(texts) if text}
    assert dict(table.means(input_df, _hashes_from_arrow).collect()) == pytest.approx(
        expected
    )
    assert (
        table.means(input_df.where("size(source) = 0"), _hashes_from_arrow).collect()
        == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(
        create_df(spark, zip(WORD_HASHES[:10_000]), "hash long"), "hash"
    )
    matches = bloom_filter.may_hold(np.array(WORD_HASHES).view(np.uint64))
    assert matches[:10_000].all() and matches[10_000:].mean() < 0.01


def test_frequent_and_unknown_ngrams_bypass_join(spark, monkeypatch):
    monkeypatch.setattr(term_table, "HEAD_TERMS", 100)
    frequencies = [10**7 // rank**2 + 1 for rank in range(1, 2_001)]
    head = build_term_table(
        spark,
        {(None, word): (1.0, 0.0, n) for word, n in zip(WORD_HASHES, frequencies)},
    ).head
    hashes = np.array(
        random.Random(1).choices(WORD_HASHES[:2_000], frequencies, k=50_000)
    ).view(np.uint64)
    pending = head.partial_sums(Ragged(hashes, lengths_to_offsets([100] * 500)))[
        "pending"
    ].flatten()
    assert 0 < len(pending) < len(hashes) / 50
