"""Tests comparing the array helpers with pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hotcells.llm import tasks
from hotcells.llm.vocabulary import WordwiseEncoder, split_words
from hotcells.llm.words import (
    Ragged,
    Words,
    minhash_signatures,
    mix_hashes,
    hash_windows,
)
from tests.llm.corpus import word_ngrams, generate_text, words_of

TEXT_BATCH_STRATEGY = st.lists(
    st.text("ab \n\t\x00é漢", max_size=30), min_size=1, max_size=6
)


def assert_one_to_one(values, hashes):
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXT_BATCH_STRATEGY, st.integers(1, 4))
def test_window_hashes_match_iff_ngrams_match(texts, width):
    words = Words(pa.array(["cut off", *texts])[1:])
    actual_words = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual_words == [word for text in texts for word in words_of(text)]
    ngrams_per_text = [
        word_ngrams(w, width) or [tuple(w)] * bool(w) for w in map(words_of, texts)
    ]
    hashes = hash_windows(words.hashes(), width, pad_short=True)
    assert hashes.lengths.tolist() == [len(ngrams) for ngrams in ngrams_per_text]
    assert hashes.distinct().lengths.tolist() == [
        len(set(ngrams)) for ngrams in ngrams_per_text
    ]
    assert_one_to_one(
        [ngram for ngrams in ngrams_per_text for ngram in ngrams],
        hashes.values.tolist(),
    )


def test_long_word_hash_depends_on_every_byte():
    words = [
        "x" * pos + "y" + "x" * (length - pos)
        for length in range(40)
        for pos in range(length)
    ]
    words += ["12345678abcdefgh", "abcdefgh12345678"]
    assert_one_to_one(words, Words(pa.array(words)).hashes().values.tolist())


def test_minhash_estimates_jaccard_similarity():
    items = mix_hashes(np.arange(1, 100_001, dtype=np.uint64)).reshape(1_000, 100)
    left_signatures, right_signatures = (
        minhash_signatures(Ragged(subset.ravel(), np.arange(1_001) * 90), 256)
        for subset in (items[:, :90], items[:, 10:])
    )
    similarity = (left_signatures == right_signatures).mean(axis=1)
    assert abs(similarity.mean() - 0.8) < 0.005 and similarity.std() < 0.028


@settings(deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_split_words_round_trips(texts):
    words, offsets = split_words(pa.array(texts))
    assert [
        "".join(words[start:end].to_pylist())
        for start, end in zip(offsets, offsets[1:])
    ] == texts


def test_trailing_whitespace_is_not_split_at_text_boundary():
    assert split_words(pa.array(["a\n\n", "b c"]))[0].to_pylist() == [
        "a\n\n",
        "b",
        " c",
    ]


def test_encoder_returns_all_tokens_after_cache_eviction():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    encoder = WordwiseEncoder(encode_as_bytes, capacity=20)
    for seed in range(5):
        text = generate_text(seed, 100) + " the the the"
        assert bytes(encoder.encode(pa.array([text])).values.tolist()).decode() == text
    assert cache_misses.count(" the") == 1


def test_slice_batches_limits_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 100)
    texts = ["x" * length for length in (5, 90, 500, 0, 30, 30, 30, 30, 30)]
    chunks = list(tasks.slice_batches([pa.array(texts), pa.array([], pa.string())]))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 125 for chunk in chunks)
