"""Tests for the encoder's word cache across batches. All words are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from hotcells.llm.vocabulary import BYTES_PER_REMEMBERED_WORD, WordwiseEncoder


def test_long_words_do_not_overflow_cache_or_evict_common_words():
    encode_counts = Counter()

    def encode_as_bytes(words):
        encode_counts.update(words)
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    encoder = WordwiseEncoder(encode_as_bytes, capacity=1_000)
    for batch_index in range(50):
        text = f"the {batch_index}{'漢字' * 1_000}" + f" {'x' * 100_000}" * 2
        assert encoder.encode(pa.array([text])).values.tolist() == list(text.encode())
        assert encoder.remembered_bytes <= 1.25 * 1_000 * BYTES_PER_REMEMBERED_WORD
    assert encode_counts["the"] == 1
