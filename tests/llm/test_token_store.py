"""Test directly addressable codes and the token store built on them."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hotcells.llm import addressable_codes as codes
from hotcells.llm import queries, token_store
from hotcells.llm.vocabulary import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    add_conflicting_columns,
    create_documents_df,
)

TOKENIZER_FILE = vocabulary_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def reference_token_ids(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def written(docs_df, tmp_path):
    token_store.write_token_store(
        docs_df, str(tmp_path / "store"), TOKENIZER_FILE, end_id=1
    )
    return str(tmp_path / "store")


@settings(deadline=None)
@for_all(
    st.sampled_from([0, 1, 7, 255, 256, 257, 512, 3_000]), st.integers(1, 32), st.data()
)
def test_codes_support_random_access_and_range_reads(count, bits, data):
    rng = np.random.default_rng(data.draw(st.integers(0, 99)))
    values = rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)
    levels = codes.encode(values)
    positions = rng.permutation(count)
    assert codes.read_at(levels, positions).tolist() == values[positions].tolist()
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(start, count))
    assert codes.read_range(levels, start, stop).tolist() == values[start:stop].tolist()


def test_small_values_are_encoded_compactly():
    values = np.array([3] * 9_900 + [60_000] * 100)
    levels = codes.encode(values)
    assert [level.width for level in levels] == [2, 14]
    assert (
        sum(len(x.chunks + x.continues + x.ranks) for x in levels)
        < 3.5 * len(values) / 8
    )


def test_sample_documents_round_trip_in_order(spark, given, many_partitions):
    expected, start = [], 0
    for doc_id, text in sorted(read_input_texts(given).items()):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_token_ids(spark, given).collect()) == expected


def test_reads_edge_case_texts_by_document_and_position(
    spark, tmp_path, many_partitions, either_join
):
    texts = EDGE_CASE_TEXTS * 2
    path = written(
        add_conflicting_columns(documents(spark, texts), "tie", "start"), tmp_path
    )
    rows = sorted(token_store.read_documents(spark, path).collect())
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert ids == [reference_token_ids(text) for text in texts]
    token_stream = [token for doc_tokens in ids for token in doc_tokens]
    assert len(token_stream) > 2 * token_store.SEGMENT_TOKENS
    positions_df = spark.range(-7, len(token_stream) + 50, 7).toDF("position")
    result_df = token_store.read_tokens(positions_df.union(positions_df), path)
    assert sorted(result_df.collect()) == list(enumerate(token_stream))[::7]


def test_handles_duplicate_and_null_ids(spark, tmp_path):
    path = written(
        create_documents_df(spark, [(None, "x"), (5, "a b"), (5, "a b"), (-2, None)]),
        tmp_path,
    )
    offsets_df = (
        token_store.read_documents(spark, path)
        .orderBy("start")
        .select("doc_id", "start")
    )
    assert offsets_df.collect() == [(-2, 0), (5, 1), (5, 4), (None, 7)]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    path = written(documents(spark, []), tmp_path)
    assert token_store.read_documents(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        written(documents(spark, ["a"]), tmp_path)
