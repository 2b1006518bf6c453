"""Test token counts and byte-level BPE against the tokenizers and tiktoken libraries."""

from __future__ import annotations

import hashlib
import json
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, settings
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hotcells.llm import byte_bpe, queries
from hotcells.llm.pre_tokens import split_pattern
from hotcells.llm.token_counts import ArrayTokenizer, count_tokens
from hotcells.llm.vocabulary import (
    WordwiseEncoder,
    encode_with_library,
    read_vocabulary,
    vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_input_texts,
    add_conflicting_columns,
    create_documents_df,
)
from tests.samples import create_df

WORD_FILE, RANK_FILE = map(
    vocabulary_path, (queries.WORD_TOKENIZER, queries.BYTE_RANKS)
)
RANKS = byte_bpe.read_ranks(RANK_FILE)
REFERENCE_WORD_TOKENIZER = Tokenizer.from_file(WORD_FILE)

# The split pattern that the rank file was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REFERENCE_BYTE_TOKENIZER = tiktoken.Encoding(
    "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)

BYTE_LEVEL_NO_REGEX_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}

FRAGMENTS = [
    *"aaeth  \n\t'.,:?1é\u0301Σ\u00a0\u2003",
    "'s",
    "'LL",
    "<|endoftext|>",
    "ing",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"])
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def library(request):
    return Tokenizer.from_file(vocabulary_path(request.param))


@pytest.fixture(scope="module", params=["merging in step", "library calls"])
def word_encoder(request, library):
    if request.param == "library calls":
        return WordwiseEncoder(partial(encode_with_library, library), capacity=100)
    return WordwiseEncoder(ArrayTokenizer(library.to_str()).encode_words, capacity=100)


@settings(deadline=None, max_examples=300)
@for_all(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
@example(texts=["\n\n<|endoftext|>", "a  <|endoftext|>  <b>"])
def test_wordwise_encoding_matches_full_text_encoding(library, word_encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts)).to_arrow().to_pylist() == expected


@settings(deadline=None, max_examples=300)
@for_all(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_byte_bpe_encoding_matches_tiktoken(texts):
    ids = byte_bpe.build_text_encoder(RANKS, split_pattern()).encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == [
        REFERENCE_BYTE_TOKENIZER.encode_ordinary(text) for text in texts
    ]


def test_splitting_matches_tiktoken_for_recent_and_unassigned_code_points():
    """The apostrophe groups with "s" after a letter or number, otherwise with the preceding character."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 53),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    ids = byte_bpe.build_text_encoder(RANKS, split_pattern()).encode(pa.array(texts))
    pairs = zip(texts, ids.to_arrow().to_pylist(), strict=True)
    assert [
        text
        for text, actual in pairs
        if actual != REFERENCE_BYTE_TOKENIZER.encode_ordinary(text)
    ] == []


@settings(deadline=None)
@for_all(st.lists(st.none() | st.integers(0, 3), min_size=1, max_size=20), st.data())
def test_pair_tree_finds_leftmost_minimum_rank(ranks, data):
    tree = byte_bpe.PairTree(ranks)
    for _ in range(10):
        candidates = [
            (rank, position) for position, rank in enumerate(ranks) if rank is not None
        ]
        assert tree.best_position() == min(candidates, default=(None, None))[1]
        position = data.draw(st.integers(0, len(ranks) - 1))
        ranks[position] = data.draw(st.none() | st.integers(0, 3))
        tree.update(position, ranks[position])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_on_edge_cases(spark, name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    rows = count_tokens(
        documents(spark, EDGE_CASE_TEXTS), vocabulary_path(name)
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        text = row.text or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False))


def test_token_counts_match_reference_on_sample_data(spark, given):
    expected = []
    for doc_id, text in read_input_texts(given).items():
        n_tokens = len(REFERENCE_WORD_TOKENIZER.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert sorted(queries.token_counts(spark, given).collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("model", {"ignore_merges": True}),
        ("normalizer", {"type": "Prepend", "prepend": "x"}),
        (
            "pre_tokenizer",
            {
                "pretokenizers": [
                    {"type": "WhitespaceSplit"},
                    BYTE_LEVEL_NO_REGEX_CONFIG,
                ]
            },
        ),
    ],
)
def test_rejects_unsupported_tokenizer_configs(spark, tmp_path, part, change):
    config = json.loads(read_vocabulary(WORD_FILE))
    config[part] |= change
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported|independently"):
        count_tokens(documents(spark, ["a"]), str(tmp_path / "other.json"))


def test_byte_bpe_round_trips_edge_case_texts(spark):
    encoded_df = byte_bpe.encode_bytes(documents(spark, EDGE_CASE_TEXTS), RANK_FILE)
    rows = byte_bpe.decode_bytes(encoded_df, RANK_FILE).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.token_ids == REFERENCE_BYTE_TOKENIZER.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_byte_bpe_round_trips_sample_data(spark, given):
    expected = []
    for doc_id, text in read_input_texts(given).items():
        ids = np.array(REFERENCE_BYTE_TOKENIZER.encode_ordinary(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.byte_bpe_round_trip(spark, given).collect()) == sorted(
        expected
    )


def test_decode_accepts_null_arrays_and_rejects_unknown_ids(spark):
    tokens_df = create_df(
        spark, [(0, None), (1, []), (2, [64])], "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(
        byte_bpe.decode_bytes(tokens_df, RANK_FILE), "decoded"
    ) == {0: b"", 1: b"", 2: b"a"}
    with pytest.raises(PythonException):
        byte_bpe.decode_bytes(
            tokens_df.selectExpr("array(60000) AS token_ids"), RANK_FILE
        ).collect()


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    decoded_df = byte_bpe.decode_bytes(
        byte_bpe.encode_bytes(invalid_utf8_df, RANK_FILE), RANK_FILE
    )
    assert collect_by_doc_id(decoded_df, "decoded") == {1: "a\ufffdb".encode()}


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    def tokenize(df):
        return byte_bpe.encode_bytes(count_tokens(df, WORD_FILE), RANK_FILE)

    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, "a")] * 2), "n_tokens", "token_ids"
    )
    assert (
        tokenize(docs_df).select("key", "n_tokens", "token_ids").collect()
        == [("theirs", 1, [64])] * 2
    )
    assert tokenize(documents(spark, [])).collect() == []
