"""Byte-level BPE over a rank file, with a segment tree that finds the next pair to merge."""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable
from re import Pattern

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.frames import text_or_empty, with_struct_fields
from hotcells.llm.pre_tokens import split_pattern
from hotcells.llm.tasks import make_arrow_udf, cache_per_worker
from hotcells.llm.vocabulary import WordwiseEncoder, read_vocabulary
from hotcells.llm.words import Ragged, split_bytes, concat_bytes

NO_PAIR = sys.maxsize

Ranks = dict[bytes, int]


def encode_bytes(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``token_ids`` column that matches ``tiktoken`` output without special tokens.

    Null or empty text yields no ids. A pre-token of ``n`` bytes takes O(n log n) time, so text
    without whitespace is safe to encode. Requires no shuffle.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    pattern = split_pattern()
    get_encoder = cache_per_worker(spark, lambda: build_text_encoder(ranks, pattern))
    encode_udf = make_arrow_udf(
        lambda texts: get_encoder().encode(texts).to_arrow(), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode_bytes(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null array decodes to empty bytes. An id missing from the rank file raises an error.
    """
    spark = df.sparkSession
    ranks = read_ranks(ranks_path)
    get_decoder = cache_per_worker(spark, lambda: _build_decoder(ranks))
    decode_udf = make_arrow_udf(
        lambda ids: get_decoder()(Ragged.from_arrow(ids)), "binary"
    )
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Combine :func:`encode_bytes` and :func:`decode_bytes` in one Python worker instead of two."""
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    pattern = split_pattern()
    get_codec = cache_per_worker(
        spark, lambda: (build_text_encoder(ranks, pattern), _build_decoder(ranks))
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        encoder, decode = get_codec()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids.to_arrow(), decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_arrow_udf(
        round_trip, "struct<token_ids: array<int>, decoded: binary>"
    )
    return with_struct_fields(docs, round_trip_udf(text_or_empty()))


def read_ranks(path: str) -> Ranks:
    """Read a file with one base64 token and rank per line. Every single byte must have a rank."""
    lines = filter(None, map(str.split, read_vocabulary(path).splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a rank for some single bytes")
    return ranks


class PairTree:
    """A segment tree over byte positions, whose root is the leftmost pair with the lowest rank.

    Each node stores the minimum ``rank * width + position`` in its subtree, so a single integer
    comparison orders pairs by rank and then by position.
    """

    def __init__(self, ranks: list[int | None]) -> None:
        self._width = width = len(ranks)
        leaves = [
            NO_PAIR if rank is None else rank * width + i
            for i, rank in enumerate(ranks)
        ]
        self._nodes = nodes = [NO_PAIR] * width + leaves
        for node in range(width - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def best_position(self) -> int | None:
        root = self._nodes[1]
        return None if root == NO_PAIR else root % self._width

    def update(self, position: int, rank: int | None) -> None:
        """Set the rank of the pair starting at ``position`` and update its ancestors."""
        nodes, node = self._nodes, self._width + position
        min_key = NO_PAIR if rank is None else rank * self._width + position
        while node and nodes[node] != min_key:
            nodes[node] = min_key
            if nodes[node ^ 1] < min_key:
                min_key = nodes[node ^ 1]
            node >>= 1


def encode_pre_token(pre_token: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token as token ids.

    Tokens form a doubly linked list indexed by start offset. Each merge unlinks the right token
    and recomputes the ranks of the two pairs that include the merged token.
    """
    if pre_token in ranks:
        return [ranks[pre_token]]
    size = len(pre_token)
    tree = PairTree([ranks.get(pre_token[i : i + 2]) for i in range(size - 1)] + [None])
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while (left := tree.best_position()) is not None:
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        tree.update(right, None)
        tree.update(
            left, ranks.get(pre_token[left : next_pos[end]]) if end < size else None
        )
        if left:
            tree.update(prev_pos[left], ranks.get(pre_token[prev_pos[left] : end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def build_text_encoder(ranks: Ranks, pattern: Pattern[str]) -> WordwiseEncoder:
    """Build an encoder that pre-tokenizes text with ``pattern`` and applies BPE to each match."""
    pre_tokenize = pattern.findall

    def encode_word(word: str) -> list[int]:
        return [
            token
            for pre_token in pre_tokenize(word)
            for token in encode_pre_token(pre_token.encode(), ranks)
        ]

    return WordwiseEncoder(
        lambda words: pa.array(map(encode_word, words), pa.list_(pa.int32()))
    )


def _build_decoder(ranks: Ranks) -> Callable[[Ragged], pa.BinaryArray]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocabulary = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
    )

    def decode(ids: Ragged) -> pa.BinaryArray:
        tokens = vocabulary.take(ids.values)
        if tokens.null_count:
            raise ValueError("a token id is not in the rank file")
        data, offsets = concat_bytes(tokens)
        return split_bytes(data, offsets[ids.offsets])

    return decode
