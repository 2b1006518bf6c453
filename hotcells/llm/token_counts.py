"""Count BPE tokens by applying merges in rank order, vectorised across a batch's pre-tokens."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.frames import text_or_empty
from hotcells.llm.tasks import make_arrow_udf, cache_per_worker
from hotcells.llm.vocabulary import WordwiseEncoder, load_tokenizer, read_word_tokenizer
from hotcells.llm.words import Ragged, lengths_to_offsets

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns. Token counts match the ``tokenizers`` library.

    The file must define a byte-level BPE model. No special tokens are added, but any that appear in
    a text count as one token each. Both counts are 0 for null or empty text. No shuffle is needed.

    A pre-token needs one iteration per distinct merge, so an unbroken run of 400,000 random letters
    takes about 15 seconds.
    """
    spark = docs.sparkSession
    tokenizer_json = read_word_tokenizer(tokenizer_path)
    _require_plain_bpe(json.loads(tokenizer_json))
    get_encoder = cache_per_worker(
        spark, lambda: WordwiseEncoder(ArrayTokenizer(tokenizer_json).encode_words)
    )
    count_udf = make_arrow_udf(
        lambda texts: pa.array(get_encoder().encode(texts).lengths), "long"
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": count_udf(text_or_empty()),
        }
    )


class MergeTable:
    """BPE merges as rows of ``(left, right, merged)`` symbol ids; the row index is the rank."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(self._pair_keys(merges[:, 0], merges[:, 1]))
        self._merged = merges[:, 2]
        self._no_merge = len(merges)

    def merge(self, sequences: Ragged) -> Ragged:
        """Apply BPE merges until no mergeable pair remains. All sequences must be non-empty.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair. Finished
        sequences are dropped from the arrays, and only pairs next to a merge are looked up again.
        """
        result = np.full(len(sequences.values), -1, np.int32)
        symbols, positions = sequences.values.copy(), np.arange(len(result))
        is_last = np.zeros(len(result), bool)
        is_last[sequences.offsets[1:] - 1] = True
        ranks, stale = np.full(len(result), self._no_merge, np.int32), ~is_last
        while len(symbols):
            pair_starts = np.flatnonzero(stale & ~is_last)
            ranks[pair_starts] = self._ranks(
                symbols[pair_starts], symbols[pair_starts + 1]
            )
            ranks[is_last] = self._no_merge
            offsets = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != self._no_merge
            result[positions[~active]] = symbols[~active]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_idx], is_last[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            active[merge_idx + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merge_idx] = True
            symbols, positions, ranks, is_last, changed = (
                column[active]
                for column in (symbols, positions, ranks, is_last, changed)
            )
            stale = changed | np.roll(changed, -1)
        return Ragged(result, sequences.offsets).where(result >= 0)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._pair_keys(left_ids, right_ids))
        return np.where(ranks < 0, self._no_merge, ranks)

    @staticmethod
    def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) << 32 | right_ids


class ArrayTokenizer:
    """Applies a tokenizer file's normaliser and pre-tokenizer, then a :class:`MergeTable`."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = load_tokenizer(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        merges = [
            (vocab[a], vocab[b], vocab[a + b])
            for a, b in _parse_merge_pairs(config["model"])
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))

        # Represent each added token as one placeholder character outside the model's alphabet.
        alphabet = [
            chr(code) for code in range(max(ord(t) for t in vocab if len(t) == 1) + 1)
        ]
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._added_letters = {
            text: chr(len(alphabet) + k) for k, text in enumerate(added_ids)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_ids, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_pattern or '(?!)'})").split
        self._inner_ids, self._last_ids = (
            np.int32(
                [
                    *(vocab.get(char + ending, -1) for char in alphabet),
                    *added_ids.values(),
                ]
            )
            for ending in ("", suffix)
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word after all merges."""
        pre_tokens_by_word = [self._pre_tokens(word) for word in words]
        pre_tokens = [pre_token for group in pre_tokens_by_word for pre_token in group]
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(pre_token) for pre_token in pre_tokens])
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._last_ids[code_points[offsets[1:] - 1]]
        merged = self._table.merge(Ragged(symbols, offsets))
        word_offsets = lengths_to_offsets([len(group) for group in pre_tokens_by_word])
        return Ragged(merged.values, merged.offsets[word_offsets]).to_arrow()

    def _pre_tokens(self, word: str) -> list[str]:
        pre_tokens = []
        for part in self._split_at_added(word):
            if part in self._added_letters:
                pre_tokens.append(self._added_letters[part])
            elif part:
                pre_tokens += [
                    text for text, _ in self._pre_tokenize(self._normalise(part))
                ]
        return pre_tokens


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in overlapping runs such as ``a a a a``."""
    is_run_start = np.diff(pair_starts, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, pair_starts, 0))
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


def _parse_merge_pairs(model: dict) -> list[list[str]]:
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


def _require_plain_bpe(config: dict) -> None:
    """Refuse tokenizers whose counts merging in step would not reproduce."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the tokenizer must be a byte-level BPE")
    token_options = UNSUPPORTED_TOKEN_OPTIONS + (
        ("normalized",) if config["normalizer"] else ()
    )
    unsupported = [name for name in UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name for name in token_options if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {unsupported}")
    pairs = _parse_merge_pairs(model)
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    if any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(pairs)
        for part in pair
    ):
        raise ValueError("a merge outranks one that makes its parts")
