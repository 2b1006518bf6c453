"""Shared tokenization utilities: vocabulary file loading and cached per-word encoding."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hotcells.llm.words import (
    WHITE_SPACE,
    Ragged,
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
)
from hotcells.runtime import BROADCAST_LIMIT_BYTES

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_WORDS = 2**19
BYTES_PER_REMEMBERED_WORD = 64
WORDS_PER_CALL = 512

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Special tokens start with one of these. Unlike words, they do not split the preceding whitespace.
BRACKETS = b"<["

IS_SPACE = bytes(byte in WHITE_SPACE for byte in range(256))
STARTS_WORD = bytes(
    byte not in WHITE_SPACE + UNICODE_SPACE_LEAD_BYTES + BRACKETS for byte in range(256)
)

CLOSING_MARKS = ".,;:!?"
IS_CLOSING_MARK = bytes(chr(byte) in CLOSING_MARKS for byte in range(256))
IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))

PROBE_TEXT = "Plain words,  wide gaps\nand\t\tit's \n new-lines in 2 0 2 4. "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file on the driver, checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > BROADCAST_LIMIT_BYTES:
        raise ValueError(f"{path} is larger than {BROADCAST_LIMIT_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with padding and truncation disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def read_word_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` definition. No token may span a :func:`split_words` boundary."""
    definition = read_vocabulary(path)
    tokenizer = load_tokenizer(definition)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def splits_punctuation(mark: str) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str(f"a{mark}")) > 1
        )

    probe = "\n\n".join(
        [PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values())]
    )
    words, _ = split_words(pa.array([probe]))
    per_word_ids = [token for word in words.to_pylist() for token in encode(word)]
    if encode(probe) != per_word_ids or not all(map(splits_punctuation, CLOSING_MARKS)):
        raise ValueError(f"the tokenizer in {path} does not encode words independently")
    return definition


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before the last whitespace preceding each word; return words and per-text offsets.

    Trailing punctuation after an ASCII letter is also split off, so a word is the same at the end
    of a clause. The split is lossless, and no pre-token of a byte-level or word-level BPE spans a
    boundary.
    """
    data, text_offsets = concat_bytes(texts)
    is_space = np.frombuffer(data.translate(IS_SPACE), bool)
    starts_word = np.frombuffer(data.translate(STARTS_WORD), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = is_space[:-1] & starts_word[1:]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    is_letter = np.frombuffer(data.translate(IS_LETTER), bool)
    is_boundary[1:-1] |= (
        is_letter[:-1] & np.frombuffer(data.translate(IS_CLOSING_MARK), bool)[1:]
    )
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def encode_with_library(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Return the token ids of each word produced by :func:`split_words`.

    Tokenizer call overhead exceeds the cost of encoding a word, so words are concatenated into
    batches wherever they would split the same way again. Ids are mapped back to words by offset.
    """
    _, byte_offsets = concat_bytes(pa.array(words, pa.string()))
    _, boundaries = concat_bytes(split_words(pa.array(["".join(words)]))[0])
    starts_batch = ~np.isin(byte_offsets, boundaries)
    starts_batch[::WORDS_PER_CALL] = starts_batch[-1] = True
    char_offsets = lengths_to_offsets(list(map(len, words)))
    ids = [np.zeros(0, np.int32)]
    ends = [np.zeros(0, np.int64)]
    for start, stop in pairwise(np.flatnonzero(starts_batch).tolist()):
        encoding = tokenizer.encode(
            "".join(words[start:stop]), add_special_tokens=False
        )
        ids.append(np.fromiter(encoding.ids, np.int32))
        relative_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
        ends.append(char_offsets[start] + relative_ends)
    offsets = np.searchsorted(np.concatenate(ends), char_offsets, "right")
    return Ragged(np.concatenate(ids), offsets).to_arrow()


class WordwiseEncoder:
    """Encodes texts word by word, calling ``encode_words`` only for uncached words.

    The cache holds ``capacity`` words, or fewer if they are long, as in scripts without spaces.
    Once it exceeds its limit by 25%, the words with the fewest uses per byte are evicted.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        capacity: int = REMEMBERED_WORDS,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    @property
    def remembered_bytes(self) -> int:
        """Size in bytes of the cached words and their token ids."""
        return self._words.nbytes + self._tokens.nbytes

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        words, word_offsets = split_words(texts)
        cache_indices = self._remember(words)
        tokens = Ragged.from_arrow(self._tokens.take(cache_indices))
        self._forget_rare_words()
        return Ragged(tokens.values, tokens.offsets[word_offsets])

    def _remember(self, words: pa.StringArray) -> np.ndarray:
        """Encode and cache new words, and return the cache index of every word."""
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch, which has far fewer distinct words than the cache.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[hits]] = hits

        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._tokens = pa.concat_arrays(
            [self._tokens, self._encode_words(new_words.to_pylist())]
        )
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += np.bincount(dict_encoded.indices)
        return cache_indices.take(dict_encoded.indices)

    def _forget_rare_words(self) -> None:
        max_bytes = self._capacity * BYTES_PER_REMEMBERED_WORD
        if (
            len(self._words) > 1.25 * self._capacity
            or self.remembered_bytes > 1.25 * max_bytes
        ):
            # An entry takes the word's bytes, plus four per token id and for each of its two offsets.
            int_counts = self._tokens.value_lengths().to_numpy() + 2
            sizes = pc.binary_length(self._words).to_numpy() + 4 * int_counts.astype(
                np.int64
            )
            ranked = np.argsort(-self._uses / sizes, kind="stable")[: self._capacity]
            retained = np.sort(ranked[np.cumsum(sizes[ranked]) <= max_bytes])
            self._words, self._tokens = self._words.take(retained), self._tokens.take(
                retained
            )
            self._uses = self._uses[retained]
