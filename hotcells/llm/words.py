"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(FIRST_MIXER)
    values = (values ^ (values >> 27)) * np.uint64(SECOND_MIXER)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated sequences, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element within its own sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a binary array; the inverse of :func:`concat_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_as_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a matrix as one binary value."""
    return split_bytes(matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[:1].nbytes)


@dataclass(frozen=True)
class Ragged:
    """Variable-length sequences stored as flat ``values`` and their ``offsets``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Ragged:
        """Convert an Arrow list array. Null lists become empty sequences."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """Index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sequences(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def reduce(self, operation: np.ufunc, fill_value: float = 0) -> np.ndarray:
        """Reduce each sequence to one value, using ``fill_value`` for empty sequences."""
        non_empty = self.lengths > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][non_empty])
        results = np.full(len(non_empty), fill_value, reduced.dtype)
        results[non_empty] = reduced
        return results

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values of each sequence by a boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Ragged:
        """Sort and deduplicate each sequence."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for sequence in ordered.sequences():
            sequence.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_first[self.offsets] = True
        return ordered.where(is_first[:-1])


class Words:
    """Word spans in a batch of texts, where a word is a maximal run of word bytes.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``bounds[t]`` and at word
    ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> None:
        self.data, self.bounds = concat_bytes(texts)
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        table = bytes(byte in byte_set for byte in range(256))
        positions = np.flatnonzero(np.frombuffer(self.data.translate(table), bool))
        return np.diff(np.searchsorted(positions, self.bounds))

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).astype(np.uint64)
            return mix_hashes(
                mix_hashes(chunks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )

        hashes = hash_chunks(self.starts, self.ends)
        extra_chunks = (self.ends - self.starts - 1) >> 3
        long_words = np.flatnonzero(extra_chunks)
        word_indices = np.repeat(long_words, extra_chunks[long_words])
        starts = (
            self.starts[word_indices]
            + 8
            + 8 * positions_in_sequences(extra_chunks[long_words])
        )
        np.add.at(hashes, word_indices, hash_chunks(starts, self.ends[word_indices]))
        return Ragged(hashes, self.offsets)


def hash_windows(words: Ragged, width: int, pad_short: bool = False) -> Ragged:
    """Hash every sliding window of ``width`` words in each text, in order.

    With ``pad_short``, a text with at least one word but fewer than ``width`` yields a single
    zero-padded window.
    """
    n_words = len(words.values)
    lengths = words.lengths
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    is_short = (lengths > 0) & (lengths < width) & pad_short
    short_starts = words.offsets[:-1][is_short]
    hashes = np.zeros(n_words, np.uint64)
    short_hashes = np.zeros(len(short_starts), np.uint64)
    for step in range(width):
        hashes *= np.uint64(GOLDEN)
        hashes += padded[step : step + n_words]
        short_hashes *= np.uint64(GOLDEN)
        short_hashes += padded[short_starts + step] * (step < lengths[is_short])
    is_valid = np.arange(n_words) + width <= np.repeat(words.offsets[1:], lengths)
    hashes[short_starts], is_valid[short_starts] = short_hashes, True
    return Ragged(mix_hashes(hashes), words.offsets).where(is_valid)


def minhash_signatures(sets: Ragged, n_hashes: int) -> np.ndarray:
    """Compute a row of ``n_hashes`` 32-bit MinHash values per set; an empty set gets zeros."""
    base_hashes = (sets.values >> 32).astype(np.uint32)
    factors = (
        mix_hashes(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minima = [
        Ragged(base_hashes * factor, sets.offsets).reduce(np.minimum)
        for factor in factors
    ]
    # Minima are biased towards small values, so rehash them to spread entropy across all bits.
    return mix_hashes(np.column_stack(minima).astype(np.uint64)).astype(np.uint32)
