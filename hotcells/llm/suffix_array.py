"""Find long substrings shared by multiple token streams, using a generalised suffix array."""

from __future__ import annotations

import numpy as np
import pandas as pd

from hotcells.llm.words import Ragged, positions_in_sequences, hash_windows


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    The first pass sorts by as many tokens as fit in one key. As in Larsson and Sadakane (2007),
    each later pass sorts only the suffixes that are still tied.
    """
    n_tokens, (codes, alphabet) = len(tokens), pd.factorize(tokens, sort=True)
    bits = max(len(alphabet).bit_length(), 1)
    keys = np.zeros(n_tokens, np.int64)
    depth = min(63 // bits, n_tokens)
    for offset in range(depth):
        keys <<= bits
        keys[: n_tokens - offset] += codes[offset:] + 1
    order = np.argsort(keys)
    tied = np.arange(n_tokens)
    ranks = np.zeros(n_tokens + 1, np.int64)
    keys = keys[order]
    while len(tied):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = (
            ranks[suffixes] * (n_tokens + 1)
            + ranks[np.minimum(suffixes + depth, n_tokens)]
        )
        key_order = np.argsort(keys)
        order[tied], keys, depth = suffixes[key_order], keys[key_order], 2 * depth
    return order


class ConcatenatedStreams:
    """Concatenated streams of token hashes, each terminated by a unique separator.

    A substring of at least ``width`` tokens is the union of its sliding *windows* of exactly that
    width, so only windows are counted. Counts are Series indexed by window fingerprint, which is
    comparable across concatenations.
    """

    def __init__(self, streams: Ragged, width: int) -> None:
        n_streams = len(streams.lengths)
        self.width, self.stream_count = width, n_streams
        self.tokens = np.insert(
            streams.values, streams.offsets[1:], np.arange(n_streams)
        )
        self.offsets = streams.offsets + np.arange(n_streams + 1)
        self._owners = np.repeat(
            np.arange(n_streams, dtype=np.int32), streams.lengths + 1
        )
        concatenated = Ragged(self.tokens, np.array([0, len(self.tokens)]))
        self._fingerprints = hash_windows(concatenated, width).values

    def repeats(self, min_streams: int) -> pd.Series:
        """Return the distinct stream count of each window found in at least ``min_streams``.

        Suffixes that start with the same window form an interval of the suffix array in which the
        longest common prefix (LCP) of adjacent suffixes is at least ``width``.
        """
        order = suffix_array(self.tokens)
        # Compare the last token of each window first, since adjacent suffixes rarely match there.
        last_tokens = self.tokens.take(order + (self.width - 1), mode="clip")
        matching = np.flatnonzero(last_tokens[1:] == last_tokens[:-1]) + 1
        for depth in range(self.width - 1):
            shifted = self.tokens[depth:]
            matching = matching[
                shifted[order[matching - 1]] == shifted[order[matching]]
            ]
        group_starts = np.delete(np.arange(len(order)), matching)
        sizes = np.diff(group_starts, append=len(order))
        group_starts = group_starts[sizes >= min_streams]
        sizes = sizes[sizes >= min_streams]
        window_starts = order[group_starts]
        suffixes = order[group_starts.repeat(sizes) + positions_in_sequences(sizes)]
        counts = self._different_streams(
            np.arange(len(group_starts)).repeat(sizes), suffixes, len(group_starts)
        )
        counts[
            window_starts + self.width >= self.offsets[self._owners[window_starts] + 1]
        ] = 0
        is_repeat = counts >= min_streams
        return pd.Series(
            counts[is_repeat],
            self._fingerprints[window_starts[is_repeat]].view(np.int64),
        )

    def count(self, fingerprints: pd.Index) -> pd.Series:
        """Count the distinct streams that contain each window in ``fingerprints``."""
        window_ids, starts = self._occurrences(fingerprints)
        return pd.Series(
            self._different_streams(window_ids, starts, len(fingerprints)), fingerprints
        )

    def coverage(self, counts: pd.Series) -> Ragged:
        """Return, per token of each stream, the maximum count of any window covering it, or 0."""
        window_ids, starts = self._occurrences(counts.index)
        window_counts = counts.to_numpy()[window_ids]
        max_counts = np.zeros(len(self.tokens), np.int64)
        for offset in range(self.width):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], window_counts
            )
        return Ragged(max_counts, self.offsets)

    def _occurrences(self, fingerprints: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        window_ids = fingerprints.get_indexer(self._fingerprints.view(np.int64))
        starts = np.flatnonzero(window_ids >= 0)
        return window_ids[starts], starts

    def _different_streams(
        self, window_ids: np.ndarray, starts: np.ndarray, n_windows: int
    ) -> np.ndarray:
        pairs = pd.unique(window_ids * self.stream_count + self._owners[starts])
        return np.bincount(pairs // max(self.stream_count, 1), minlength=n_windows)
