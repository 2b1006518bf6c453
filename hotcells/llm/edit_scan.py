"""Find word pairs at edit distance 1 by scanning sorted lists with a banded edit distance matrix.

Each query word is compared with the words before it in its list. Row ``d`` of the matrix depends
only on the first ``d`` characters of the candidate, so the next candidate reuses the rows of their
common prefix. Once a row has no value below 2, no word with that prefix can match, and the scan
skips the whole prefix range. The scan is vectorised over all words in a batch.
"""

from __future__ import annotations

import numpy as np

from hotcells.llm.words import Ragged, lengths_to_offsets, positions_in_sequences

# Outside the range of valid code points.
SENTINEL_CODE_POINT = 2**31


def common_prefix_lengths(
    words: Ragged, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of words."""
    lengths = words.lengths
    limits = np.minimum(lengths[left_idx], lengths[right_idx])
    positions = positions_in_sequences(limits)
    left_chars, right_chars = (
        words.values[words.offsets[w].repeat(limits) + positions]
        for w in (left_idx, right_idx)
    )
    ends = np.where(left_chars != right_chars, positions, limits.repeat(limits))
    return Ragged(ends, lengths_to_offsets(limits)).reduce(np.minimum)


class SortedLists:
    """Concatenated ascending lists of distinct, non-empty ``words``, stored as code points.

    ``list_starts`` holds, for each word, the index of the first word in its list. A *step* is a
    character after the prefix shared with the previous word; each one requires a new matrix row.
    """

    def __init__(self, words: Ragged, list_starts: np.ndarray) -> None:
        self._words = words
        self._list_starts = list_starts
        self._lengths = words.lengths
        indices = np.arange(len(list_starts))
        prefix_lengths = common_prefix_lengths(words, indices - (indices > 0), indices)
        prefix_lengths[list_starts] = 0
        suffix_lengths = self._lengths - prefix_lengths
        self._first_steps = lengths_to_offsets(suffix_lengths)
        self._owners = indices.repeat(suffix_lengths)
        self._depths = (
            prefix_lengths[self._owners] + positions_in_sequences(suffix_lengths) + 1
        )
        self._letters = words.values[words.offsets[self._owners] + self._depths - 1]
        self._ends_word = self._depths == self._lengths[self._owners]
        self._skips = _prefix_range_ends(self._depths)
        self.rows_computed = 0

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the (earlier, later) indices of word pairs at edit distance 1 within each list."""
        # Each word has one slot per row. The band holds the lower, main and upper diagonals.
        offsets = lengths_to_offsets(self._lengths + 5)
        lower, diag, upper = np.zeros((3, offsets[-1]), np.uint8)
        lower[offsets[:-1]], upper[offsets[:-1]] = 2, 1
        query_chars = np.full(offsets[-1], SENTINEL_CODE_POINT, np.uint32)
        query_chars[
            offsets[self._words.owners] + 2 + positions_in_sequences(self._lengths)
        ] = self._words.values

        query_idx = np.flatnonzero(
            self._list_starts < np.arange(len(self._list_starts))
        )
        step = self._first_steps[self._list_starts[query_idx]]
        earlier, later = [query_idx[:0]], [query_idx[:0]]
        while len(query_idx):
            depth = self._depths[step]
            char = self._letters[step]
            row = offsets[query_idx] + depth
            prev_row = row - 1
            prev_diag = diag[prev_row]
            prev_upper = upper[prev_row]
            left = np.minimum(
                lower[prev_row] + (query_chars[row] != char), prev_diag + 1
            )
            gap_cost = np.minimum(prev_upper, left) + 1
            middle = np.minimum(prev_diag + (query_chars[1:][row] != char), gap_cost)
            right = np.minimum(prev_upper + (query_chars[2:][row] != char), middle + 1)
            lower[row], diag[row], upper[row] = left, middle, right
            self.rows_computed += len(row)

            within_one = np.minimum(np.minimum(left, middle), right) <= 1
            completed = np.flatnonzero(within_one & self._ends_word[step])
            length_diff = self._lengths[query_idx[completed]] - depth[completed]
            band_masks = [length_diff == -1, length_diff == 0, length_diff == 1]
            matches = completed[
                np.select(
                    band_masks,
                    [left[completed], middle[completed], right[completed]],
                    2,
                )
                == 1
            ]
            earlier.append(self._owners[step[matches]])
            later.append(query_idx[matches])

            step = np.where(within_one, step + 1, self._skips[step])
            is_active = step < self._first_steps[query_idx]
            query_idx = query_idx[is_active]
            step = step[is_active]
        return np.concatenate(earlier), np.concatenate(later)


def _prefix_range_ends(depths: np.ndarray) -> np.ndarray:
    """Return, for each step, the index of the next step that does not share its prefix."""
    padded = np.append(depths, 0)
    ends = np.arange(1, len(depths) + 1)
    pending = np.flatnonzero(padded[ends] > depths)
    while len(pending):
        ends[pending] = ends[ends[pending]]
        pending = pending[padded[ends[pending]] > depths[pending]]
    return ends
