"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into as many chunks as its bit length requires, least significant bits first.
Level ``k`` stores the ``k``-th chunk of each value that has one, plus a continuation bitmap. A
value's index on the next level is the number of set bits before it, which a rank directory
provides in constant time. This allows random access without decoding other values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_CHUNK_BITS = 24
WORDS_PER_RANK = 4

# Per-value overhead of the bitmap and rank directory on every level except the last.
CONTINUATION_BITS = 1 + 32 / (64 * WORDS_PER_RANK)


@dataclass(frozen=True)
class Level:
    """One level of the encoding, stored in little-endian byte and bit order.

    ``chunks`` has ``width`` bits per value and three bytes of padding. ``continues`` has one bit
    per value, in blocks of 256, and ``ranks`` has a 32-bit count of the set bits before each block.
    Both are empty on the last level.
    """

    width: int
    chunks: bytes
    continues: bytes = b""
    ranks: bytes = b""

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bits = indices * self.width
        words = np.ndarray(len(self.chunks) - 3, "<u4", self.chunks, strides=(1,))
        return (words[bits >> 3] >> (bits.astype(np.uint32) & 7)) & np.uint32(
            2**self.width - 1
        )

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        bitmap = np.frombuffer(self.continues, np.uint8)
        return ((bitmap[indices >> 3] >> (indices & 7)) & 1).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each index."""
        blocks, bit_offsets = np.divmod(indices, 64 * WORDS_PER_RANK)
        words = np.frombuffer(self.continues, "<u8").reshape(-1, WORDS_PER_RANK)[blocks]
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_RANK), 0, 64
        )
        popcounts = np.bitwise_count(words << (64 - prefix_bits).astype(np.uint64))
        return np.frombuffer(self.ranks, "<u4")[blocks] + popcounts.sum(
            axis=1, dtype=np.int64
        )


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit values as levels, using the chunk widths that minimise total size."""
    values, levels = values.astype(np.uint32), []
    *inner_widths, last_width = find_optimal_widths(values)
    for width in inner_widths:
        has_next = values >> width > 0
        levels.append(
            Level(width, _pack_bits(values, width), *_build_rank_bitmap(has_next))
        )
        values = values.compress(has_next) >> width
    return [*levels, Level(last_width, _pack_bits(values, last_width))]


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        candidates = []
        for high in range(low + 1, min(low + MAX_CHUNK_BITS, max_bits) + 1):
            entry_bits = high - low + (CONTINUATION_BITS if high < max_bits else 0)
            tail_cost, tail_widths = best[high]
            candidates.append(
                (counts[low] * entry_bits + tail_cost, [high - low, *tail_widths])
            )
        best[low] = min(candidates)
    return best[0][1]


def read_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at arbitrary ``indices``."""
    level, *next_levels = levels
    values = level.chunks_at(indices)
    if next_levels:
        has_next = level.continues_at(indices)
        values[has_next] |= (
            read_at(next_levels, level.rank(indices[has_next])) << level.width
        )
    return values


def read_range(levels: Sequence[Level], start: int, stop: int) -> np.ndarray:
    """Decode ``[start, stop)``. The range stays contiguous, so a level needs two rank queries."""
    level, *next_levels = levels
    values = level.chunks_at(np.arange(start, stop))
    if next_levels:
        bitmap = np.frombuffer(level.continues, np.uint8)[start >> 3 : (stop + 7) >> 3]
        flags = np.unpackbits(bitmap, bitorder="little").view(bool)[start & 7 :][
            : stop - start
        ]
        higher_bits = read_range(next_levels, *level.rank(np.array([start, stop])))
        values[np.flatnonzero(flags)] |= higher_bits << level.width
    return values


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the lowest ``width`` bits of each value; each group of eight fills ``width`` bytes."""
    groups = np.pad(values & np.uint32(2**width - 1), (0, -len(values) % 8)).reshape(
        -1, 8
    )
    packed = np.zeros((len(groups), width), np.uint8)
    for i in range(8):
        first_byte, shift = divmod(i * width, 8)
        shifted = groups[:, i] << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes() + bytes(3)


def _build_rank_bitmap(flags: np.ndarray) -> tuple[bytes, bytes]:
    """Build a bitmap and its rank directory, padded so that the end index also has a rank."""
    block_bits = 64 * WORDS_PER_RANK
    bitmap = np.packbits(
        np.pad(flags, (0, block_bits - len(flags) % block_bits)), bitorder="little"
    )
    popcounts = (
        np.bitwise_count(bitmap.view("<u8")).reshape(-1, WORDS_PER_RANK).sum(axis=1)
    )
    return bitmap.tobytes(), (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()
