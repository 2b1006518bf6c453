"""Use window fingerprints to find which earlier pieces each piece of text must be compared with.

Matching every document against every shard of a corpus would be quadratic. Instead, for each window
that also occurs in an earlier document, a *route* points to one source piece that contains it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.hash_buckets import (
    ShuffleLevel,
    shuffle_to_buckets,
    plan_shuffle_levels,
)
from hotcells.llm.words import (
    Ragged,
    Words,
    split_bytes,
    concat_bytes,
    positions_in_sequences,
    hash_windows,
)
from hotcells.runtime import stored

ROUTE_COLUMNS = ("doc_id", "piece", "source_id", "source_piece")
BUCKET_PAYLOAD_SCHEMA = "fingerprints binary, docs binary, pieces binary, routes binary"

# Each final bucket is sized to hold the windows from this many bytes of text.
TEXT_BYTES_PER_BUCKET = 4 * 2**20


class FirstOccurrences(NamedTuple):
    """Sorted window hashes, the earliest known piece containing each, and the routes found so far."""

    hashes: np.ndarray
    docs: np.ndarray
    pieces: np.ndarray
    routes: np.ndarray


def find_routes(texts: DataFrame, window_words: int, piece_windows: int) -> DataFrame:
    """Materialize ``(doc_id, piece, source_id, source_piece)`` routes for ``(doc_id, text)`` rows.

    Piece ``p`` of a text starts at window ``p * piece_windows``. Duplicates are resolved at every
    shuffle level, so even the most frequent window is emitted only once per slice and lane.

    Windows are identified by 64-bit hashes, so with ``n`` distinct windows, each is misrouted with
    probability ``n / 2 ** 64``. A collision cannot cause a false positive, and causes a missed
    repeat only if no other window in the piece routes to the same source.
    """
    ((text_bytes,),) = texts.agg(F.sum(F.octet_length("text"))).collect()
    levels = plan_shuffle_levels((text_bytes or 0) / TEXT_BYTES_PER_BUCKET)

    def hash_batch(batch: pa.RecordBatch) -> FirstOccurrences:
        return _hash_windows(batch, window_words, piece_windows)

    def extract_routes(bucket: pa.Table) -> pa.Table:
        return pa.table(list(_merged(bucket, levels[-1]).routes.T), names=ROUTE_COLUMNS)

    buckets = shuffle_to_buckets(
        texts, levels, hash_batch, _pack_buckets, _merged, BUCKET_PAYLOAD_SCHEMA
    )
    return stored(
        buckets.applyInArrow(
            extract_routes, ", ".join(f"{name} long" for name in ROUTE_COLUMNS)
        ).distinct()
    )


def _hash_windows(
    batch: pa.RecordBatch, window_words: int, piece_windows: int
) -> FirstOccurrences:
    windows = hash_windows(Words(batch["text"]).hashes(), window_words)
    piece_counts = -(-windows.lengths // piece_windows)
    piece_ids = positions_in_sequences(piece_counts)
    piece_starts = (
        np.repeat(windows.offsets[:-1], piece_counts) + piece_ids * piece_windows
    )
    piece_hashes = Ragged(
        windows.values, np.append(piece_starts, len(windows.values))
    ).distinct()
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), piece_counts).repeat(
        piece_hashes.lengths
    )
    return _find_first_occurrences(
        piece_hashes.values,
        doc_ids,
        piece_ids.astype(np.int32).repeat(piece_hashes.lengths),
    )


def _pack_buckets(holders: FirstOccurrences, level: ShuffleLevel) -> pa.RecordBatch:
    """Serialize windows by bucket, omitting the hash bytes implied by the bucket id.

    Routes are distributed proportionally across the buckets.
    """
    hashes, doc_ids, piece_ids, routes = holders
    address, offsets = level.address(hashes)
    fingerprints = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 - level.bits // 8]
    )
    route_offsets = offsets * len(routes) // max(len(hashes), 1)
    payload = {
        "fingerprints": split_bytes(
            fingerprints.tobytes(), offsets * fingerprints.shape[1]
        ),
        "docs": split_bytes(doc_ids, offsets * doc_ids.itemsize),
        "pieces": split_bytes(piece_ids, offsets * piece_ids.itemsize),
        "routes": split_bytes(
            routes.tobytes(), route_offsets * len(ROUTE_COLUMNS) * routes.itemsize
        ),
    }
    return pa.record_batch(address | payload)


def _merged(parcels: pa.Table, level: ShuffleLevel) -> FirstOccurrences:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(concat_bytes(parcels[name].combine_chunks())[0], dtype)

    fingerprints = unpack_column("fingerprints", np.uint8).reshape(
        -1, 8 - level.bits // 8
    )
    hashes = np.pad(fingerprints, ((0, 0), (0, level.bits // 8))).view("<u8").ravel()
    hashes |= np.uint64(parcels["bucket"][0].as_py() << 64 - level.bits)
    occurrences = _find_first_occurrences(
        hashes, unpack_column("docs", np.int64), unpack_column("pieces", np.int32)
    )
    existing_routes = unpack_column("routes", np.int64).reshape(-1, len(ROUTE_COLUMNS))
    return occurrences._replace(routes=np.vstack([occurrences.routes, existing_routes]))


def _find_first_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, piece_ids: np.ndarray
) -> FirstOccurrences:
    """Keep each hash's entries with the lowest doc id, sorted by hash, and route the rest to them."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    sorted_doc_ids = doc_ids[order]
    group_starts = np.flatnonzero(np.diff(sorted_hashes, prepend=~sorted_hashes[:1]))
    group_sizes = np.diff(group_starts, append=len(order))
    is_repeat = sorted_doc_ids > np.repeat(
        np.minimum.reduceat(sorted_doc_ids, group_starts), group_sizes
    )
    group_sources = np.maximum.reduceat(np.where(is_repeat, -1, order), group_starts)
    repeat_rows = order[is_repeat]
    source_rows = np.repeat(group_sources, group_sizes)[is_repeat]
    routes = np.column_stack(
        [
            doc_ids[repeat_rows],
            piece_ids[repeat_rows],
            doc_ids[source_rows],
            piece_ids[source_rows],
        ]
    )
    first_rows = order[~is_repeat]
    routes = pd.DataFrame(routes).drop_duplicates().to_numpy()
    return FirstOccurrences(
        hashes[first_rows], doc_ids[first_rows], piece_ids[first_rows], routes
    )
