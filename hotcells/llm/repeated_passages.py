"""Remove passages that occur in an earlier document by streaming texts through suffix automata.

The reference text consists of the document pieces that later documents repeat. It is split into
shards of bounded size, each with one automaton. Shards with the most frequently referenced pieces
are broadcast one at a time, since any fraction of the corpus may need them. The total size of the
other shards grows with the corpus, so they must not pass through a single machine. Each is
replicated by shuffle into as many *lanes* as its load requires, and its automaton is built there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.frames import (
    WORD,
    row_key,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from hotcells.llm.repeat_routes import find_routes
from hotcells.llm.suffix_automaton import SuffixAutomaton
from hotcells.llm.tasks import (
    make_arrow_udf,
    map_partitions,
    map_slices,
    cache_per_worker,
)
from hotcells.llm.words import Words
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.lookup import broadcast_if_small, lookup_join
from hotcells.operators.ranking import top_k
from hotcells.runtime import interim_tables, stored

# Consecutive source pieces placed in the same shard, so that a shifted copy is sent there only once.
COLOCATED_PIECES = 8

MATCH_SCHEMA = "key struct<doc_id: long, content: long>, start long, end long"
REMOVAL_SCHEMA = """struct<n_words: long, n_removed: long,
    removed_spans: array<struct<start: long, end: long>>, kept_text: string>"""
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class ShardingConfig:
    """Performance settings for sharding; none of them affects the result.

    A piece has ``piece_windows`` windows and a shard has about ``shard_pieces`` pieces. With the
    defaults, an automaton holds about 130,000 words and uses 60 MB. Up to ``waves`` shards are
    broadcast. Each lane (replica) of the other shards processes up to about ``lane_pieces`` pieces.
    """

    piece_windows: int = 512
    shard_pieces: int = 256
    waves: int = 4
    lane_pieces: int = 2048


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal word spans, zero-based and end
    exclusive) and ``kept_text``, which preserves whitespace. Passages are matched word for word
    against the original input, and the earliest document keeps its copy. Repeats within a single id
    are not removed, rows with a null id are excluded from matching, and null text becomes empty.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    with interim_tables(docs.sparkSession) as store_result:
        routes = find_routes(texts, min_words, sharding.piece_windows)
        pieces = stored(
            _split_into_pieces(
                texts,
                _assign_shards(routes, sharding),
                min_words,
                sharding.piece_windows,
            )
        )
        sharded_pieces = pieces.selectExpr(
            "key", "first_word", "words", "inline(roles)"
        )
        broadcast_pieces = stored(sharded_pieces.where("shard < 0"))
        broadcast_matches = [
            stored(
                _match_broadcast(
                    broadcast_pieces.where(F.col("shard") == shard), min_words
                )
            )
            for (shard,) in broadcast_pieces.select("shard").distinct().collect()
        ]
        shuffle_matches = _match_in_shards(
            sharded_pieces.where("shard >= 0"), min_words
        )
        spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
            "removed_spans"
        )
        spans_by_key = store_result(
            reduce(DataFrame.unionByName, broadcast_matches, shuffle_matches)
            .groupBy("key")
            .agg(spans)
        )
    docs_with_spans = join_findings(docs, row_key(), spans_by_key)
    remove_spans_udf = make_arrow_udf(_remove_spans, REMOVAL_SCHEMA)
    return with_struct_fields(
        docs_with_spans,
        remove_spans_udf(F.struct(text_or_empty().alias("text"), "removed_spans")),
    )


def _assign_shards(routes: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Return each document's ``pieces`` with the shards they are indexed in or ``streamed`` through.

    Broadcast shards have negative ids. Each lane of a shuffled shard gets its own id.
    """
    source_keys = ["source_id", "source_piece"]
    shard_size = sharding.shard_pieces
    route_counts = stored(routes.groupBy(*source_keys).count())
    num_shards = max(1, math.ceil(route_counts.count() / shard_size))
    hot_pieces = top_k(
        route_counts,
        [F.desc("count"), *source_keys],
        min(sharding.waves, num_shards) * shard_size,
    )
    ranks = F.broadcast(stored(hot_pieces.drop("count")))
    hash_shard_expr = (
        f"pmod(xxhash64(source_id, source_piece div {COLOCATED_PIECES}), {num_shards})"
    )

    def with_shard(df: DataFrame) -> DataFrame:
        shard = F.expr(f"coalesce(-1 - rank div {shard_size}, {hash_shard_expr})")
        return df.join(ranks, source_keys, "left").withColumn("shard", shard)

    num_lanes = F.ceil(F.sum("count") / sharding.lane_pieces).alias("lanes")
    skewed_shards = stored(
        with_shard(route_counts)
        .groupBy("shard")
        .agg(num_lanes)
        .where("shard >= 0 AND lanes > 1")
    )
    salt_expr = "pmod(xxhash64(doc_id, piece), coalesce(lanes, 1))"
    endpoints_expr = """inline(array(
        struct(doc_id, piece, true AS streamed),
        struct(source_id AS doc_id, source_piece AS piece, false AS streamed)))"""
    return stored(
        lookup_join(with_shard(routes), skewed_shards, ["shard"], "left")
        .selectExpr(f"shard + {num_shards}L * {salt_expr} AS shard", endpoints_expr)
        .groupBy("doc_id", "piece")
        .agg(F.collect_set(F.struct("shard", "streamed")).alias("roles"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("piece", "roles")).alias("pieces"))
    )


def _split_into_pieces(
    texts: DataFrame, assignments: DataFrame, min_words: int, piece_windows: int
) -> DataFrame:
    """Extract the ``words`` of each assigned piece. Pieces overlap so that no window is split."""
    pieces_expr = f"""inline(transform(pieces, p -> struct(
        p.piece * {piece_windows} AS first_word,
        array_join(
            slice(all_words, int(p.piece * {piece_windows} + 1), {piece_windows + min_words - 1}),
            ' ') AS words,
        p.roles AS roles)))"""
    assigned_texts = texts.join(broadcast_if_small(assignments), "doc_id")
    all_words = F.regexp_extract_all("text", F.lit(WORD), 0)
    return with_expensive_columns(
        assigned_texts, key=row_key(), all_words=all_words
    ).selectExpr("key", pieces_expr)


def _match_broadcast(sharded_pieces: DataFrame, min_words: int) -> DataFrame:
    """Match streamed pieces against a broadcast automaton without shuffling them."""
    sources = (
        sharded_pieces.where("NOT streamed")
        .select("key.doc_id", "words")
        .distinct()
        .collect()
    )
    automaton = SuffixAutomaton(
        (doc_id, _split(words)) for doc_id, words in sorted(sources)
    )
    get_automaton = cache_per_worker(sharded_pieces.sparkSession, lambda: automaton)

    def match_batch(pieces: pa.RecordBatch) -> pa.RecordBatch:
        return _find_matches(pieces, get_automaton(), min_words)

    return map_slices(sharded_pieces.where("streamed"), match_batch, MATCH_SCHEMA)


def _match_in_shards(sharded_pieces: DataFrame, min_words: int) -> DataFrame:
    """Build an automaton from each shard's sources, then match the pieces routed to that shard."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, automaton = None, None
        for batch in batches:
            shard_ranges = np.unique(
                batch["shard"], return_index=True, return_counts=True
            )
            for shard, start, size in zip(*shard_ranges, strict=True):
                if shard != current_shard:
                    current_shard = shard
                    automaton = SuffixAutomaton()
                pieces = batch.slice(start, size)
                source_count = pieces["streamed"].false_count
                for source in pieces[:source_count].to_pylist():
                    automaton.add(source["key"]["doc_id"], _split(source["words"]))
                yield _find_matches(pieces[source_count:], automaton, min_words)

    partitioned_pieces = sharded_pieces.repartition("shard").distinct()
    sorted_pieces = partitioned_pieces.sortWithinPartitions(
        "shard", "streamed", "key.doc_id"
    )
    return map_partitions(sorted_pieces, match_partition, MATCH_SCHEMA)


def _find_matches(
    pieces: pa.RecordBatch, automaton: SuffixAutomaton, min_words: int
) -> pa.RecordBatch:
    matches = [
        (row, piece["first_word"] + start, piece["first_word"] + end)
        for row, piece in enumerate(pieces.to_pylist())
        for start, end in automaton.repeated_spans(
            _split(piece["words"]), piece["key"]["doc_id"], min_words
        )
    ]
    rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.record_batch(
        {"key": pieces["key"].take(rows), "start": starts, "end": ends}
    )


def _split(words: str) -> list[str]:
    return words.split(" ") if words else []


def _remove_spans(marked: pa.StructArray) -> pa.StructArray:
    words = Words(marked.field("text"))
    spans = [
        _merge_spans(row_spans or [])
        for row_spans in marked.field("removed_spans").to_pylist()
    ]
    texts = [
        _remaining_text(words, row, row_spans) for row, row_spans in enumerate(spans)
    ]
    columns = {
        "n_words": np.diff(words.offsets),
        "n_removed": [
            sum(end - start for start, end in row_spans) for row_spans in spans
        ],
        "removed_spans": pa.array(spans, SPANS_TYPE),
        "kept_text": pa.array(texts, pa.binary()).view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge sorted spans that are adjacent or overlap, as spans from different pieces or shards can."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remaining_text(words: Words, row: int, spans: list[tuple[int, int]]) -> bytes:
    """Return the row's text without the words in ``spans`` and their trailing whitespace."""
    text_start, text_end = words.bounds[row : row + 2]
    word_starts = np.append(
        words.starts[words.offsets[row] : words.offsets[row + 1]], text_end
    )
    boundaries = [
        text_start,
        *(word_starts[word_index] for span in spans for word_index in span),
        text_end,
    ]
    return b"".join(
        words.data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
