"""Store a tokenized corpus as directly addressable codes, ordered by document id.

A store is a directory of two tables, written by Spark so that failed tasks leave no partial files:

* ``segments``: groups of consecutive whole documents. Each row has the ``levels`` encoding its
  token ids (see :mod:`hotcells.llm.addressable_codes`), the ``doc_ids`` and ``lengths`` of its
  documents, its partition id ``part`` and its ``offset`` within that partition. The files are
  uncompressed, so the codes can be addressed as stored.
* ``parts``: the global offset ``first_token`` of each partition (the output of one write task).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hotcells.llm import addressable_codes as codes
from hotcells.llm.frames import text_or_empty
from hotcells.llm.tasks import map_partitions, map_slices, cache_per_worker
from hotcells.llm.vocabulary import (
    WordwiseEncoder,
    encode_with_library,
    load_tokenizer,
    read_word_tokenizer,
)
from hotcells.llm.words import Ragged, split_bytes, lengths_to_offsets
from hotcells.operators.lookup import broadcast_if_small
from hotcells.runtime import stored
from hotcells.sources.folders import Folder

WORD_CACHE_SIZE = 2**20
SEGMENT_TOKENS = 2**17
SEGMENT_SCHEMA = """part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,
    levels array<struct<width: int, chunks: binary, continues: binary, ranks: binary>>"""

# Rows are large, so the Parquet writer must check its buffer sizes every few rows.
FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode each text with the ``tokenizers`` library, append ``end_id``, and publish a new store.

    Each row is one document, and null or empty text is encoded as just ``end_id``. Null ids sort
    last, and duplicate ids are ordered by a hash of the text. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = read_word_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(spark, lambda: _build_encoder(tokenizer_json))
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location = {"part": TaskContext.get().partitionId(), "offset": 0}
        for batch in batches:
            ids = _append_end_id(get_encoder().encode(batch["text"]), end_id)
            for segment in _encode_segments(batch["doc_id"].to_pylist(), ids):
                yield pa.RecordBatch.from_pylist([location | segment], schema)
                location["offset"] += segment["n_tokens"]

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("tie")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
        *sort_keys
    )
    segments = map_partitions(
        partitioned.sortWithinPartitions(*sort_keys), encode_partition, SEGMENT_SCHEMA
    )
    with Folder(spark, path).publishing() as staging:
        segments.write.options(**FILE_OPTIONS).parquet(f"{staging.path}/segments")
        _part_starts(_read_segments(spark, staging.path)).write.parquet(
            f"{staging.path}/parts"
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values that a data loader can use directly.
    """

    def decode_documents(segments: pa.RecordBatch) -> pa.RecordBatch:
        starts, ids = [], []
        for segment in segments.to_pylist():
            starts.append(
                segment["start"] + lengths_to_offsets(segment["lengths"])[:-1]
            )
            ids.append(codes.read_range(_levels(segment), 0, segment["n_tokens"]))
        lengths = segments["lengths"].flatten()
        packed = split_bytes(
            np.concatenate(ids, dtype="<u4"), 4 * lengths_to_offsets(lengths)
        )
        columns = [
            segments["doc_ids"].flatten(),
            np.concatenate(starts),
            lengths,
            packed,
        ]
        return pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_slices(
        _read_segments_with_offsets(spark, path), decode_documents, schema
    )


def read_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct ``position`` within the store's bounds.

    Only partitions containing a requested token are read, and only those tokens are decoded.
    """

    def decode_tokens(segments: pa.RecordBatch) -> pa.RecordBatch:
        ids_by_segment = [
            codes.read_at(
                _levels(segment), np.array(segment["wanted"]) - segment["start"]
            )
            for segment in segments.to_pylist()
        ]
        token_ids = np.concatenate(ids_by_segment).view(np.int32)
        return pa.record_batch(
            {"position": segments["wanted"].flatten(), "token_id": token_ids}
        )

    segments = _read_segments_with_offsets(positions.sparkSession, path)
    pages = f"sequence(start div {SEGMENT_TOKENS}, (start + n_tokens - 1) div {SEGMENT_TOKENS})"
    page_index = segments.selectExpr(
        "part", "start", "n_tokens", f"explode({pages}) AS page"
    )
    requested = stored(
        positions.selectExpr(
            "bigint(position)", f"position div {SEGMENT_TOKENS} AS page"
        )
        .distinct()
        .join(page_index, "page")
        .where("position >= start AND position < start + n_tokens")
        .groupBy("part", "start", "page")
        .agg(F.collect_list("position").alias("wanted"))
    )
    partition_ids = [part for (part,) in requested.select("part").distinct().collect()]
    pruned_segments = segments.where(F.col("part").isin(partition_ids)).select(
        "start", "levels"
    )
    matched_segments = pruned_segments.join(broadcast_if_small(requested), "start")
    return map_slices(matched_segments, decode_tokens, "position long, token_id int")


def _build_encoder(tokenizer_json: str) -> WordwiseEncoder:
    encode_words = partial(encode_with_library, load_tokenizer(tokenizer_json))
    return WordwiseEncoder(encode_words, WORD_CACHE_SIZE)


def _append_end_id(ids: Ragged, end_id: int) -> Ragged:
    offsets = ids.offsets + np.arange(len(ids.offsets))
    return Ragged(np.insert(ids.values, ids.offsets[1:], end_id), offsets)


def _encode_segments(doc_ids: list[int | None], ids: Ragged) -> Iterator[dict]:
    """Encode token ids into segments of about ``SEGMENT_TOKENS``, split at document boundaries."""
    boundaries = np.searchsorted(
        ids.offsets, np.arange(0, len(ids.values), SEGMENT_TOKENS)
    )
    for start, end in pairwise(np.union1d(boundaries, [len(doc_ids)])):
        values = ids.values[ids.offsets[start] : ids.offsets[end]]
        yield {
            "n_tokens": len(values),
            "doc_ids": doc_ids[start:end],
            "lengths": ids.lengths[start:end],
            "levels": [asdict(level) for level in codes.encode(values)],
        }


def _part_starts(segments: DataFrame) -> DataFrame:
    """Return the global offset of each partition's first token.

    The unpartitioned window is safe because it processes only one row per write task.
    """
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    running_total = F.sum("size").over(Window.orderBy("part"))
    return sizes.select("part", (running_total - F.col("size")).alias("first_token"))


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and add each one's global token offset as ``start``."""
    partition_offsets = broadcast_if_small(spark.read.parquet(f"{path}/parts"))
    joined = _read_segments(spark, path).join(partition_offsets, "part")
    return joined.withColumn("start", F.expr("first_token + offset"))


def _levels(segment: dict) -> list[codes.Level]:
    return [codes.Level(**level) for level in segment["levels"]]
