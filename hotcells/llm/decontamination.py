"""Detect benchmark items in documents using MinHash containment, without Python UDFs.

A short item has near-zero Jaccard similarity with a long document that quotes it, so fixed-size
signatures cannot detect it. However, each of the item's smallest shingle hashes appears in the
document with probability equal to the containment. Items are partitioned by size, and each
partition uses the sketch size its items require. A document's sketch holds its hashes up to the
maximum hash of the partitions it is long enough to contain, so it grows with the document.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hotcells.llm.frames import row_key, text_or_empty, join_findings
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.lookup import broadcast_if_small, lookup_join
from hotcells.runtime import stored

WORD = r"[\p{L}\p{M}\p{N}]+"
LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"

# Minimum hashes a candidate must share with an item's sketch, so one common phrase is not enough.
MIN_SKETCH_HITS = 2
MISS_PROBABILITY = 1e-9


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``leaks`` array of ``(item_id, containment)`` for each matched item, sorted by id.

    Words are lowercased runs of letters and digits. A text matches an item if it contains at least
    a ``threshold`` fraction of the item's distinct shingles of ``shingle_words`` words; a shorter
    item must appear in full. Candidates from the sketches are verified against the exact shingles.

    ``benchmark`` has ``item_id`` and ``text``. Items without words match nothing, duplicate items
    count once, and a null ``item_id`` is reported as null. Null or empty text has no leaks.
    """
    findings = _find_leaks_by_row(docs, benchmark, shingle_words, threshold)
    joined = join_findings(docs, row_key(), findings)
    return joined.withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAKS_TYPE)))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, leaving the schema unchanged."""
    contaminated = _find_leaks_by_row(docs, benchmark, shingle_words, threshold).select(
        "key"
    )
    return docs.join(
        broadcast_if_small(contaminated), row_key() == contaminated["key"], "left_anti"
    )


def _find_leaks_by_row(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Materialize ``(key, leaks)`` for the rows that contain a benchmark item."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    items = stored(_sketch_benchmark_items(benchmark, shingle_words, threshold))
    texts = docs.select(row_key().alias("key"), "text")
    candidates = stored(_find_candidate_pairs(texts, items))

    candidate_items = candidates.groupBy("key", "width").agg(
        F.collect_list("item").alias("items")
    )
    candidate_docs = _with_words(texts.join(broadcast_if_small(candidate_items), "key"))
    pairs = with_expensive_columns(
        candidate_docs, found=_shingles(F.col("width"))
    ).select("key", "found", F.explode("items").alias("item"))
    item_shingles = items.select("item", "item_id", "shingles", "size", "needed")
    overlap = F.size(F.array_intersect("found", "shingles"))
    leak = F.struct("item_id", (F.col("shared") / F.col("size")).alias("containment"))
    return stored(
        with_expensive_columns(
            lookup_join(pairs, item_shingles, ["item"]), shared=overlap
        )
        .where("shared >= needed")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each item's shingles, size ``partition`` and bottom-k hash ``sketch``.

    Partition ``p`` covers sizes from ``2 ** p`` to ``2 ** (p + 1) - 1``. Its sketch size is the
    number of shingles a match of its largest item may lack, plus the required hits, which prevents
    false negatives. For large items it is capped at the size where a miss is negligibly likely.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    distinct_items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    tokenized = _with_words(distinct_items).where("size(words) > 0")
    with_width = tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    )
    max_missing = f"((shiftleft(2L, partition) - 1) * {denominator - numerator}) div {denominator}"
    sketch_size = (
        f"int(least({max_missing} + {MIN_SKETCH_HITS}, {_min_sketch_size(threshold)}))"
    )
    hashes = "sort_array(transform(shingles, shingle -> xxhash64(split(shingle, ' '))))"
    return (
        with_expensive_columns(
            with_width, shingles=F.array_distinct(_shingles(F.col("width")))
        )
        .withColumn("item", F.xxhash64("item_id", "text"))
        .withColumn("size", F.size("shingles").cast("long"))
        .withColumn(
            "needed",
            F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}"),
        )
        .withColumn("partition", F.expr("length(bin(size)) - 1"))
        .withColumn("sketch", F.expr(f"slice({hashes}, 1, {sketch_size})"))
        .drop("text", "words")
    )


def _min_sketch_size(threshold: float) -> int:
    """Return the smallest sketch size that meets ``MISS_PROBABILITY`` for an item at the threshold."""

    def miss_probability(size: int) -> float:
        return sum(
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(MIN_SKETCH_HITS)
        )

    return next(
        size
        for size in count(MIN_SKETCH_HITS)
        if miss_probability(size) <= MISS_PROBABILITY
    )


def _find_candidate_pairs(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(key, width, item)`` for text-item pairs whose sketches share enough hashes."""
    # Safe to collect: for each shingle width, there is at most one partition per bit of the size.
    partitions = (
        items.groupBy("width", "partition")
        .agg(
            F.expr("max(array_max(sketch)) AS ceiling"), F.expr("min(needed) AS needed")
        )
        .collect()
    )
    sketches = [
        _document_sketch(width, [p for p in partitions if p.width == width])
        for width in sorted({p.width for p in partitions})
    ]
    sketch = F.concat(F.array().cast("array<long>"), *sketches)
    doc_hashes = _with_words(texts).select("key", F.explode(sketch).alias("hash"))
    inverted_index = items.selectExpr(
        "explode(sketch) AS hash",
        "item",
        "width",
        f"least(needed, {MIN_SKETCH_HITS}) AS needed_hits",
    )
    return (
        lookup_join(doc_hashes, inverted_index, ["hash"])
        .groupBy("key", "width", "item", "needed_hits")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .where("hits >= needed_hits")
        .select("key", "width", "item")
    )


def _document_sketch(width: int, partitions: list[Row]) -> Column:
    """Keep shingle hashes up to the largest ``ceiling`` of partitions the text is long enough for."""
    shingle_count = F.size("words") - (width - 1)
    hashes = F.transform(
        _shingle_starts(F.lit(width)),
        lambda start: F.xxhash64(F.slice("words", start, width)),
    )
    sketch = F.array().cast("array<long>")
    for partition in sorted(partitions, key=lambda p: p.ceiling):
        filtered_hashes = F.filter(hashes, lambda value: value <= partition.ceiling)
        sketch = F.when(shingle_count >= partition.needed, filtered_hashes).otherwise(
            sketch
        )
    return sketch


def _with_words(df: DataFrame) -> DataFrame:
    return with_expensive_columns(
        df, words=F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD), 0)
    )


def _shingle_starts(width: Column) -> Column:
    """Return the 1-based start position of each shingle of ``width`` words."""
    last_start = F.size("words") - width + 1
    return F.when(last_start > 0, F.sequence(F.lit(1), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _shingles(width: Column) -> Column:
    return F.transform(
        _shingle_starts(width),
        lambda start: F.array_join(F.slice("words", start, width), " "),
    )
