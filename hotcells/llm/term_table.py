"""Sum the unigram and bigram score terms of each text, using a lookup table of any size.

A plain join would shuffle a row for every unigram and bigram in the corpus. However, a few n-grams
account for most occurrences, and most other n-grams have no term. Two structures of bounded size
are therefore broadcast: the table's *head* (its most frequent terms) and a Bloom filter of its
*tail*. Only n-grams that miss the head and pass the filter are joined to the tail. That join is
exact, so the two size limits affect shuffle volume but never the sums.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.tasks import map_slices, cache_per_worker
from hotcells.llm.words import Ragged, lengths_to_offsets
from hotcells.operators.batches import as_matrix
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import stored

# At most 12 MB of terms and a 32 MB filter. Above 16 million terms, the false positive rate rises.
HEAD_TERMS, FILTER_BLOCKS = 2**19, 2**22

# Four bit fields of a hash each select a bit in a 64-bit block; the other bits select the block.
MARK_SHIFTS = (0, 6, 12, 18)
BLOCK_SHIFT = 24
HASHES_PER_BLOCK = 4

# A bigram hash is the first word's hash rotated left by this many bits, XOR the second word's hash.
TURN = 23

PARTIAL_SUMS = """key long, length long, total double,
    pending array<struct<expression: long, uses: long, followed: long>>"""

# Maps a column of texts, or of hashes, to the word hashes of each row.
Splitter = Callable[[pa.Array], Ragged]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007), built in Spark, read in NumPy."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> BloomFilter:
        n_blocks = min(df.count() // HASHES_PER_BLOCK + 1, FILTER_BLOCKS)
        block = F.expr(f"int(({hash_col} >>> {BLOCK_SHIFT}) % {n_blocks}) AS block")
        mask = " | ".join(
            f"(1L << int(({hash_col} >>> {shift}) & 63))" for shift in MARK_SHIFTS
        )
        block_masks = (
            df.groupBy(block).agg(F.expr(f"bit_or({mask}) AS marks")).toArrow()
        )
        blocks = np.zeros(n_blocks, np.int64)
        blocks[block_masks["block"].to_numpy()] = block_masks["marks"].to_numpy()
        return cls(blocks.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with few false positives and no false negatives."""
        blocks = self.blocks[(hashes >> BLOCK_SHIFT) % len(self.blocks)]
        return np.all(
            [blocks >> (hashes >> shift & 63) & 1 for shift in MARK_SHIFTS], axis=0
        )


@dataclass(frozen=True)
class TermTableHead:
    """The broadcast part of the table. Lookup misses map to the all-zero last row of ``terms``."""

    expressions: pd.Index
    terms: np.ndarray
    tail: BloomFilter

    def partial_sums(self, words: Ragged) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's ``total`` of head terms and its n-grams ``pending`` a tail lookup."""
        n_texts = len(words.lengths)
        text_ids = words.owners
        bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
        left = words.values[bigram_starts]
        right = words.values[bigram_starts + 1]
        hashes = np.append(words.values, (left << TURN | left >> 64 - TURN) ^ right)
        text_ids = np.append(text_ids, text_ids[bigram_starts])
        has_next = np.zeros(len(hashes), np.int64)
        has_next[bigram_starts] = 1

        head_idx = self.expressions.get_indexer(hashes.view(np.int64))
        terms = self.terms[head_idx, 0] + has_next * self.terms[head_idx, 1]
        ngrams = pa.table(
            {
                "text": text_ids,
                "expression": hashes.view(np.int64),
                "followed": has_next,
            }
        )
        pending = (
            ngrams.filter((head_idx < 0) & self.tail.may_hold(hashes))
            .group_by(["text", "expression"], use_threads=False)
            .aggregate([("followed", "count"), ("followed", "sum")])
            .rename_columns(["text", "expression", "uses", "followed"])
            .sort_by("text")
        )
        offsets = lengths_to_offsets(
            np.bincount(pending["text"].to_numpy(), minlength=n_texts)
        )
        fields = pending.column_names[1:]
        entries = pa.StructArray.from_arrays(
            [pending[f].combine_chunks() for f in fields], fields
        )
        return {
            "length": words.lengths,
            "total": np.bincount(text_ids, terms, n_texts).astype(float),
            "pending": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries),
        }


@dataclass(frozen=True)
class TermTable:
    """A model's score terms, split into an in-memory ``head`` and a materialised ``tail`` table."""

    head: TermTableHead
    tail: DataFrame

    @classmethod
    def of(cls, terms: DataFrame) -> TermTable:
        """Build the table from rows of ``(before, word, term, backoff_term, uses)``.

        ``before`` is null for unigrams. Each occurrence of an n-gram contributes its ``term``, plus
        its ``backoff_term`` if it is a unigram followed by another word.
        """
        rotated = f"nvl((before << {TURN}) | (before >>> {64 - TURN}), 0)"
        columns = (f"{rotated} ^ word AS expression", "int(8 * log1p(uses)) AS band")
        bucketed = stored(terms.selectExpr(*columns, "term", "backoff_term"))
        # There are at most 350 frequency buckets. The head takes as many of the top ones as fit.
        head_buckets, capacity = [], HEAD_TERMS
        for bucket, size in sorted(
            bucketed.groupBy("band").count().collect(), reverse=True
        ):
            if (capacity := capacity - size) >= 0:
                head_buckets.append(bucket)
        in_head = F.col("band").isin(head_buckets)
        head = bucketed.where(in_head).toArrow()
        tail = stored(bucketed.where(~in_head).drop("band"))
        values = np.vstack(
            [as_matrix(head, ("term", "backoff_term")), np.zeros((1, 2))]
        )
        ngram_index = pd.Index(head["expression"].to_numpy())
        return cls(
            TermTableHead(ngram_index, values, BloomFilter.of(tail, "expression")), tail
        )

    def means(self, texts: DataFrame, splitter: Splitter) -> DataFrame:
        """Return ``(key, mean)`` per ``(key, source)`` text: its term sum divided by word count.

        Duplicate texts share a key and are deduplicated before the join. Texts without words are
        dropped.
        """
        head = self.head
        get_head = cache_per_worker(texts.sparkSession, lambda: head)

        def compute_partial_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
            sums = get_head().partial_sums(splitter(batch["source"]))
            return pa.record_batch({"key": batch["key"]} | sums)

        head_sums = map_slices(texts, compute_partial_sums, PARTIAL_SUMS).where(
            "length > 0"
        )
        head_sums = stored(head_sums.dropDuplicates(["key"]))
        matched = lookup_join(
            head_sums.selectExpr("key", "inline(pending)"), self.tail, ["expression"]
        )
        tail_sums = matched.selectExpr(
            "key", "0L", "uses * term + followed * backoff_term"
        )
        combined = head_sums.select("key", "length", "total").union(tail_sums)
        return combined.groupBy("key").agg(F.expr("sum(total) / sum(length) AS mean"))
