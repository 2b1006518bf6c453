"""Map rare spelling variants in a vocabulary to frequent words at edit distance 1.

The vocabulary is split into sorted candidate blocks of bounded size, which tasks scan
independently. Two neighbouring words have length ``shorter`` or ``shorter + 1`` and match except at
the edit position, where they first differ. Each block covers the pairs whose edit position is in
``[low, high)`` and holds the words that share a ``frame``: the prefix and suffix around that range.
Oversized blocks are split by halving the range, so a common prefix or suffix cannot cause task
skew, and every pair is counted exactly once.
"""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.llm.edit_scan import SortedLists, common_prefix_lengths
from hotcells.llm.frames import text_or_empty
from hotcells.llm.tasks import map_slices
from hotcells.llm.words import Ragged, concat_bytes, lengths_to_offsets
from hotcells.operators.graphs import resolve_roots
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import interim_tables, stored

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

BLOCKING_KEYS = ("shorter", "low", "high", "frame")
MAX_BLOCK_WORDS = 2048

NEIGHBOUR_SCHEMA = "word string, n long, n_near long, best string, best_n long"


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of ``min_length`` or more letters.

    Only A-Z is lowercased. Null or empty texts produce no rows, duplicate rows produce duplicate
    words, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{letter_pattern}{{{min_length:d},}}"), 0
    )
    raw_word = F.col("run")
    # translate() is correct for any word; lower() is much faster but only equivalent for ASCII.
    translated = F.translate(raw_word, string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(
        F.octet_length(raw_word) == F.length(raw_word), F.lower(raw_word)
    ).otherwise(translated)
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    list_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Return one row per ``word`` with its occurrence count ``n`` and its canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences qualify.
    ``n_near`` counts the qualifying words at edit distance 1 (one inserted, deleted or substituted
    code point). The most frequent neighbour, with ties broken by code point order, is the word's
    ``form`` if its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the last word in the chain of ``form`` links.

    Every row of ``occurrences`` is counted, and there is no maximum word length. Null words and
    other columns are ignored. Empty input produces an empty result.
    """
    if min(min_length, min_count, list_words) < 1 or dominance < 2:
        raise ValueError(
            "lengths and counts must be positive, and dominance at least 2"
        )
    word = F.make_valid_utf8(F.col("word").cast("string")).alias("word")
    # A single predicate on word and count stops the length filter being pushed down to every row.
    is_eligible = f"IF(length(word) >= {min_length:d}, n, 0) >= {min_count:d}"
    with interim_tables(occurrences.sparkSession) as retain:
        vocabulary = stored(
            occurrences.groupBy(word).agg(F.expr("count(*) AS n")).where(is_eligible)
        )
        neighbours = map_slices(
            _build_candidate_blocks(vocabulary, min_length, list_words),
            _find_neighbours,
            NEIGHBOUR_SCHEMA,
        )
        best = F.min(
            F.expr("IF(n_near > 0, struct(-best_n AS minus_n, best AS word), NULL)")
        )
        forms = stored(
            neighbours.union(vocabulary.selectExpr("word", "n", "0L", "NULL", "NULL"))
            .groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .withColumn(
                "best", F.expr(f"IF(-best.minus_n >= {dominance:d} * n, best, NULL)")
            )
            .selectExpr(
                "word", "best.word AS form", "n", "n_near", "-best.minus_n AS form_n"
            )
        )
        with_roots = lookup_join(forms, _resolve_variant_roots(forms), ["form"], "left")
        root = F.coalesce("root", "form", "word").alias("root")
        return retain(with_roots.select("word", "form", root, "n", "n_near", "form_n"))


def _build_candidate_blocks(
    vocabulary: DataFrame, min_length: int, list_words: int
) -> DataFrame:
    """Return one row per candidate block with its sorted ``words``.

    A block covering a single edit position cannot be split, but the alphabet bounds its size.
    """
    entries = (
        vocabulary.selectExpr(
            "*", "explode(array(length(word), length(word) - 1)) AS shorter"
        )
        .where(F.col("shorter") >= min_length)
        .selectExpr("*", "0 AS low", "shorter + 1 AS high")
    )
    affix_key = F.expr("concat(left(word, low), right(word, shorter - high))")
    split_expr = (
        "inline(array(struct(low, middle AS high), struct(middle AS low, high)))"
    )
    completed = []
    while True:
        keyed = entries.withColumn("frame", affix_key)
        block_sizes = keyed.where("high - low > 1").groupBy(*BLOCKING_KEYS).count()
        oversized = stored(block_sizes.where(F.col("count") > list_words))
        if oversized.isEmpty():
            break
        flagged = stored(lookup_join(keyed, oversized, BLOCKING_KEYS, "left"))
        completed.append(flagged.where("count IS NULL").drop("count"))
        to_split = flagged.where("count > 0").selectExpr(
            "*", "int((low + high) / 2) AS middle"
        )
        entries = to_split.selectExpr("word", "n", "shorter", split_expr)
    words = F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words")
    all_entries = reduce(DataFrame.unionByName, completed, keyed).repartition(
        *BLOCKING_KEYS
    )
    return all_entries.groupBy(*BLOCKING_KEYS).agg(words).where("size(words) > 1")


def _find_neighbours(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Return each word's neighbour count and most frequent neighbour within its block.

    Words without neighbours are omitted. Pairs are aggregated locally and never emitted.
    """
    entries = lists["words"].flatten()
    sizes = lists["words"].value_lengths().to_numpy()
    texts = entries.field("word")
    counts = entries.field("n").to_numpy()
    code_points = np.frombuffer(
        concat_bytes(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    words = Ragged(code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy()))
    left, right = SortedLists(
        words, lengths_to_offsets(sizes)[:-1].repeat(sizes)
    ).near_pairs()

    shorter, high = (
        lists[name].to_numpy().repeat(sizes)[left] for name in ("shorter", "high")
    )
    in_block = np.minimum(words.lengths[left], words.lengths[right]) == shorter
    in_block &= common_prefix_lengths(words, left, right) < high
    left, right = left[in_block], right[in_block]
    word_idx = np.append(left, right)
    neighbour_idx = np.append(right, left)

    frequency_order = np.argsort(-counts, kind="stable")
    best_ranks = np.full(len(counts), len(counts))
    np.minimum.at(best_ranks, word_idx, np.argsort(frequency_order)[neighbour_idx])
    n_near = np.bincount(word_idx, minlength=len(counts))
    matched = np.flatnonzero(n_near)
    best = frequency_order[best_ranks[matched]]
    columns = [
        texts.take(matched),
        counts[matched],
        n_near[matched],
        texts.take(best),
        counts[best],
    ]
    return pa.record_batch(columns, names=["word", "n", "n_near", "best", "best_n"])


def _resolve_variant_roots(forms: DataFrame) -> DataFrame:
    """Return ``(form, root)`` for the small subset of words that are another word's ``form``."""
    targets = forms.where("form IS NOT NULL").selectExpr("form AS word").distinct()
    edges = forms.join(targets, "word").selectExpr(
        "word AS node", "nvl(form, word) AS parent"
    )
    return resolve_roots(edges).selectExpr("node AS form", "root")
