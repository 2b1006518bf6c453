"""Quality filtering based on per-document text metrics and per-host boilerplate detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.llm.frames import (
    WORD,
    row_key,
    normalise_whitespace,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from hotcells.llm.tasks import make_arrow_udf
from hotcells.llm.words import (
    WHITE_SPACE,
    Ragged,
    Words,
    mix_hashes,
    positions_in_sequences,
    hash_windows,
)
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import stored

SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
REPEAT_WINDOW_WORDS = 5

METRICS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_repeat_words: long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated windows. A line of any length is boilerplate for a host if it appears in more than
    ``max_line_documents`` and more than ``max_line_share`` of that host's documents; blank lines
    are never boilerplate. A document is depleted if removing its boilerplate leaves fewer than
    ``min_words`` words or less than ``min_remaining_share`` of its original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.01
    min_remaining_share: float = 0.25


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate, and flag the documents to keep.

    Adds the columns from :func:`compute_text_metrics`, plus:

    * ``base_failed``: the text is too short or too repetitive;
    * ``removed_lines``, ``n_removed_words``: zero-based boilerplate line numbers and word count;
    * ``clean_text``: the remaining lines, unchanged;
    * ``depleted``: too few words remain after boilerplate removal;
    * ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Lines are compared after lowercasing and whitespace normalization. Rows with identical text
    count as one document regardless of id, so duplicates do not turn a text into boilerplate. Rows
    with a null host are treated as one host. Null or empty text fails.
    """
    removals = stored(_boilerplate_by_row(docs, rules, host_col))
    remaining_words = F.col("n_words") - F.col("n_removed_words")
    required_words = F.greatest(
        F.lit(rules.min_words), rules.min_remaining_share * F.col("n_words")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        join_findings(compute_text_metrics(docs), row_key(host_col), removals)
        .withColumn(
            "removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>"))
        )
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn(
            "clean_text", _remove_lines(text_or_empty(), F.col("removed_lines"))
        )
        .withColumn(
            "depleted",
            (F.col("n_removed_words") > 0) & (remaining_words < required_words),
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics that depend only on each document's text; all are 0 for null or empty text.

    * ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points;
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    * ``n_repeat_words``: words covered by a five-word window that occurs more than once;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    """
    metrics_udf = make_arrow_udf(_compute_batch_metrics, METRICS_SCHEMA)
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    duplicate_count = evaluate_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )
    metrics_df = with_struct_fields(docs, metrics_udf(text_or_empty()))
    return metrics_df.withColumn("n_dup_lines", duplicate_count.cast("long"))


def _boilerplate_by_row(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each row that contains boilerplate.

    Hashes are shuffled instead of text. Distinct documents are counted in two stages, the first
    partitioned by content, so a large host or frequent line does not cause skew.
    """
    host_hash = F.xxhash64(host_col).alias("host")
    raw_lines = docs.select(
        row_key(host_col).alias("key"), host_hash, text_or_empty().alias("text")
    ).select("key", "host", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    space_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    hashed_lines = stored(
        with_expensive_columns(raw_lines, line=normalise_whitespace(F.lower("line")))
        .where(F.col("line") != "")
        .withColumns({"n_words": space_count + 1, "line": F.xxhash64("line")})
    )
    host_doc_counts = stored(
        docs.groupBy(host_hash)
        .agg(F.count_distinct(row_key(host_col)["content"]).alias("on_host"))
        .where(F.col("on_host") > rules.max_line_documents)
    )
    frequent_lines = (
        hashed_lines.groupBy("host", "line")
        .agg(F.count_distinct("key.content").alias("with_line"))
        .where(F.col("with_line") > rules.max_line_documents)
    )
    boilerplate = stored(
        lookup_join(frequent_lines, host_doc_counts, ["host"])
        .where(F.col("with_line") > rules.max_line_share * F.col("on_host"))
        .select("host", "line")
    )
    matched_lines = F.collect_set(F.struct("number", "n_words")).alias("found")
    return (
        lookup_join(hashed_lines, boilerplate, ["host", "line"])
        .groupBy("key")
        .agg(matched_lines)
        .selectExpr(
            "key",
            "sort_array(found.number) AS removed_lines",
            "aggregate(found.n_words, 0L, (total, n) -> total + n) AS n_removed_words",
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(line_numbers) > 0, evaluate_once(F.split(text, "\n"), join_remaining)
    ).otherwise(text)


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(words.bounds)
        - words.count_bytes(WHITE_SPACE + UTF8_CONTINUATIONS),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_repeat_words": _count_repeated_words(words.hashes()),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by a window repeated within that text."""
    windows = hash_windows(word_hashes, REPEAT_WINDOW_WORDS)
    keys = windows.values + mix_hashes(windows.owners.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    window_starts = np.repeat(
        word_hashes.offsets[:-1], windows.lengths
    ) + positions_in_sequences(windows.lengths)
    repeat_starts = Ragged(window_starts, windows.offsets).where(is_repeated)
    newly_covered = np.minimum(
        np.diff(repeat_starts.values, prepend=-REPEAT_WINDOW_WORDS), REPEAT_WINDOW_WORDS
    )
    return Ragged(newly_covered, repeat_starts.offsets).reduce(np.add)
