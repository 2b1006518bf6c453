"""Toxicity scoring with two language models, one for toxic and one for non-toxic text."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.llm.frames import text_or_empty, join_findings
from hotcells.llm.hash_buckets import (
    ShuffleLevel,
    shuffle_to_buckets,
    plan_shuffle_levels,
)
from hotcells.llm.kneser_ney import (
    BIGRAM_COLUMNS,
    ClassModels,
    StoredModels,
    Vocabulary,
)
from hotcells.llm.near_duplicates import find_later_near_duplicates
from hotcells.llm.tasks import make_arrow_udf, map_slices, cache_per_worker
from hotcells.llm.term_table import Splitter
from hotcells.llm.words import (
    Ragged,
    Words,
    split_bytes,
    concat_bytes,
    positions_in_sequences,
    hash_windows,
)
from hotcells.operators.batches import as_matrix
from hotcells.operators.lookup import broadcast_if_small, is_small
from hotcells.runtime import interim_tables, stored

LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WIDE_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"

USES = ("ordinary_uses", "toxic_uses")
MEASURES = (*USES, "ordinary_texts", "toxic_texts")

# Schema of a training example: label, word hashes, and distinct unigram and bigram counts.
EXAMPLES = "toxic boolean, words array<long>, different array<long>"

# Approximate maximum number of partial counts aggregated in one hash bucket.
COUNTS_PER_BUCKET = 2**18

# Bigrams take more space than the source text, so count them in passes, one shuffle on disk at a time.
PAIR_PARTS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration of their log-likelihood ratio.

    Trained on ``n_examples`` labelled rows, after dropping ``n_copies`` near-duplicates.
    """

    models: ClassModels | StoredModels
    slope: float
    intercept: float
    n_examples: int
    n_copies: int


class NgramCounts(NamedTuple):
    """Distinct n-grams and their counts, one per row, sorted by hash."""

    hashes: np.ndarray
    runs: np.ndarray
    measures: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_evidence: float = 12.0,
    copy_similarity: float | None = 0.8,
    copy_shingle_words: int = 5,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    N-grams are counted on Spark after deduplication. A text is dropped if its similarity to an
    earlier text of the same class reaches ``copy_similarity``, on shingles of
    ``copy_shingle_words`` words. Otherwise one heavily duplicated text would make all of its words
    look toxic. ``None`` disables deduplication. Null labels are ignored, and conflicting labels
    resolve to toxic. Without labels every score is one third.

    All unigrams and bigrams are counted. An n-gram is significant, and keeps its per-class counts,
    if the G statistic of its document frequencies in the two classes reaches ``min_evidence``. All
    others use the shared backoff. Models too large to broadcast are kept as Spark tables.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with interim_tables(docs.sparkSession) as keep:
        valid_labels = broadcast_if_small(stored(doc_labels.where("toxic IS NOT NULL")))
        labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
            valid_labels, "doc_id"
        )
        examples = _build_training_examples(
            labelled, copy_similarity, copy_shingle_words
        )
        unigrams = stored(_class_counts(examples, ["word"], min_evidence))
        bigram_parts = (
            stored(
                _class_counts(
                    examples, BIGRAM_COLUMNS, min_evidence, n, PAIR_PARTS
                ).where("is_telling")
            )
            for n in range(PAIR_PARTS)
        )
        models = _fit_class_models(unigrams, reduce(DataFrame.union, bigram_parts))
        if isinstance(models, StoredModels):
            models = replace(
                models, terms=replace(models.terms, tail=keep(models.terms.tail))
            )
        count = examples.count()
        return ToxicityModel(
            models, *_calibrate(examples, models), count, labelled.count() - count
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` (toxic minus non-toxic log-likelihood per word) and a ``score`` in [0, 1].

    Only the text column is read. A text without words has a log ratio of 0. No shuffle is needed
    unless the models are too large to broadcast; see :mod:`hotcells.llm.term_table` for that case.
    """
    logit = model.slope * F.col("log_ratio") + model.intercept
    scored = _with_log_ratio(docs, model.models, text_or_empty(), _hash_words)
    return scored.withColumn("score", 1 / (1 + F.exp(-logit)))


def _hash_words(texts: pa.Array) -> Ragged:
    """Split texts into lowercase alphanumeric words and hash each word."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), WIDE_PUNCTUATION, " ")
    return Words(normalized, LETTERS_AND_DIGITS).hashes()


def _hashes_from_arrow(lists: pa.ListArray) -> Ragged:
    words = Ragged.from_arrow(lists)
    return Ragged(words.values.view(np.uint64), words.offsets)


def _with_log_ratio(
    df: DataFrame,
    models: ClassModels | StoredModels,
    source: Column,
    splitter: Splitter,
) -> DataFrame:
    if isinstance(models, StoredModels):
        return _with_joined_log_ratio(df, models, source, splitter)
    get_models = cache_per_worker(df.sparkSession, lambda: models)

    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        return pa.array(get_models().log_ratios(splitter(texts)))

    return df.withColumn(
        "log_ratio", make_arrow_udf(compute_log_ratios, "double")(source)
    )


def _with_joined_log_ratio(
    df: DataFrame, models: StoredModels, source: Column, splitter: Splitter
) -> DataFrame:
    """Compute log ratios keyed by text hash and join them back to all rows with that text."""
    texts = df.select(F.xxhash64(source).alias("key"), source.alias("source"))
    with interim_tables(df.sparkSession) as keep:
        ratios = keep(models.log_ratios(texts, splitter))
    scored = join_findings(df, F.xxhash64(source), ratios)
    return scored.withColumn("log_ratio", F.coalesce("log_ratio", F.lit(0.0)))


def _build_training_examples(
    labelled: DataFrame, copy_similarity: float | None, shingle_words: int
) -> DataFrame:
    """Tokenize and materialize the training examples, so later steps need not tokenize again."""

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _hash_words(batch["text"])
        counts = np.column_stack(
            [hash_windows(words, width).distinct().lengths for width in (1, 2)]
        )
        hashes = Ragged(words.values.view(np.int64), words.offsets).to_arrow()
        return pa.record_batch(
            {"toxic": batch["toxic"], "words": hashes, "different": list(counts)}
        )

    with interim_tables(labelled.sparkSession) as keep:
        if copy_similarity is not None:
            labelled = _drop_near_duplicates(labelled, copy_similarity, shingle_words)
        return keep(map_slices(labelled.select("text", "toxic"), tokenize, EXAMPLES))


def _drop_near_duplicates(
    labelled: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Normalize texts and drop near-duplicates per class. Texts without words count as identical."""

    def normalize_text(texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^ \pL\pM\pN]", " "
        )
        return pc.if_else(pc.match_substring_regex(normalized, "[^ ]"), normalized, "-")

    text = make_arrow_udf(normalize_text, "string")(F.col("text"))
    with_ids = stored(
        labelled.withColumn("text", text).selectExpr(
            "doc_id AS place",
            "monotonically_increasing_id() AS doc_id",
            "toxic AS kind",
            "text",
        )
    )
    duplicates = find_later_near_duplicates(with_ids, shingle_words, similarity)
    deduplicated = with_ids.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    return deduplicated.selectExpr("text", "kind AS toxic")


def _class_counts(
    examples: DataFrame,
    keys: Sequence[str],
    min_evidence: float,
    part: int = 0,
    parts: int = 1,
) -> DataFrame:
    """Count n-grams of ``len(keys)`` words per class and flag significant ones as ``is_telling``.

    Each batch is pre-aggregated into one row per bucket before the shuffle. The counts are mostly
    0 or 1, so they are compressed. N-grams are hash-partitioned into ``parts`` partitions, and only
    partition ``part`` is counted.
    """
    width = len(keys)
    totals = dict(
        examples.groupBy("toxic").agg(F.sum(F.col("different")[width - 1])).collect()
    )
    levels = plan_shuffle_levels(sum(totals.values()) / COUNTS_PER_BUCKET)

    def count_ngrams(batch: pa.RecordBatch) -> NgramCounts:
        words = _hashes_from_arrow(batch["words"])
        is_toxic = batch["toxic"].to_numpy(False)
        ngrams = hash_windows(words, width)
        starts = np.repeat(words.offsets[:-1], ngrams.lengths) + positions_in_sequences(
            ngrams.lengths
        )
        in_partition = ngrams.values % parts == part
        ngrams = ngrams.where(in_partition)
        starts = starts[in_partition]
        hashes, first_indices, ngram_ids = np.unique(
            ngrams.values, return_index=True, return_inverse=True
        )
        doc_ngrams = Ragged(ngram_ids, ngrams.offsets)
        bin_indices = (
            2 * ids.values + is_toxic[ids.owners]
            for ids in (doc_ngrams, doc_ngrams.distinct())
        )
        by_class = [
            np.bincount(bins, minlength=2 * len(hashes)).reshape(-1, 2)
            for bins in bin_indices
        ]
        word_hashes = words.values[starts[first_indices, None] + np.arange(width)]
        return NgramCounts(hashes, word_hashes, np.hstack(by_class))

    def serialize_counts(
        partial_counts: NgramCounts, level: ShuffleLevel
    ) -> pa.RecordBatch:
        bucket_keys, offsets = level.address(partial_counts.hashes)
        compressed = [
            zlib.compress(chunk, 1)
            for chunk in Ragged(partial_counts.measures, offsets).sequences()
        ]
        ngrams = split_bytes(partial_counts.runs.tobytes(), offsets * 8 * width)
        return pa.record_batch(
            bucket_keys
            | {"runs": ngrams, "measures": pa.array(compressed, pa.binary())}
        )

    def merge_counts(partials: pa.Table, _: ShuffleLevel) -> NgramCounts:
        ngrams = np.frombuffer(
            concat_bytes(partials["runs"].combine_chunks())[0], np.uint64
        )
        decompressed = b"".join(map(zlib.decompress, partials["measures"].to_pylist()))
        measures = np.frombuffer(decompressed, np.int64).reshape(-1, len(MEASURES))
        hashes = hash_windows(
            Ragged(ngrams, np.arange(len(measures) + 1) * width), width
        ).values
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.append(True, np.diff(hashes[order])))
        first_indices = order[starts]
        sums = np.add.reduceat(measures[order], starts)
        return NgramCounts(
            hashes[first_indices], ngrams.reshape(-1, width)[first_indices], sums
        )

    def finalize_bucket(bucket: pa.Table) -> pa.Table:
        _, ngrams, measures = merge_counts(bucket, levels[-1])
        return pa.table(
            [*ngrams.view(np.int64).T, *measures.T], names=[*keys, *MEASURES]
        )

    buckets = shuffle_to_buckets(
        examples,
        levels,
        count_ngrams,
        serialize_counts,
        merge_counts,
        "runs binary, measures binary",
    )
    counts = buckets.applyInArrow(
        finalize_bucket, ", ".join(f"{name} long" for name in (*keys, *MEASURES))
    )

    def g_test_term(column: str, toxic: bool) -> Column:
        class_share = (totals.get(toxic, 0) + 1) / (sum(totals.values()) + 2)
        expected = class_share * F.expr("ordinary_texts + toxic_texts")
        return F.when(
            F.col(column) > 0, F.col(column) * F.ln(F.col(column) / expected)
        ).otherwise(0)

    g_statistic = 2 * (
        g_test_term("ordinary_texts", False) + g_test_term("toxic_texts", True)
    )
    return counts.select(
        *keys, *USES, (g_statistic >= min_evidence).alias("is_telling")
    )


def _fit_class_models(
    words: DataFrame, bigrams: DataFrame
) -> ClassModels | StoredModels:
    """Fit on significant words and the words of significant ``bigrams``, pooling the rest in one row."""
    bigram_words = bigrams.selectExpr(
        "explode(array(before, word)) AS word", "true AS paired"
    ).distinct()
    flagged = words.join(bigram_words, "word", "left")
    in_vocab = F.expr("is_telling OR paired <=> true")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in USES]
    oov_counts = (
        flagged.where(~in_vocab).agg(*sums).selectExpr("bigint(NULL)", *USES, "false")
    )
    vocab_counts = stored(
        flagged.where(in_vocab).select("word", *USES, "is_telling").union(oov_counts)
    )
    if not (is_small(vocab_counts) and is_small(bigrams)):
        return StoredModels.estimate(vocab_counts, bigrams)
    word_rows = vocab_counts.toArrow().sort_by("word", null_placement="at_end")
    bigram_rows = bigrams.toArrow().sort_by(
        [(key, "ascending") for key in BIGRAM_COLUMNS]
    )
    vocabulary = Vocabulary(word_rows["word"].drop_null().to_numpy())
    return ClassModels.estimate(
        vocabulary,
        word_uses=as_matrix(word_rows, USES),
        is_telling=word_rows["is_telling"].to_numpy(),
        pair_codes=vocabulary.pair_codes(
            *(bigram_rows[key].to_numpy() for key in BIGRAM_COLUMNS)
        ),
        pair_uses=as_matrix(bigram_rows, USES),
    )


def _calibrate(
    examples: DataFrame, models: ClassModels | StoredModels
) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of log ratios with a bin width of 0.001.

    A log ratio cannot exceed twice the logarithm of the word count, which bounds the histogram
    size. One non-toxic text without words is added as a pseudo-observation.
    """
    scored = _with_log_ratio(examples, models, F.col("words"), _hashes_from_arrow)
    histogram = scored.groupBy(F.round("log_ratio", 3), "toxic").count().collect()
    ratios, is_toxic, counts = np.array([(0, False, 1), *sorted(histogram)], float).T
    n_toxic = counts @ is_toxic
    n_non_toxic = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features, coefs = np.column_stack([ratios, np.ones(len(ratios))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    while True:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (counts * (targets - probs))
        next_coefs = min(
            (coefs + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_coefs) > loss(coefs) * (1 - 1e-12):
            return float(coefs[0]), float(coefs[1])
        coefs = next_coefs
