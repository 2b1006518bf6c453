"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.llm.term_table import Splitter, TermTable
from hotcells.llm.words import Ragged
from hotcells.operators.columns import with_summary
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import stored

DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")
BIGRAM_COLUMNS = ("before", "word")


class Vocabulary:
    """Maps word hashes to ids from 0. Unknown words and the start of a text share the last id."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._numbers = pd.Index(hashes.astype(np.int64))
        self.other = len(hashes)
        self.size = len(hashes) + 1

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._numbers.get_indexer(hashes.view(np.int64))
        return np.where(indices < 0, self.other, indices)

    def bigrams(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current word id at every position."""
        word_ids = self.numbers(words.values)
        prev_ids = np.concatenate([[self.other], word_ids])
        prev_ids[words.offsets] = self.other
        return prev_ids[:-1], word_ids

    def pair_codes(
        self, prev_hashes: np.ndarray, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Encode each pair of word hashes as an integer. Both words must be in the vocabulary."""
        return self.numbers(prev_hashes) * self.size + self.numbers(word_hashes)


@dataclass(frozen=True)
class ClassModels:
    """In-memory probabilities for both classes, with one array column per class.

        P(w | v) = pair_share[vw] + pair_backoff[v] * word_probability[w]

    Only *discriminative* bigrams and words, whose frequency differs between the classes, keep their
    own discounted counts. As in Kneser-Ney pruning (Siivola, Hirsimaki and Virpioja, 2007), a
    discriminative bigram adds 1 to the continuation count of its second word, and any other bigram
    adds its full count. The remaining word counts of both classes are pooled into one shared
    distribution. A rare expression therefore has the same probability in both models, instead of
    biasing the score towards the class it happened to be observed in.
    """

    vocabulary: Vocabulary
    pair_numbers: pd.Index
    pair_share: np.ndarray
    pair_backoff: np.ndarray
    word_probability: np.ndarray

    @classmethod
    def estimate(
        cls,
        vocabulary: Vocabulary,
        word_uses: np.ndarray,
        is_telling: np.ndarray,
        pair_codes: np.ndarray,
        pair_uses: np.ndarray,
    ) -> ClassModels:
        """Estimate both models from per-class word and bigram counts.

        ``word_uses`` and ``is_telling`` have one row per word id, including the unknown-word id.
        """
        prev_ids, word_ids = np.divmod(pair_codes, vocabulary.size)
        pair_share = np.maximum(pair_uses - DISCOUNT, 0) / np.maximum(
            word_uses[prev_ids], 1
        )
        pair_backoff = np.ones(word_uses.shape)
        np.subtract.at(pair_backoff, prev_ids, pair_share)

        continuations = word_uses.astype(float)
        np.subtract.at(continuations, word_ids, np.maximum(pair_uses - 1, 0))
        discounted = np.maximum(continuations - DISCOUNT, 0) * is_telling[:, None]
        word_share = discounted / np.maximum(continuations.sum(axis=0), 1)
        pooled = (continuations - discounted).sum(axis=1, keepdims=True) + 1
        word_probability = (
            word_share + (1 - word_share.sum(axis=0)) * pooled / pooled.sum()
        )

        # Append a row of zeros for unknown bigrams, which are looked up at index -1.
        pair_share = np.vstack([pair_share, np.zeros((1, 2))])
        return cls(
            vocabulary, pd.Index(pair_codes), pair_share, pair_backoff, word_probability
        )

    def probabilities(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        pair_idx = self.pair_numbers.get_indexer(
            prev_ids * self.vocabulary.size + word_ids
        )
        backoff_probs = self.pair_backoff.take(
            prev_ids, 0
        ) * self.word_probability.take(word_ids, 0)
        return self.pair_share.take(pair_idx, 0) + backoff_probs

    def log_ratios(self, words: Ragged) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of the second class to the first."""
        log_probs = np.log(self.probabilities(*self.vocabulary.bigrams(words)))
        totals = Ragged(log_probs[:, 1] - log_probs[:, 0], words.offsets).reduce(np.add)
        return totals / np.maximum(words.lengths, 1)


@dataclass(frozen=True)
class StoredModels:
    """:class:`ClassModels` stored as tables of any size, valid for the application's lifetime.

    The log ratio of ``w`` after ``v`` is ``other_term + backoff_term[v] + term[w] + term[vw]``,
    where the terms for an unknown word or bigram are 0.
    """

    terms: TermTable
    other_term: float

    @classmethod
    def estimate(cls, word_counts: DataFrame, pair_counts: DataFrame) -> StoredModels:
        """Estimate the models from per-class word and bigram counts.

        Besides the counts, ``word_counts`` has ``(word, is_telling)`` and ``pair_counts`` has
        ``(before, word)``. The row with a null ``word`` represents all unknown words.
        """
        contexts = word_counts.select(
            F.col("word").alias("before"), *_per_class_exprs("#_uses AS #_context")
        )
        total_count = F.expr("ordinary_uses + toxic_uses AS uses")
        pair_stats = stored(
            lookup_join(pair_counts, contexts, ["before"]).select(
                "before",
                "word",
                total_count,
                *_per_class_exprs(
                    f"greatest(#_uses - {DISCOUNT}D, 0) / greatest(#_context, 1) AS #_share"
                ),
                *_per_class_exprs("greatest(#_uses - 1, 0) AS #_repeats"),
            )
        )
        context_mass = pair_stats.groupBy(F.col("before").alias("word")).agg(
            *_per_class_exprs("sum(#_share) AS #_spent")
        )
        repeat_counts = pair_stats.groupBy("word").agg(
            *_per_class_exprs("sum(#_repeats) AS #_repeats")
        )
        word_stats = stored(
            word_counts.join(context_mass, "word", "left")
            .join(repeat_counts, "word", "left")
            .select("*", *_per_class_exprs("1 - coalesce(#_spent, 0) AS #_backoff"))
            .select(
                "*", *_per_class_exprs("#_uses - coalesce(#_repeats, 0) AS #_count")
            )
            .select(
                "*",
                *_per_class_exprs(
                    f"IF(is_telling, greatest(#_count - {DISCOUNT}D, 0), 0) AS #_own"
                ),
            )
            .select("*", *_per_class_exprs("#_count - #_own AS #_rest"))
            .selectExpr("*", "ordinary_rest + toxic_rest + 1 AS pooled")
        )
        sum_exprs = [
            *_per_class_exprs("greatest(sum(#_count), 1) AS #_all"),
            *_per_class_exprs("sum(#_own) AS #_kept"),
        ]
        totals = word_stats.agg(F.sum("pooled").alias("pool"), *sum_exprs)
        prob_exprs = _per_class_exprs(
            "#_own / #_all + (1 - #_kept / #_all) * pooled / pool AS #_word"
        )
        word_probs = with_summary(word_stats, totals)
        word_probs = stored(
            word_probs.select(
                "word", total_count, *_per_class_exprs("#_backoff"), *prob_exprs
            )
        )
        backoffs = word_probs.select(
            F.col("word").alias("before"), *_per_class_exprs("#_backoff")
        )
        pairs_with_backoff = lookup_join(pair_stats, backoffs, ["before"])
        pair_terms = (
            lookup_join(
                pairs_with_backoff,
                word_probs.select("word", *_per_class_exprs("#_word")),
                ["word"],
            )
            .select(
                *BIGRAM_COLUMNS,
                "uses",
                *_per_class_exprs("log1p(#_share / (#_backoff * #_word)) AS #_gain"),
            )
            .selectExpr(
                *BIGRAM_COLUMNS,
                "toxic_gain - ordinary_gain AS term",
                "0D AS backoff_term",
                "uses",
            )
        )
        word_term = F.expr("ln(toxic_word / ordinary_word)")
        ((other_term,),) = word_probs.where("word IS NULL").select(word_term).collect()
        backoff_term = F.expr("ln(toxic_backoff / ordinary_backoff)")
        word_terms = word_probs.where("word IS NOT NULL").select(
            F.expr("bigint(NULL)"), "word", word_term - other_term, backoff_term, "uses"
        )
        return cls(TermTable.of(pair_terms.union(word_terms)), other_term)

    def log_ratios(self, texts: DataFrame, splitter: Splitter) -> DataFrame:
        """Return ``(key, log_ratio)`` for each distinct text ``(key, source)`` that has words."""
        log_ratio = (F.col("mean") + self.other_term).alias("log_ratio")
        return self.terms.means(texts, splitter).select("key", log_ratio)


def _per_class_exprs(template: str) -> list[Column]:
    """Build one SQL expression per class, replacing ``#`` in ``template`` with the class name."""
    return [F.expr(template.replace("#", name)) for name in CLASSES]
