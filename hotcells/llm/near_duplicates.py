"""Near-duplicate detection: find candidates with an LSH forest and verify on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcells.functions.literals import identifier
from hotcells.llm.components import connected_components
from hotcells.llm.exact_links import (
    BLOCK_SHINGLES,
    verify_later_duplicates,
    verify_links,
)
from hotcells.llm.frames import WORD, text_or_empty
from hotcells.llm.lsh_forest import LSHForest, find_candidates
from hotcells.llm.tasks import make_arrow_udf, map_slices
from hotcells.llm.words import Ragged, Words, hash_windows
from hotcells.operators.columns import unique_column_name
from hotcells.operators.lookup import broadcast_if_small, lookup_join
from hotcells.runtime import interim_tables, stored

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, paths binary, sketch binary"
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased;
    a shorter text is a single shingle. Texts whose sets have a Jaccard similarity of at least
    ``threshold`` are linked. ``component_id`` is the smallest id in the connected component, and
    the document with that id is ``kept``.

    Identical sets are deduplicated before the search. The forest only generates candidates (pairs
    and crowded documents); every link is verified on the full sets of 64-bit shingle hashes.

    Texts without words and rows with a null id are never linked, and are kept. Rows that share an
    id are treated as one document, linked through any of their texts. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with interim_tables(docs.sparkSession) as persist_result:
        signatures = stored(
            map_slices(
                texts,
                lambda batch: _compute_signatures(batch, shingle_words, forest),
                SIGNATURE_SCHEMA,
            )
        )
        representatives, duplicate_links = _deduplicate_shingle_sets(signatures)
        candidate_links, crowded_docs = find_candidates(
            representatives, forest, threshold
        )
        candidates = connected_components(candidate_links).toDF(
            "doc_id", "neighbourhood"
        )
        candidates = stored(
            candidates.join(
                crowded_docs.withColumn("crowded", F.lit(True)), "doc_id", "full"
            )
        )
        shingled = stored(_shingle_candidates(texts, candidates, shingle_words))
        links = verify_links(
            shingled, Fraction(threshold).limit_denominator(10**6), block_shingles
        )
        components = connected_components(links.union(duplicate_links))
        return persist_result(
            signatures.join(broadcast_if_small(components), "doc_id", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    with interim_tables(docs.sparkSession) as persist_result:
        grouped = group_near_duplicates(docs, shingle_words, threshold).groupBy(
            "doc_id", "kept"
        )
        dropped_or_repeated = persist_result(
            grouped.count().where("NOT kept OR count > 1")
        )
    unique_docs = docs.join(
        broadcast_if_small(dropped_or_repeated.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = dropped_or_repeated.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.select(*map(identifier, docs.columns))
    repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    serialized_row = F.struct(*map(identifier, docs.columns)).cast("string")
    window = Window.partitionBy("doc_id", F.md5(text_or_empty())).orderBy(
        F.md5(serialized_row)
    )
    rank_col = unique_column_name("place", docs)
    deduplicated = repeated_docs.withColumn(
        rank_col, F.row_number().over(window)
    ).where(F.col(rank_col) == 1)
    return unique_docs.union(deduplicated.drop(rank_col)).select(
        *map(identifier, docs.columns)
    )


def find_later_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the ``doc_id`` of each text whose similarity to an earlier one reaches ``threshold``.

    ``docs`` must have a unique ``doc_id``, a ``text``, a ``kind`` within which texts are compared,
    and a ``place`` that orders them. Only direct matches count, not transitive ones.
    """
    shingles = _make_shingle_udf(shingle_words)(text_or_empty()).alias("shingles")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with interim_tables(docs.sparkSession) as persist_result:
        duplicates = group_near_duplicates(docs, shingle_words, threshold).where(
            "NOT kept"
        )
        members = duplicates.selectExpr(
            "explode(array(doc_id, component_id)) AS doc_id", "component_id"
        )
        shingled = stored(
            docs.join(broadcast_if_small(stored(members.distinct())), "doc_id")
            .withColumn("neighbourhood", F.xxhash64("component_id", "kind"))
            .select("doc_id", "place", "neighbourhood", shingles)
            .withColumn("n_shingles", F.size("shingles").cast("long"))
        )
        return persist_result(
            verify_later_duplicates(shingled, exact_threshold, block_shingles)
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct linkable shingle set, and links to it from its duplicates."""
    linkable = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicate_sets = stored(
        linkable.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    flagged = lookup_join(linkable, duplicate_sets, ["fingerprint"], "left")
    representatives = flagged.where("original IS NULL").union(
        flagged.where("original = doc_id").distinct()
    )
    return representatives, flagged.where("original != doc_id").selectExpr(
        "doc_id AS a", "original AS b"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    return hash_windows(
        Words(pc.ascii_lower(texts)).hashes(), shingle_words, pad_short=True
    ).distinct()


def _compute_signatures(
    batch: pa.RecordBatch, shingle_words: int, forest: LSHForest
) -> pa.RecordBatch:
    shingle_sets = _shingle_sets(batch["text"], shingle_words)
    digests = [
        hashlib.blake2b(shingles, digest_size=16).digest()
        for shingles in shingle_sets.sequences()
    ]
    columns = {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_sets.lengths,
        "fingerprint": digests,
    }
    return pa.record_batch(columns | forest.signatures(shingle_sets))


def _make_shingle_udf(shingle_words: int) -> Callable[[Column], Column]:
    def compute_shingles(texts: pa.Array) -> pa.ListArray:
        shingle_sets = _shingle_sets(texts, shingle_words)
        return Ragged(
            shingle_sets.values.view("int64"), shingle_sets.offsets
        ).to_arrow()

    return make_arrow_udf(compute_shingles, "array<long>")


def _shingle_candidates(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute shingles for the candidate documents, filtering out all other texts first."""
    return (
        texts.join(broadcast_if_small(candidates), "doc_id")
        .where(F.col("text").rlike(WORD))
        .distinct()
        .select(
            *candidates.columns,
            _make_shingle_udf(shingle_words)(F.col("text")).alias("shingles"),
        )
        .withColumn("n_shingles", F.size("shingles").cast("long"))
    )
