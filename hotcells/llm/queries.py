"""Queries that run each text operator over a full table and return one summary row per record.

The data directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and
``pages``. Vocabulary files are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.llm.byte_bpe import encode_and_decode
from hotcells.llm.decontamination import find_leaks
from hotcells.llm.frames import normalise_whitespace
from hotcells.llm.main_text import extract_main_text
from hotcells.llm.near_duplicates import group_near_duplicates
from hotcells.llm.page_outcomes import label_pages
from hotcells.llm.personal_data import KINDS, find_personal_data
from hotcells.llm.quality import evaluate_quality
from hotcells.llm.repeated_passages import remove_repeated_passages
from hotcells.llm.tasks import make_arrow_udf, prefer_small_batches
from hotcells.llm.token_counts import count_tokens
from hotcells.llm.token_store import read_documents, write_token_store
from hotcells.llm.toxicity import fit_toxicity, score_toxicity
from hotcells.llm.url_filter import UrlRule, classify_urls
from hotcells.llm.vocabulary import vocabulary_path
from hotcells.llm.words import Ragged
from hotcells.runtime import create_scratch_folder
from hotcells.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

CONTEXT_TOKENS = 2048
END_ID = 1
FOLDS = 5

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), vocabulary_path(WORD_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, per-source boilerplate counts, and whether it is kept."""
    return evaluate_quality(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "n_removed_words",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words), 2)),
        lambda i: array_to_string(words[i:i + 1], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the labels of its host's pages."""
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    page_labels = label_pages(pages, _read_documents(spark, data_dir), labels)
    classified_df = classify_urls(
        pages.select("page_id", "url"), page_labels, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched items and maximum containment."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.containment), 0D) AS containment",
        "array_join(leaks.item_id, ',') AS items",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarize each document."""
    path = f"{create_scratch_folder(spark)}/tokens"
    write_token_store(
        _read_documents(spark, data_dir), path, vocabulary_path(WORD_TOKENIZER), END_ID
    )
    documents = read_documents(spark, path)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents and hash the remaining text."""
    cleaned_df = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=13
    )
    digest = F.sha2(normalise_whitespace(F.col("kept_text")), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), judged AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    ids_sha256 = make_arrow_udf(_ids_sha256, "string")(F.col("token_ids"))
    return encode_and_decode(
        _read_documents(spark, data_dir), vocabulary_path(BYTE_RANKS)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256.alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the unobfuscated ones."""
    all_spans = F.col("personal_data")
    plain_spans = F.filter(all_spans, lambda span: ~span["disguised"])

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (F.size(all_spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with counts of words dropped as repeats or for other reasons."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_repeated_words",
        "n_other_words",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    prefer_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def _ids_sha256(lists: pa.ListArray) -> pa.Array:
    """Return the SHA-256 digest of each id list, encoded as little-endian uint32 values."""
    sequences = Ragged.from_arrow(lists).sequences()
    return pa.array(
        [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in sequences]
    )
