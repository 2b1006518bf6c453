"""Derive web page labels from the labelled documents extracted from those pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.llm.frames import text_or_empty
from hotcells.operators.columns import with_expensive_columns
from hotcells.operators.lookup import broadcast_if_small, lookup_join
from hotcells.runtime import stored

MARKUP = r"<h1>[^<]*</h1>|<[^<>]*>|&#?\w+;"

# Whitespace and HTML-escaped characters, which may differ between a page and its extracted text.
IGNORED_CHARS = " \t\n\r&<>\"'"


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(url, bad)`` for each page whose article matches the text of a labelled document.

    Page and document ids are independent, so the join key is a content fingerprint. A page is bad
    if any matching document is labelled toxic or low quality. Null labels, empty texts and pages
    without an ``<article>`` produce no rows.
    """
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = stored(
        labels.groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
        .where("bad IS NOT NULL")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    content_labels = stored(
        labelled_docs.groupBy(_fingerprint(text_or_empty()).alias("content")).agg(
            F.max("bad").alias("bad")
        )
    )
    after_start_tag = F.split_part("html", F.lit("<article>"), F.lit(2))
    article_text = F.regexp_replace(
        F.substring_index(after_start_tag, "</article>", 1), MARKUP, ""
    )
    articles = with_expensive_columns(
        pages.select("url", "html"), content=_fingerprint(article_text)
    ).drop("html")
    non_empty_content = content_labels.where(
        F.col("content") != _fingerprint(F.lit(""))
    )
    return lookup_join(articles, non_empty_content, ["content"]).select("url", "bad")


def _fingerprint(text: Column) -> Column:
    for character in IGNORED_CHARS:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.md5(text))
