"""Helpers for adding result columns to a document DataFrame, regardless of its other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.operators.columns import unique_column_name, with_expensive_columns
from hotcells.operators.lookup import lookup_join

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, rf"[\x09-\x0D][{SPACE}]*| [{SPACE}]+", " "))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def row_key(*extra_cols: str) -> Column:
    """Build a key of id and content hash that distinguishes rows with null or duplicate ids."""
    content_hash = F.xxhash64(text_or_empty(), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The struct is computed once, even if several downstream filters reference its fields.
    """
    temp_col = unique_column_name("record", df)
    struct_df = with_expensive_columns(df, **{temp_col: struct_col})
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_findings(docs: DataFrame, key: Column, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``findings``, which must have at most one row per ``key``.

    The join checks the size of ``findings``, so materialise it first. If it is small, no text is
    shuffled; otherwise hot keys are spread across tasks.
    """
    key_col = unique_column_name("key", docs)
    keyed_docs = docs.withColumn(key_col, key).drop(*findings.drop("key").columns)
    return lookup_join(
        keyed_docs, findings.withColumnRenamed("key", key_col), [key_col], "left"
    ).drop(key_col)
