"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns and update ``n_chars`` whenever ``text`` changes.

* The first stage drops null and empty texts, and the second drops duplicate rows; later stages pass
  such rows through. Near-duplicate removal keeps the lowest id. Empty input yields empty output.
* Texts are never truncated, regardless of length.
* Extra columns pass through unchanged, including nulls, regardless of name. If a name collides with
  one of the last stage's output columns, an underscore is appended to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.llm.byte_bpe import encode_and_decode
from hotcells.llm.decontamination import drop_contaminated
from hotcells.llm.frames import text_or_empty
from hotcells.llm.near_duplicates import drop_near_duplicates
from hotcells.llm.personal_data import mask_personal_data
from hotcells.llm.quality import evaluate_quality
from hotcells.llm.queries import BYTE_RANKS
from hotcells.llm.stages import resume_stages, run_stages
from hotcells.llm.tasks import prefer_small_batches
from hotcells.llm.vocabulary import vocabulary_path
from hotcells.operators.columns import unique_column_name
from hotcells.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate from the rest."""
    prefer_small_batches(spark)
    evaluated = evaluate_quality(
        _pack_operator_inputs(docs, "doc_id", "text", "source")
    )
    return _restore_original_rows(evaluated.where("kept"), F.col("clean_text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, including obfuscated forms, with placeholder tags. Null text stays null."""
    prefer_small_batches(spark)
    masked = mask_personal_data(_pack_operator_inputs(docs, "text"))
    return _restore_original_rows(
        masked, F.when(F.col("text").isNotNull(), F.col("masked_text"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a round-trip decoding check."""
    prefer_small_batches(spark)
    encoded = encode_and_decode(
        _pack_operator_inputs(docs, "text"), vocabulary_path(BYTE_RANKS)
    )
    token_cols = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "decodes_to_text": F.col("decoded") == text_or_empty().cast("binary"),
    }
    passthrough_cols = {
        (
            unique_column_name(name.lower(), docs)
            if name.lower() in token_cols
            else name
        ): encoded.original[name]
        for name in docs.columns
        if name.lower() != "text"
    }
    return encoded.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | token_cols).items()
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result as Parquet.

    If ``output`` is set, results are committed to that directory and a restart skips completed
    stages. Otherwise they are written to the shared directory and retained only while needed.
    """
    if output is None:
        return run_stages(spark, sf_dir, STAGES)
    return resume_stages(
        spark, sf_dir, STAGES, output, inputs=("documents", "benchmark")
    )


def _pack_operator_inputs(docs: DataFrame, *inputs: str) -> DataFrame:
    """Select ``inputs`` and pack the full row in a struct that operator output cannot overwrite."""
    return docs.select(*inputs, F.struct("*").alias("original"))


def _restore_original_rows(packed: DataFrame, text: Column) -> DataFrame:
    """Unpack the original rows, replacing ``text`` and recomputing ``n_chars``."""
    row = F.col("original").withField("text", text)
    return packed.select(
        row.withField("n_chars", F.length(text).cast("long")).alias("row")
    ).select("row.*")
