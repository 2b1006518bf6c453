"""Test the pipeline stages individually and end to end. The email address is synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from hotcells.llm.byte_bpe import decode_bytes
from hotcells.llm.queries import BYTE_RANKS
from hotcells.llm.vocabulary import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
)
from tests.samples import create_df

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages(spark, tmp_path, stored_tables):
    footer = "All rights are reserved"
    benchmark_text = generate_text(99, 30)
    clean_texts = [generate_text(seed, 200) for seed in range(12)]
    texts = [f"{text}\n{footer}" for text in clean_texts]
    texts += [
        None,
        "too short",
        "again and " * 50,
        clean_texts[0],
        f"{clean_texts[1]} nearly",
    ]
    texts += [
        f"{generate_text(20, 500)} {benchmark_text}",
        f"{generate_text(21, 50)} jo [at] example [dot] org",
    ]
    texts += [generate_text(22, 100)] * 30
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_df(spark, [(0, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = dict(enumerate(clean_texts)) | {
        18: f"{generate_text(21, 50)} [EMAIL]",
        19: generate_text(22, 100),
    }
    decoded = collect_by_doc_id(
        decode_bytes(result_df, vocabulary_path(BYTE_RANKS)), "decoded"
    )
    assert {doc_id: data.decode() for doc_id, data in decoded.items()} == expected
    assert collect_by_doc_id(result_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    assert all(collect_by_doc_id(result_df, "decodes_to_text").values())
    assert stored_tables() == 1


def test_restart_skips_completed_stages(spark, tmp_path, monkeypatch, stored_tables):
    def instrument_stage(name, stage):
        def wrapper(*args):
            calls.append(name)
            result_df = stage(*args)
            return (
                result_df.where("raise_error('stop') IS NULL")
                if len(calls) == 4
                else result_df
            )

        return name, wrapper

    calls = []
    input_dir = str(tmp_path)
    output_dir = tmp_path / "stages"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in STAGES.items()],
    )
    docs_df = documents(spark, [generate_text(seed // 2, 50) for seed in range(6)])
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, [(0, generate_text(1, 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")

    with pytest.raises(PySparkException, match="stop"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    assert len(list(output_dir.glob("[0-9_]*"))) == 3
    for _ in range(2):
        assert set(
            collect_by_doc_id(
                corpus_pipeline.run(spark, input_dir, str(output_dir)), "n_tokens"
            )
        ) == {0, 4}
    assert calls == [*list(STAGES)[:4], *list(STAGES)[3:]] and stored_tables() == 0

    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet", mode="append")
    with pytest.raises(FileExistsError, match="other inputs"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", 4),
        ("near_duplicates", len(EDGE_CASE_TEXTS) + 2),
        ("decontamination", len(EDGE_CASE_TEXTS) + 3),
        ("personal_data", len(EDGE_CASE_TEXTS) + 3),
        ("byte_bpe", len(EDGE_CASE_TEXTS) + 3),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, given, capsys, name, survivors
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(5, 40)),
        *[(77, generate_text(6, 40))] * 2,
    ]
    internal_cols = [
        "kept",
        "clean_text",
        "masked_text",
        "leaks",
        "row",
        "component_id",
        "decoded",
    ]
    output_cols = ["token_ids", "n_tokens", "decodes_to_text"]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), *internal_cols, *output_cols
    )
    result_df = STAGES[name](spark, docs_df, given)
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") <= 1
    passthrough_cols = [
        c + "_" * (name == "byte_bpe" and c in output_cols) for c in docs_df.columns[5:]
    ]
    assert [{row[c] for c in passthrough_cols} for row in result_df.collect()] == [
        {"theirs"}
    ] * survivors
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    assert STAGES[name](spark, documents(spark, []), given).collect() == []
