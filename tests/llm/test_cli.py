"""End-to-end tests for the corpus CLI. All texts, addresses and chat turns are synthetic."""

from __future__ import annotations

import pytest

from hotcells.llm.cli import main
from hotcells.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from hotcells.llm.token_store import read_documents
from hotcells.llm.vocabulary import vocabulary_path
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.samples import create_df


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def result(spark, at):
    """Return a function that runs a command and reads the output directory named after it."""

    def run_command(command, *args):
        assert main([command, *args, at(command)]) == 0
        return spark.read.parquet(at(command))

    return run_command


def test_pipeline_converts_pages_to_clean_documents(spark, at, result, stored_tables):
    article = generate_text(1, 50)
    benchmark_item = generate_text(2, 30)
    texts = [f"{article} jo [at] example [dot] org", article, benchmark_item]
    pages = [
        (n, "http://A.org/", f"<nav>Home</nav><main>{t}</main>")
        for n, t in enumerate(texts)
    ]
    create_df(spark, pages, "page_id long, url string, html string").write.parquet(
        at("pages")
    )
    create_df(spark, [(0, benchmark_item)], "item_id long, text string").write.parquet(
        at("items")
    )

    assert collect_by_doc_id(result("extract", at("pages")), "text") == dict(
        enumerate(texts)
    )
    assert set(collect_by_doc_id(result("deduplicate", at("extract")), "text")) == {
        0,
        2,
    }
    result("decontaminate", at("deduplicate"), at("items"))
    masked = result("mask", at("decontaminate"))
    assert masked.select("source", "text").collect() == [
        ("a.org", f"{article} [EMAIL]")
    ]
    assert "example" not in str(masked.collect())
    assert (
        collect_by_doc_id(result("quality", at("mask")), "kept") == {0: True}
        and stored_tables() == 0
    )


def test_spellings_passages_and_toxicity_commands(spark, at, result):
    documents(spark, ["colour colour color", "a colour colour"]).write.parquet(
        at("docs")
    )
    create_df(spark, [(0, 1), (1, 0)], "doc_id long, toxic int").write.parquet(
        at("labels")
    )
    variants = result("spellings", at("docs"), "--min-count", "1").select(
        "word", "root"
    )
    assert dict(variants.collect()) == {"colour": "colour", "color": "colour"}
    assert collect_by_doc_id(
        result("passages", at("docs"), "--min-words", "2"), "n_removed"
    ) == {0: 0, 1: 2}
    assert (
        result("toxicity", at("docs"), at("labels"))
        .where("score BETWEEN 0 AND 1")
        .count()
        == 2
    )


def test_count_store_and_encode_commands(spark, at, result):
    documents(spark, [generate_text(0, 9), None]).write.parquet(at("docs"))
    tokenizer_path, ranks_path = map(vocabulary_path, (WORD_TOKENIZER, BYTE_RANKS))
    counts = collect_by_doc_id(result("count", at("docs"), tokenizer_path), "n_tokens")
    assert (
        main(["store", at("docs"), tokenizer_path, at("store"), "--end-id", "1"]) == 0
    )
    assert collect_by_doc_id(read_documents(spark, at("store")), "n_tokens") == {
        0: counts[0] + 1,
        1: 1,
    }
    token_ids = collect_by_doc_id(result("encode", at("docs"), ranks_path), "token_ids")
    assert len(token_ids[0]) >= 9 and token_ids[1] == []


def test_filter_urls_applies_block_rule(spark, at, result):
    pages = [("http://a.org/ads/1", False), ("http://a.org/news", False)]
    create_df(spark, pages, "url string, bad boolean").write.parquet(at("pages"))
    verdicts = result(
        "filter-urls", "--rule", "block", "a.org", "/ads/", at("pages"), at("pages")
    )
    assert [row.verdict for row in verdicts.orderBy("url").collect()] == [
        "block",
        "allow",
    ]


def test_repair_writes_both_outputs_and_refuses_to_overwrite(spark, at, capsys):
    schema = "conv_id long, turn long, role string, text string"
    create_df(spark, [(1, 0, "user", "Hi.")], schema).write.parquet(at("chats"))
    assert [main(["repair", at("chats"), at("repaired")]) for _ in range(2)] == [0, 1]
    assert "already exists" in capsys.readouterr().err
    assert spark.read.parquet(at("repaired/report")).first().audit == "KI"
    assert spark.read.parquet(at("repaired/turns")).count() == 2


def test_failed_job_leaves_no_partial_output(spark, at, tmp_path):
    documents(spark, ["a"]).write.parquet(at("docs"))
    with pytest.raises(ValueError, match="threshold"):
        main(["deduplicate", at("docs"), at("unique"), "--threshold", "2"])
    assert [path.name for path in tmp_path.iterdir()] == ["docs"]
