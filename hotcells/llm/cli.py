"""The corpus operators as jobs from Parquet to Parquet: ``python -m hotcells.llm <command>``.

An output folder appears complete or not at all, and one that exists is refused before any work.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hotcells.llm.boilerplate import Boilerplate
from hotcells.llm.byte_bpe import encode_bytes
from hotcells.llm.conversations import repair_conversations
from hotcells.llm.decontamination import drop_contaminated
from hotcells.llm.main_text import extract_main_text
from hotcells.llm.near_duplicates import drop_near_duplicates
from hotcells.llm.personal_data import mask_personal_data
from hotcells.llm.public_suffixes import read_suffix_rules
from hotcells.llm.quality import evaluate_quality
from hotcells.llm.repeated_passages import remove_repeated_passages
from hotcells.llm.spelling_variants import group_spelling_variants, word_occurrences
from hotcells.llm.tasks import prefer_small_batches
from hotcells.llm.token_counts import count_tokens
from hotcells.llm.token_store import write_token_store
from hotcells.llm.toxicity import fit_toxicity, score_toxicity
from hotcells.llm.url_filter import UrlRule, classify_urls, url_host
from hotcells.runtime import interim_tables, get_spark_session
from hotcells.sources.folders import Folder

Arguments = argparse.Namespace

# A command writes to the path that it is given, which becomes the output once it has succeeded.
Command = Callable[[SparkSession, Arguments, str], None]


def extract(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Turn web pages into documents: the article of each, with its host as the source."""
    pages = spark.read.parquet(args.pages)
    articles = extract_main_text(pages, Boilerplate(args.min_tokens, args.min_share))
    articles.withColumn("source", url_host(articles.url)).selectExpr(
        "page_id AS doc_id", "text", "source", "url", "bigint(length(text)) AS n_chars"
    ).write.parquet(draft)


def filter_urls(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Allow or block each page by rule, or by the (url, bad) outcomes of its host."""
    pages, outcomes = map(spark.read.parquet, (args.pages, args.outcomes))
    suffixes = read_suffix_rules(spark, args.suffixes) if args.suffixes else None
    rules = [UrlRule(*rule) for rule in args.rule]
    classify_urls(
        pages, outcomes, rules, args.max_bad_rate, suffixes=suffixes
    ).write.parquet(draft)


def quality(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Add each document's measures, its text without boilerplate lines, and whether to keep it."""
    evaluate_quality(spark.read.parquet(args.documents)).write.parquet(draft)


def deduplicate(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Keep one document of each group of near duplicates."""
    docs = spark.read.parquet(args.documents)
    drop_near_duplicates(docs, args.shingle_words, args.threshold).write.parquet(draft)


def passages(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Add each document's text without the passages that an earlier document has."""
    docs = spark.read.parquet(args.documents)
    remove_repeated_passages(docs, args.min_words).write.parquet(draft)


def decontaminate(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Drop the documents that contain an item of a benchmark."""
    docs, items = map(spark.read.parquet, (args.documents, args.benchmark))
    drop_contaminated(docs, items, args.shingle_words, args.threshold).write.parquet(
        draft
    )


def toxicity(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Learn from the labelled documents, and score all of them."""
    docs, labels = map(spark.read.parquet, (args.documents, args.labels))
    score_toxicity(docs, fit_toxicity(docs, labels)).write.parquet(draft)


def mask(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Put tags in the place of personal data. The unmasked text is not written."""
    masked = mask_personal_data(spark.read.parquet(args.documents))
    masked.withColumn("text", masked.masked_text).drop("masked_text").write.parquet(
        draft
    )


def spellings(spark: SparkSession, args: Arguments, draft: str) -> None:
    """List the words of the documents, each rare one with the frequent form one edit away."""
    occurrences = word_occurrences(spark.read.parquet(args.documents), args.min_length)
    variants = group_spelling_variants(
        occurrences, args.min_length, args.min_count, args.dominance
    )
    variants.write.parquet(draft)


def repair(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Write conversations with alternating roles as 'turns', and what that took as 'report'."""
    repairs = repair_conversations(spark.read.parquet(args.conversations))
    repairs.turns().write.parquet(f"{draft}/turns")
    repairs.report().write.parquet(f"{draft}/report")


def count(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Add each document's size in bytes and in the tokens of a tokenizer file."""
    count_tokens(spark.read.parquet(args.documents), args.tokenizer).write.parquet(
        draft
    )


def encode(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Add each document's token ids under a file of byte-level BPE ranks."""
    encode_bytes(spark.read.parquet(args.documents), args.ranks).write.parquet(draft)


def store(spark: SparkSession, args: Arguments, draft: str) -> None:
    """Write the token ids of all documents to a store with random access."""
    write_token_store(
        spark.read.parquet(args.documents), draft, args.tokenizer, args.end_id
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hotcells.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, inputs: str, **defaults: float) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = inspect.getdoc(run)
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(run=run)
        for path in [*inputs.split(), "output"]:
            command.add_argument(path)
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
        return command

    usual = Boilerplate()
    add(extract, "pages", min_tokens=usual.min_tokens, min_share=usual.min_share)
    urls = add(filter_urls, "pages outcomes", max_bad_rate=0.5)
    rule = ("allow|block", "HOST", "PATH")
    urls.add_argument("--rule", nargs=3, action="append", default=[], metavar=rule)
    urls.add_argument(
        "--suffixes", help="a file in the format of the public suffix list"
    )
    add(quality, "documents")
    add(deduplicate, "documents", shingle_words=5, threshold=0.8)
    add(passages, "documents", min_words=13)
    add(decontaminate, "documents benchmark", shingle_words=5, threshold=0.8)
    add(toxicity, "documents labels")
    add(mask, "documents")
    add(spellings, "documents", min_length=5, min_count=3, dominance=2)
    add(repair, "conversations")
    add(count, "documents tokenizer")
    add(encode, "documents ranks")
    add(store, "documents tokenizer").add_argument("--end-id", type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = get_spark_session(f"hotcells {args.run.__name__}")
    prefer_small_batches(spark)
    try:
        with Folder(spark, args.output).publishing() as draft, interim_tables(spark):
            args.run(spark, args, draft.path)
    except FileExistsError as refusal:
        print(f"hotcells: {refusal}", file=sys.stderr)
        return 1
    return 0
