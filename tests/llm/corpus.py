"""Synthetic test documents, including edge cases, and simple tokenization helpers."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiotnrslk")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters) + "w"
        for _ in range(length)
    ]


def generate_text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "It's   the\tcat's  \n\n \r\n pyjamas, they'll   say.  ",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ Straße ǅ ﬁn",
    "no\u00a0break \u00a0 \u2003wide\u3000 \u0085next \u2028line \x1c\x1f \x00nul",
    "漢字とかな 한글 🙂🙂 👩‍👩‍👧 १२३ ½ 12345",
    "<|startoftext|>a<|endoftext|> b <|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 4_001 + " " + "ab" * 2_000 + " " + "!" * 999 + " " * 777 + "end",
    "".join(generate_words(1, 4_000)),
    generate_text(2, 60_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    padded_rows = [
        (doc_id, text, None, *(source or [None]), None)
        for doc_id, text, *source in rows
    ]
    return create_df(spark, padded_rows, SCHEMA).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns for ``names``, common internal names, and a name that needs quoting."""
    default_names = [
        "key",
        "record",
        "words",
        "count",
        "original",
        "place",
        "odd.na me",
    ]
    return df.withColumns({name: F.lit("theirs") for name in [*default_names, *names]})


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def read_input_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_input_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in read_input_rows(data_dir)}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
