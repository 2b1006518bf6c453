"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from hotcells.llm import queries
from hotcells.llm.deobfuscation import DIGIT_WORDS, standard_transducers
from hotcells.llm.personal_data import KINDS, find_personal_data, mask_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_input_texts,
    add_conflicting_columns,
    create_documents_df,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_PII_CASES = [
    ("email", "jane [at] example [dot] org"),
    ("email", "jane(AT)example(.)org"),
    ("email", "jo  [at]  example [dot] org"),
    ("email", "jo\t(  at )\n example  dot\torg"),
    ("email", "jane dot doe at mail dot example dot org"),
    ("email", "jane @ example.org"),
    ("email", "j\u0430ne\uff20ex\u200bample\uff0e\u043erg"),
    ("email", "ana arroba example punto org"),
    ("email", "jean (arobase) example [point] org"),
    ("ip", "eins neun zwei Punkt null Punkt zwei Punkt FÜNF"),
    ("card", "quatre un un un 1111 1111 un-un-un, un"),
    ("phone", "+uno cinco cinco cinco 555 cero uno dos tres"),
    ("ip", "10[.]0[.]0[.]17"),
    ("ip", "one nine two dot zero dot two dot Seven"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111-1111-𝟏𝟏𝟏one"),
    ("phone", "plus one, five five five-five five five zero one two three"),
    ("phone", "+١ ٥٥٥ ٥٥٥ ٠١٢٣"),
    ("email", "jo_at_example_dot_com"),
    ("email", "jo -at- example -dot- com"),
    ("email", "jo-AT-my-example-DOT-org"),
    ("email", "jo&#64;example&#x2E;com"),
    ("email", "jo%40example.com"),
    ("email", "jo @ example . com"),
    ("phone", "plus one five five five five five five oh one two three"),
    ("phone", "plus one Triple five double 5 five oh-oh two oh"),
    ("phone", "+1 555 555 O123"),
    ("ip", "1O.0.0.l7"),
    ("card", "41l1 11I1 1111 1111"),
    ("card", "4111.1111.1111.1111"),
    ("card", "4111 / 1111 / 1111 / 1111"),
    ("card", "4111 dot 1111 dot 1111 dot 111１"),
]


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_digits = [
        2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))
    ]
    return {
        "email": lambda: True,
        "ip": lambda: max(map(int, match.split("."))) <= 255,
        "card": lambda: 14 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0,
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_unobfuscated_spans_in_random_text_match_reference(spark):
    parts = [
        *"@@...  --+()_aZ%é🙂\n٣",
        "0",
        "12",
        "255",
        "256",
        "007",
        "a.b",
        "+1 555",
        "5550123",
    ]
    parts += ["4111111111111111", "4111 1111 1111 1111", "1.2.3.4", "a@b.c_d@e.f"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(3_000)]
    spans_by_doc_id = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "personal_data"
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc_id[doc_id] if not span.disguised
        ] == reference_pii_spans(text)


def test_spans_in_input_documents_match_reference(spark, given):
    expected = []
    for doc_id, text in read_input_texts(given).items():
        spans = reference_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert sorted(queries.personal_data_spans(spark, given).collect()) == sorted(
        expected
    )


def test_obfuscated_spans_map_to_source_offsets(spark):
    prefix = "🙂 Ｘ\u200b\u200b two [dot] écrit: "
    suffix = "\u200b; a@b.org"
    docs_df = documents(
        spark, (prefix + obfuscated + suffix for _, obfuscated in OBFUSCATED_PII_CASES)
    )
    rows = mask_personal_data(find_personal_data(docs_df)).orderBy("doc_id").collect()
    for row, (kind, obfuscated) in zip(rows, OBFUSCATED_PII_CASES, strict=True):
        actual = [
            (s.kind, row.text[s.start : s.end], s.disguised) for s in row.personal_data
        ]
        assert actual == [(kind, obfuscated, True), ("email", "a@b.org", False)]
        assert row.masked_text == f"{prefix}[{kind.upper()}]\u200b; [EMAIL]"


def test_no_false_positives_in_ordinary_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Look at example.org at noon.Then",
        "someone gave one or two, often",
    ]
    texts += ["Look at the dot on the map", "They met at one point or another"]
    texts += [
        "@" + "a" * 500_000,
        "1.2.3 " + "7" * 500_000,
        "1.2.3." + "9" * 5_000,
        "1 " * 200_000,
    ]
    texts += [
        "a dot b" + " " * 500_000 + "c",
        "one " * 20_000,
        "a-at-" * 50_000 + " _dot_",
    ]
    texts += [
        "see stay-at-home.org",
        "Oh, a double six",
        "in 2015/2016/2017/2018, 10l of oil",
    ]
    texts += ["they met at noon . net gains rose", "4111.1111.1111.1112"]
    masked = collect_by_doc_id(
        mask_personal_data(documents(spark, texts)), "masked_text"
    )
    assert masked == {doc_id: text or "" for doc_id, text in enumerate(texts)}


def test_bare_at_with_plain_domain_requires_email_context(spark):
    positive_cases = {
        "Write to jo at example.com.": "Write to [EMAIL].",
        "E-mail: jo.doe  AT  mail.example.org, please": "E-mail: [EMAIL], please",
        "contact me at jo at example.com today": "contact me at [EMAIL] today",
        "my email address is ｊｏ at example.com": "my email address is [EMAIL]",
        "mail Jo at jo.doe@example.com": "mail Jo at [EMAIL]",
    }
    negative_cases = [
        "Contact us at example.com",
        "the contact form at example.com",
        "jo at example.com",
    ]
    negative_cases += [
        "contact sales at www.example.com",
        "contact sales at example.com/shop",
    ]
    negative_cases += [
        "blackmail cases at example.com",
        "mail x at " + "ab." * 100_000 + "cd/",
    ]
    masked = collect_by_doc_id(
        mask_personal_data(documents(spark, [*positive_cases, *negative_cases])),
        "masked_text",
    )
    assert masked == dict(enumerate([*positive_cases.values(), *negative_cases]))


def test_french_article_after_number_is_not_parsed_as_digit(spark):
    texts = [
        "au +1 555 555 0123 un soir ou deux",
        "la 4111 1111 1111 111１ un soir ou deux",
    ]
    masked = collect_by_doc_id(
        mask_personal_data(documents(spark, texts)), "masked_text"
    )
    assert masked == {0: "au [PHONE] un soir ou deux", 1: "la [CARD] un soir ou deux"}


def test_masks_identifier_but_not_adjacent_number_words(spark):
    cases = {
        "card ４１１１ １１１１ １１１１ １１１１ two days ago": "card [CARD] two days ago",
        "four one one one 1111 1111 1111 one more thing": "[CARD] one more thing",
        "call +1 555 555 0123 two times": "call [PHONE] two times",
        "plus 1 555 555 0123. Two (or three) times": "[PHONE]. Two (or three) times",
        "no one two@example.org knows": "no one [EMAIL] knows",
        "４111111111111111 two ４111111111111111": "[CARD] two [CARD]",
    }
    masked = collect_by_doc_id(
        mask_personal_data(documents(spark, cases)), "masked_text"
    )
    assert masked == dict(enumerate(cases.values()))


def test_detects_card_number_next_to_other_digits(spark):
    cases = {
        "4111 1111 1111 1111 12/25": "[CARD] 12/25",
        "card 2 4111-1111-1111-1111 123": "card 2 [CARD] 123",
        "4111 1111 1111 1111 5555 5555 5555 4444": "[CARD] [CARD]",
        "call +1 555 555 0123 oh well": "call [PHONE] oh well",
    }
    masked = collect_by_doc_id(
        mask_personal_data(documents(spark, cases)), "masked_text"
    )
    assert masked == dict(enumerate(cases.values()))


def obfuscated_number_sentences(rng):
    """Return a PII kind and ``(raw, normalized)`` tokens for a synthetic number with noise words."""
    kind = rng.choice(["card", "phone"])
    digit_words = rng.choice(DIGIT_WORDS[:3])
    digits = ""
    while not is_valid(kind, digits):
        digits = "".join(rng.choices("0123456789", k=16 if kind == "card" else 11))
    word_weight = rng.choice([0, 1, 8])
    digit_forms = (
        ([digit, chr(0xFF10 + int(digit)), digit_words[int(digit)]], digit)
        for digit in digits
    )
    digit_tokens = [
        (rng.choices(forms, [1, 1, word_weight])[0], normalized)
        for forms, normalized in digit_forms
    ]
    sign = [("plus", "+")] * (kind == "phone")
    noise_tokens = list(zip(digit_words, "0123456789"))
    prefix, suffix = (rng.choices(noise_tokens, k=rng.randint(0, 2)) for _ in range(2))
    return kind, [*prefix, *sign, *digit_tokens, *suffix]


def reference_masking(kind, tokens):
    """Mask by brute force: trim number words from each end and validate the normalized tokens."""
    count = len(tokens)
    is_digit_word = [
        raw.isalpha() and normalized.isdigit() for raw, normalized in tokens
    ]
    leading, trailing = (
        [*flags, False].index(False) for flags in (is_digit_word, is_digit_word[::-1])
    )
    valid_trims = []
    for left, right in product(range(leading + 1), range(trailing + 1)):
        normalized = "".join(
            normalized for _, normalized in tokens[left : count - right]
        )
        is_allowed = (left <= 2 or left == leading) and (
            right <= 2 or right == trailing
        )
        if (
            is_allowed
            and re.fullmatch(PATTERNS[kind], normalized)
            and is_valid(kind, normalized)
        ):
            valid_trims.append((left, right))
    minimal_trims = [
        trim for trim in valid_trims if sum(trim) == min(map(sum, valid_trims))
    ]
    left, right = (
        (leading, trailing)
        if (leading, trailing) in valid_trims
        else map(min, zip(*minimal_trims))
    )
    raw_tokens = [raw for raw, _ in tokens]
    return " ".join(
        [*raw_tokens[:left], f"[{kind.upper()}]", *raw_tokens[count - right :]]
    )


def test_obfuscated_numbers_among_number_words_match_reference(spark):
    rng = random.Random(1)
    cases = [obfuscated_number_sentences(rng) for _ in range(2_000)]
    texts = [f"See {' '.join(raw for raw, _ in tokens)} days" for _, tokens in cases]
    spans_by_doc_id = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "personal_data"
    )
    for doc_id, (text, (kind, tokens)) in enumerate(zip(texts, cases, strict=True)):
        spans = [span for span in spans_by_doc_id[doc_id] if span.kind == kind]
        start = min(span.start for span in spans)
        end = max(span.end for span in spans)
        masked = f"{text[:start]}[{kind.upper()}]{text[end:]}"
        assert masked == f"See {reference_masking(kind, tokens)} days"


def test_overlapping_spans_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(None, "to jo dot x@10.0.0.1.org!")] * 2)
    masked_df = mask_personal_data(add_conflicting_columns(docs_df, "masked_text"))
    assert (
        masked_df.select("masked_text", "key").collect()
        == [("to [EMAIL]!", "theirs")] * 2
    )
    assert find_personal_data(documents(spark, [])).collect() == []


@pytest.mark.parametrize("transducer", standard_transducers())
@settings(deadline=None)
@for_all(
    parts=st.lists(
        st.sampled_from(["x", " ", "\u200b", "ａ", "one", " dot ", "[at]", "-"])
    )
)
def test_source_offsets_are_monotonic_and_exact_for_unchanged_characters(
    transducer, parts
):
    text = "".join(parts)
    rewritten = transducer.apply(text)
    source_spans = [
        rewritten.source_span((i, i + 1)) for i in range(len(rewritten.text))
    ]
    offsets = [offset for span in source_spans for offset in span]
    assert offsets == sorted(offsets)
    unchanged_offsets = [
        start
        for (start, _), output_char in zip(source_spans, rewritten.text)
        if output_char == "x"
    ]
    assert unchanged_offsets == [i for i, char in enumerate(text) if char == "x"]
