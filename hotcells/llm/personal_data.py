"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, product, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from hotcells.llm.deobfuscation import (
    RewriteResult,
    Span,
    Transducer,
    source_span,
    spells_digits,
    standard_transducers,
)
from hotcells.llm.frames import text_or_empty
from hotcells.llm.tasks import make_arrow_udf, cache_per_worker

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
SPAN_FIELDS = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)

# Up to this many number words next to a spelled-out number may belong to the surrounding sentence.
MAX_TRIMMED_WORDS = 2


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


@dataclass(frozen=True)
class Detector:
    """A rule that detects the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    ``trigger`` is an RE2 prefilter: only texts that match it can contain a detection.
    """

    trigger: str
    pattern: regex.Pattern
    valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# (*SKIP) resumes the search after a run that failed to match. No match can start inside that run,
# and retrying from each of its characters would take quadratic time.
DETECTORS = {
    "email": Detector(
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": Detector(
        r"\.[0-9]+\.[0-9]", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip
    ),
    "card": Detector(
        r"[0-9](?:[ -]?[0-9]){13}", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    "phone": Detector(r"\+[0-9]", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(DETECTORS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``, an array of ``(kind, start, end, disguised)`` sorted by start and kind.

    Offsets are in code points of the original text, and the end is exclusive. The detectors run on
    the original text, and again after each step that normalises homoglyphs, spelled-out digits,
    obfuscated symbols and card number groups. Matches found only after normalisation are mapped
    back to the original offsets and marked ``disguised``. Adjacent number words are excluded from
    an identifier that is complete without them. A bare "at" counts only before an obfuscated dot or
    after a cue, as in "mail jo at example.com". Spans may overlap. Null or empty text yields no
    spans. No shuffle is required.
    """
    spark = docs.sparkSession
    get_transducers = cache_per_worker(spark, standard_transducers)

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_in_texts(texts, get_transducers()), pa.list_(SPAN_FIELDS)
        )

    return docs.withColumn(
        "personal_data", make_arrow_udf(find_spans, SPANS_TYPE)(text_or_empty())
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``masked_text``, replacing :func:`find_personal_data` spans with tags like ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Null text yields an empty string.
    """
    spark = docs.sparkSession
    get_transducers = cache_per_worker(spark, standard_transducers)

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _mask_text,
                texts.to_pylist(),
                _detect_in_texts(texts, get_transducers()),
            ),
            pa.string(),
        )

    return docs.withColumn(
        "masked_text", make_arrow_udf(mask_texts, "string")(text_or_empty())
    )


def _detect_in_texts(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> list[list[Finding]]:
    sources = texts.to_pylist()
    findings_by_row = [[] for _ in sources]
    for row, kind, match in _iter_detector_matches(texts):
        if DETECTORS[kind].valid(match[0]):
            findings_by_row[row].append(Finding(kind, *match.span()))
    variants = _apply_transducers(texts, transducers)
    for index, kind, match in _iter_detector_matches(
        pa.array([r[-1].text for _, r in variants], pa.string())
    ):
        row, rewrites = variants[index]
        start, end = source_span(rewrites, match.span())
        for rel_start, rel_end in _resolve_identifier_spans(
            kind, match[0], sources[row][start:end], transducers
        ):
            findings_by_row[row].append(
                Finding(kind, start + rel_start, start + rel_end, disguised=True)
            )
    return [_sort_and_deduplicate(findings) for findings in findings_by_row]


def _apply_transducers(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> list[tuple[int, list[RewriteResult]]]:
    """Return a row's index and its rewrites so far for each time a transducer changes that row."""
    current_texts = texts.to_pylist()
    history = {}
    variants = []
    for transducer in transducers:
        for row in _find_trigger_rows(
            pa.array(current_texts) if history else texts, transducer.trigger
        ):
            rewrite = transducer.apply(current_texts[row])
            if rewrite.written:
                history[row], current_texts[row] = [
                    *history.get(row, []),
                    rewrite,
                ], rewrite.text
                variants.append((row, history[row]))
    return variants


def _iter_detector_matches(texts: pa.Array) -> Iterator[tuple[int, str, regex.Match]]:
    for kind, detector in DETECTORS.items():
        for row in _find_trigger_rows(texts, detector.trigger):
            for match in detector.pattern.finditer(texts[row].as_py()):
                yield row, kind, match


def _resolve_identifier_spans(
    kind: str, matched_text: str, source: str, transducers: Sequence[Transducer]
) -> list[Span]:
    """Return identifier spans in ``source``, the original text of the normalised ``matched_text``.

    Leading and trailing number words may belong to the surrounding sentence. All of them are
    trimmed if the remainder is valid; otherwise as few as necessary are trimmed.
    """
    detector = DETECTORS[kind]
    words = list(regex.finditer(r"\S+", source))
    n_leading, n_trailing = (
        len(list(takewhile(spells_digits, (word[0] for word in ordered_words))))
        for ordered_words in (words, reversed(words))
    )
    if not n_leading and not n_trailing:
        return [(0, len(source))] if detector.valid(matched_text) else []

    def find_trimmed_spans(trim_left: int, trim_right: int) -> list[Span]:
        if trim_left + trim_right >= len(words):
            return []
        start = words[trim_left].start()
        text, rewrites = source[start : words[-1 - trim_right].end()], []
        for transducer in transducers:
            rewrites.append(transducer.apply(text))
            text = rewrites[-1].text
        valid_matches = (
            match
            for match in detector.pattern.finditer(text)
            if detector.valid(match[0])
        )
        spans = (source_span(rewrites, match.span()) for match in valid_matches)
        return [(start + rel_start, start + rel_end) for rel_start, rel_end in spans]

    if spans := find_trimmed_spans(n_leading, n_trailing):
        return spans
    trim_options = (
        {*range(min(count, MAX_TRIMMED_WORDS + 1)), count}
        for count in (n_leading, n_trailing)
    )
    for _, same_size_trims in groupby(sorted(product(*trim_options), key=sum), key=sum):
        if spans := [
            span for trim in same_size_trims for span in find_trimmed_spans(*trim)
        ]:
            return spans
    return []


def _sort_and_deduplicate(findings: list[Finding]) -> list[Finding]:
    """Sort by start and kind, dropping obfuscated findings contained in another of the same kind."""
    deduplicated, max_end_by_kind = [], {}
    for finding in sorted(findings, key=lambda f: (f.start, -f.end, f.disguised)):
        if not finding.disguised or finding.end > max_end_by_kind.get(finding.kind, 0):
            deduplicated.append(finding)
        max_end_by_kind[finding.kind] = max(
            finding.end, max_end_by_kind.get(finding.kind, 0)
        )
    return sorted(deduplicated, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _find_trigger_rows(texts: pa.Array, trigger: str) -> list[int]:
    return np.flatnonzero(pc.match_substring_regex(texts, trigger)).tolist()


def _mask_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
