"""Transducers that deobfuscate identifiers and track offsets into the original text."""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

# Maps Cyrillic and Greek letters and some punctuation to their ASCII homoglyphs.
HOMOGLYPH_MAP = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw", strict=True)),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ", strict=True)),
    **dict(zip("αικνορτυχ", "aikvoptux", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。", "-----.", strict=True)),
}

# The words for the digits 0 to 9 in English, German, Spanish and French.
DIGIT_WORDS = (
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"),
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
)

# The French article, which counts as a digit only next to another digit word.
INDEFINITE_ARTICLE = "un"

DIGIT_NAMES = frozenset(name for language in DIGIT_WORDS for name in language)

# Spoken English shorthand: a word for zero, and the words that repeat the next digit.
SPOKEN_ZERO, REPEATERS = "oh", {"double": 2, "triple": 3}
NUMBER_WORDS = DIGIT_NAMES | {SPOKEN_ZERO, *REPEATERS}

# Maps ASCII letters to the digits they resemble.
DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")

# Bracketed forms of "@" and ".", and the symbol names that match without brackets.
_BRACKETED = r"[\[({{<]\s*(?:{})\s*[\])}}>]"
_AT_IN_BRACKETS, _AT_NAMES = (
    _BRACKETED.format("at|arroba|arobase|@"),
    "(?:arroba|arobase)",
)
_DOT_IN_BRACKETS, _DOT_NAMES = (
    _BRACKETED.format(r"dot|punkt|punto|point|\."),
    "(?:dot|punkt|punto)",
)

# HTML and URL escapes of the same symbols, and a spaced dot before an unambiguous top-level domain.
_AT_ESCAPED, _DOT_ESCAPED = "&#0*64;|&#x0*40;|&commat;|%40", "&#0*46;|&#x0*2e;|&period;"
_SPACED_DOT, _ENDINGS = r" \. ", r"(?:com|edu|gov|org)\b"

# A full run of whitespace. Matching only from the start of the run keeps the scan linear.
_WHITESPACE_RUN = r"(?<!\s)\s++"

# Phrases that introduce an email address, and common words after them that are not mailbox names.
_MAIL_CUES = r"(?:e-?mail|mail|contact|write to)(?: address)?(?: is| to| (?:me|us)(?: at| on)?)?:?"
_MAILBOX_STOPWORDS = (
    "me us you him her them it is was to address addresses account details form info list page"
    " server someone support"
).split()
_CUED_MAILBOX = re.compile(
    rf"\b{_MAIL_CUES}\s+(?!(?:{'|'.join(_MAILBOX_STOPWORDS)})\Z)[a-z0-9._%+-]+\Z",
    re.IGNORECASE,
)

# Lookback window before "at", large enough for a cue and a mailbox name (at most 64 characters).
_CUE_WINDOW_CHARS = 120

Span = tuple[int, int]


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output text, with the rewritten spans and the input spans they replace."""

    text: str
    written: list[Span]
    replaced: list[Span]

    def source_span(self, span: Span) -> Span:
        """Map a non-empty output span back to its input span."""
        return self._origin(span[0])[0], self._origin(span[1] - 1)[1]

    def _origin(self, position: int) -> Span:
        edit_idx = bisect_right(self.written, position, key=lambda span: span[0]) - 1
        if edit_idx >= 0:
            if position < self.written[edit_idx][1]:
                return self.replaced[edit_idx]
            position += self.replaced[edit_idx][1] - self.written[edit_idx][1]
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites text by replacing each match of ``pattern`` with the result of ``output``.

    ``trigger`` is an RE2 pattern that matches every text that ``pattern`` matches. Prefiltering a
    batch with it is much faster than scanning the batch with ``pattern``.
    """

    trigger: str
    pattern: re.Pattern[str]
    output: Callable[[re.Match[str]], str]

    def apply(self, text: str) -> RewriteResult:
        written, replaced, shift = [], [], 0

        def rewrite(match: re.Match[str]) -> str:
            nonlocal shift
            output, start = self.output(match), match.start() + shift
            if output != match[0]:
                written.append((start, start + len(output)))
                replaced.append(match.span())
                shift += len(output) - len(match[0])
            return output

        return RewriteResult(self.pattern.sub(rewrite, text), written, replaced)


def source_span(rewrites: Sequence[RewriteResult], span: Span) -> Span:
    """Map a span of the final output back through successive rewrites to the original input."""
    for rewrite in reversed(rewrites):
        span = rewrite.source_span(span)
    return span


def spells_digits(word: str) -> bool:
    """Return whether a word is one or more hyphenated ``NUMBER_WORDS``, ignoring punctuation."""
    return NUMBER_WORDS.issuperset(word.strip(",.()-").lower().split("-"))


def standard_transducers() -> list[Transducer]:
    """Return the standard transducers in the order they are applied."""
    digit_transducers = [
        build_digit_homoglyph_transducer(),
        build_spoken_shorthand_transducer(),
        build_digit_word_transducer(),
    ]
    return [
        build_homoglyph_transducer(),
        *digit_transducers,
        build_symbol_word_transducer(),
        build_card_number_transducer(),
    ]


def build_homoglyph_transducer() -> Transducer:
    """Build a transducer that maps homoglyphs, wide or styled forms and Unicode digits to ASCII.

    Invisible format characters are removed.
    """
    ascii_map = {}
    for character in map(chr, range(128, sys.maxunicode + 1)):
        category = unicodedata.category(character)
        if category == "Cf":
            ascii_map[character] = ""
        elif category == "Nd":
            ascii_map[character] = str(unicodedata.digit(character))
        elif category != "Cn":
            normalised = unicodedata.normalize("NFKC", character)
            if len(normalised) == 1 and normalised.isascii():
                ascii_map[character] = normalised
    ascii_map |= HOMOGLYPH_MAP
    return Transducer(
        f"[{''.join(ascii_map)}]",
        re.compile(r"[^\x00-\x7f]"),
        lambda m: ascii_map.get(m[0], m[0]),
    )


def build_digit_homoglyph_transducer() -> Transducer:
    """Build a transducer that applies ``DIGIT_HOMOGLYPHS`` to words of at least 50% digits."""

    def replace_homoglyphs(match: re.Match[str]) -> str:
        is_number = 2 * sum(map(str.isdigit, match[0])) >= len(match[0])
        return match[0].translate(DIGIT_HOMOGLYPHS) if is_number else match[0]

    return Transducer(
        "[0-9][OoIl]|[OoIl][0-9]", re.compile(r"\b[0-9OoIl]++\b"), replace_homoglyphs
    )


def build_spoken_shorthand_transducer() -> Transducer:
    """Build a transducer that expands shorthand such as "double seven", and "oh" after a digit."""
    digits = ("[0-9]", *DIGIT_WORDS[0], SPOKEN_ZERO)
    after_digit = "|".join(rf"(?<={digit}[ -])" for digit in digits)
    repeated = rf"({'|'.join(REPEATERS)})[ -]({'|'.join(digits)})"

    def expand_shorthand(match: re.Match[str]) -> str:
        digit = (match[2] or match[0]).lower()
        repeat_count = REPEATERS[match[1].lower()] if match[1] else 1
        return " ".join(["zero" if digit == SPOKEN_ZERO else digit] * repeat_count)

    return Transducer(
        rf"(?i)\b(?:{SPOKEN_ZERO}|{'|'.join(REPEATERS)})\b",
        re.compile(
            rf"\b(?:{repeated}|(?:{after_digit}){SPOKEN_ZERO})\b",
            re.IGNORECASE | re.ASCII,
        ),
        expand_shorthand,
    )


def build_digit_word_transducer() -> Transducer:
    """Build a transducer that converts ``DIGIT_WORDS`` to digits and joins consecutive ones."""
    names = sorted(DIGIT_NAMES)
    start = "(?<![a-zà-öø-ÿ])"
    end = "(?![a-zà-öø-ÿ])"
    separators = (" ", ", ", "-")
    before_digit = f"(?:{'|'.join(separators)})(?=(?:{'|'.join(names)}){end})"
    not_after_digit = "".join(
        f"(?<!{start}{name}{sep})" for name in names for sep in separators
    )
    standalone_article = (
        f"(?={INDEFINITE_ARTICLE}{end}(?!{before_digit})){not_after_digit}"
    )
    digit_groups = "|".join(
        f"({'|'.join(spellings)})" for spellings in zip(*DIGIT_WORDS, strict=True)
    )
    trigger_words = "|".join(name for name in names if name != INDEFINITE_ARTICLE)
    return Transducer(
        rf"(?i)(?:^|(?-i:[^A-Za-z]))(?:{trigger_words})(?:$|(?-i:[^A-Za-z]))",
        re.compile(
            f"{start}(?!{standalone_article})(?:{digit_groups}){end}(?:{before_digit})?",
            re.IGNORECASE,
        ),
        lambda match: str(match.lastindex - 1),
    )


def build_symbol_word_transducer() -> Transducer:
    """Build a transducer that restores obfuscated "@", "." and "+" symbols.

    Handles forms such as ``[at]``, ``(dot)``, `` dot `` and ``plus`` before a digit.

    Common words need more context: "point" matches only in brackets, and a bare "at" only before
    a domain that has an obfuscated dot and does not start with an article. Before an unobfuscated
    domain, "at" requires a cue such as "mail" or "write to" before the mailbox name. ``-at-`` and
    ``_at_`` always require an obfuscated dot.
    """
    symbols = {"at": "@", "dot": ".", "plus": "+"}
    at = rf"(?:(?:{_WHITESPACE_RUN})?{_AT_IN_BRACKETS}\s*|{_WHITESPACE_RUN}{_AT_NAMES}\s+|{_AT_ESCAPED})"
    dot = (
        rf"(?:(?:{_WHITESPACE_RUN})?(?:{_DOT_IN_BRACKETS}|-dot-|_dot_)\s*|{_WHITESPACE_RUN}{_DOT_NAMES}\s+"
        rf"|{_DOT_ESCAPED}|{_SPACED_DOT}(?={_ENDINGS}))"
    )
    delimited_at = (
        rf"(?:{_WHITESPACE_RUN})?(?:-at-|_at_)\s*+(?=[a-z0-9.-]{{1,63}}?{dot})"
    )
    bare_at = rf"{_WHITESPACE_RUN}at\s++(?!(?:the|a|this|that)\s)(?=[a-z0-9.-]++{dot})"
    spaced_at = rf"{_WHITESPACE_RUN}@\s++(?=[a-z][a-z0-9-]*+(?:\.[a-z]|{dot}))"
    plain_domain = r"(?!www\.)(?>(?:[a-z0-9-]++\.)+[a-z]{2,})(?![a-z0-9._%+-]*+[@/])"
    pattern = (
        rf"(?P<at>{at}|{delimited_at}|{bare_at}|{spaced_at})|(?P<dot>{dot})"
        rf"|(?P<plus>\bplus\s++(?=[0-9]))|{_WHITESPACE_RUN}at\s++(?={plain_domain})"
    )

    def restore_symbol(match: re.Match[str]) -> str:
        if match.lastgroup:
            return symbols[match.lastgroup]
        cue_window = (max(match.start() - _CUE_WINDOW_CHARS, 0), match.start())
        return "@" if _CUED_MAILBOX.search(match.string, *cue_window) else match[0]

    return Transducer(
        rf"(?i){_AT_IN_BRACKETS}|{_DOT_IN_BRACKETS}|\s(?:@|{_AT_NAMES}|{_DOT_NAMES})\s|plus\s+\d"
        rf"|\sat\s+[a-z0-9-]+\.[a-z0-9]|-dot-|_dot_|{_AT_ESCAPED}|{_DOT_ESCAPED}"
        rf"|{_SPACED_DOT}{_ENDINGS}",
        re.compile(pattern, re.IGNORECASE | re.ASCII),
        restore_symbol,
    )


def build_card_number_transducer() -> Transducer:
    """Build a transducer that joins four groups of four digits into one payment card number.

    Any symbol may separate the groups, as long as it is used consistently. The number is wrapped in
    delimiters so that an adjacent expiry date or other number cannot break its checksum.
    """
    card_pattern = (
        r"(?<![0-9])[3-6][0-9]{3}([^0-9A-Za-z,]{1,3})[0-9]{4}(?:\1[0-9]{4}){2}(?![0-9])"
    )
    return Transducer(
        "(?:[0-9]{4}[^0-9A-Za-z,]{1,3}){3}[0-9]{4}",
        re.compile(card_pattern),
        lambda match: f"|{match[0].replace(match[1], '')}|",
    )
