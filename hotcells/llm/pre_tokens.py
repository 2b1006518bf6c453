"""Build the regex that splits text into pre-tokens for byte-level BPE."""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import tiktoken

# The split pattern that the rank files were trained with; L, N and S are placeholders for Unicode
# letters, numbers and whitespace.
PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
SURROGATES = slice(0xD800, 0xE000)


@cache
def split_pattern() -> re.Pattern[str]:
    """Compile the pattern, expanding its character classes to match the installed ``tiktoken``.

    Each regex engine ships its own Unicode version. A character that is a letter in one and
    unassigned in another would otherwise be split, and therefore encoded, differently.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    characters = code_points.tobytes().decode("utf-32-le")
    classes = {
        name: _to_character_ranges(_matching_characters(pattern, characters))
        for name, pattern in CHARACTER_CLASSES.items()
    }
    return re.compile(PATTERN_TEMPLATE.format_map(classes))


def _matching_characters(pattern: str, characters: str) -> str:
    """Return the characters that match ``pattern`` according to ``tiktoken``.

    An encoding skips text that its pattern does not match, and without merges its token ids are
    byte values.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(characters)).decode()


def _to_character_ranges(characters: str) -> str:
    """Convert characters in ascending order to ranges for use inside a regex character class."""
    code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
