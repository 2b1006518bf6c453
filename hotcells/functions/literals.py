"""Formatting of Python values as SQL literals and identifiers."""

from __future__ import annotations


def double(value: float) -> str:
    """Format an exact SQL double literal; a bare ``0.01`` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def identifier(name: str) -> str:
    """Quote and escape a column name so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"
