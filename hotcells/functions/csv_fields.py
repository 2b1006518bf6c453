"""Parsing of CSV lines whose column count and order are only known at run time.

``from_csv`` requires one schema for all rows, so it cannot parse input with mixed schemas.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field: either quoted, with "" escapes, or up to the next comma.
# Possessive quantifiers prevent a regex stack overflow on very long fields.
FIELD_PATTERN = r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)'
QUOTED_PATTERN = r'(?s)\A *"(.*)" *\z'
BYTE_ORDER_MARK_PATTERN = r"\A\ufeff"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unquoted = F.replace(
        F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.contains('"') & field.rlike(QUOTED_PATTERN), unquoted
    ).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse a header into unquoted, trimmed, ASCII-lowercased column names, dropping any BOM."""
    return F.transform(
        split_fields(F.regexp_replace(line, BYTE_ORDER_MARK_PATTERN, "")),
        lambda field: F.translate(
            F.trim(unquote(field)), ascii_uppercase, ascii_lowercase
        ),
    )
