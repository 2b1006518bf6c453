"""Strict parsers for the string fields of a trip record. Invalid input yields null, not an error.

Spark's casts are too permissive for trip data: they accept time zones and fractional seconds in
timestamps, and ``NaN``, ``1.5d`` or ``0x1p3`` as numbers. Each parser rejects those formats and
delegates the rest to the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcells.functions.literals import identifier

# yyyy-MM-dd HH:mm:ss. Fields after the year may have one digit, and a bare date means midnight.
TIME_PATTERN = r"\A *(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d?:\d\d?:\d\d?)? *\z"


def parse_time(column: str) -> Column:
    """Parse a wall-clock time as ``timestamp_ntz``, independent of the session time zone."""
    text = identifier(column)
    return F.expr(
        f"try_cast(IF({text} RLIKE r'{TIME_PATTERN}', {text}, NULL) AS timestamp_ntz)"
    )


def parse_number(column: str) -> Column:
    """Parse a finite decimal number (optional sign, point and exponent) as the nearest double."""
    text = identifier(column)
    # Every format to reject starts with a control character, ends in neither a digit nor a point,
    # or is hexadecimal. Checking just that is several times cheaper than a regex match.
    is_plain_decimal = (
        f"ltrim({text}) >= '+' AND substring(rtrim({text}), -1) BETWEEN '.' AND '9'"
        f" AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )
    value = f"try_cast(IF({is_plain_decimal}, {text}, NULL) AS double)"
    return F.expr(f"nullif(nullif({value}, double('inf')), double('-inf'))")


def parse_amount(column: str) -> Column:
    """Parse a monetary amount directly to an exact decimal, rounding to cents half away from zero.

    A valid amount of 10^36 or more overflows the decimal and fails the job instead of being dropped.
    """
    magnitude = F.abs(parse_number(column))
    text = identifier(column)
    overflow_error = (
        f"raise_error(concat('an amount is too large to add up exactly: ', {text}))"
    )
    amount = F.expr(f"coalesce(try_cast({text} AS decimal(38, 2)), {overflow_error})")
    # Tiny values skip the cast, because rescaling a decimal such as 1e-999999999 would hang.
    return F.when(magnitude >= 0.001, amount).when(magnitude.isNotNull(), 0)


def is_nan_literal(column: str) -> Column:
    """Check for the string ``NaN``, which taxi meters write when they have no position."""
    return F.expr(f"trim({identifier(column)}) <=> 'NaN'")


def parse_code(column: str) -> Column:
    """Trim a code, defaulting to ``unknown`` when it is null or blank."""
    return F.expr(f"coalesce(nullif(trim({identifier(column)}), ''), 'unknown')")
