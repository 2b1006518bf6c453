"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Casts, ``date_trunc`` and ``timestampdiff`` all convert a ``timestamp_ntz`` via the session time
zone, which shifts timestamps in a daylight-saving gap. These functions avoid that conversion.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Shifts year 1 past 1970. Divisible by every duration of 1 to 16 days, preserving window alignment.
EVENT_TIME_SHIFT = 720_720 * 86_400


def epoch_second(timestamp: str) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01 00:00:00."""
    return F.expr(f"bigint({timestamp} - {EPOCH})")


def next_whole_second(timestamp: str) -> Column:
    """Like :func:`epoch_second`, but round fractional seconds up."""
    return F.expr(f"bigint(ceil(CAST({timestamp} - {EPOCH} AS decimal(20, 6))))")


def at_epoch_second(seconds: str) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of :func:`epoch_second`."""
    return F.expr(f"{EPOCH} + CAST({seconds} AS INTERVAL SECOND)")


def to_event_time(timestamp: str) -> Column:
    """Convert a wall-clock timestamp to a shifted event time with second precision.

    Watermarks only accept instants and start at 1970, so without the shift any earlier record would
    be dropped as late.
    """
    return F.timestamp_seconds(epoch_second(timestamp) + EVENT_TIME_SHIFT)


def to_wall_clock(event_time: str) -> Column:
    """Convert an event time to a wall-clock timestamp; the inverse of :func:`to_event_time`."""
    return at_epoch_second(f"(unix_seconds({event_time}) - {EVENT_TIME_SHIFT})")
