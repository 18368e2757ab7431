"""Event-time parsing and calendar parts.

Transaction times arrive as text.  Two layouts are valid, both UTC:
``YYYY-MM-DDTHH:MM:SSZ`` and ``YYYY-MM-DD HH:MM:SS``.  Anything else (empty,
``N/A``, day-first text, impossible dates such as 2024-02-30) parses to NULL
and the row is kept.  Parsing is a pure column expression, so it runs inside
whole-stage codegen with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts, as regular expressions and as datetime patterns.
ISO_UTC_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
SPACED_UTC_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
SPACED_UTC_PATTERN = "yyyy-MM-dd HH:mm:ss"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_event_time(col: Column | str) -> Column:
    """Text -> TIMESTAMP in UTC, or NULL when the text is not a valid time.

    The session time zone must be UTC (see ``txrisk.session.ensure_utc``).
    """
    text = strip_whitespace(F.col(col) if isinstance(col, str) else col)
    return (
        F.when(text.rlike(ISO_UTC_RE), F.try_to_timestamp(text, F.lit(ISO_UTC_PATTERN)))
        .when(text.rlike(SPACED_UTC_RE), F.try_to_timestamp(text, F.lit(SPACED_UTC_PATTERN)))
    )


def weekday_monday0(col: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col)


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (elapsed time, not
    calendar-date boundaries)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)).cast("bigint")
