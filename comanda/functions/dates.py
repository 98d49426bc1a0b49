"""Lenient parsing of the date text found in the sheets.

The sheets carry dates as text in several layouts plus junk.  Only four layouts
are accepted; everything else (day-first dates, impossible days, blanks, stray
spaces) becomes NULL so that one bad cell never fails a whole build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, each with the exact shape it must have before parsing.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_SLASH_DATE = r"^\d{4}/\d{2}/\d{2}$"
_COMPACT_DATE = r"^\d{8}$"


def parse_date_text(col: Column | str) -> Column:
    """Parse YYYY-MM-DD, YYYY-MM-DD HH:MM:SS (time dropped), YYYY/MM/DD or YYYYMMDD.

    Returns a DateType column; unreadable text and NULL give NULL.  Pure
    built-in expressions, so the parse stays inside whole-stage codegen.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_ISO_DATETIME), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(c.rlike(_SLASH_DATE), F.try_to_date(c, "yyyy/MM/dd"))
        .when(c.rlike(_COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def before_day_end(ts: Column | str, day: Column | str, extra_days: int) -> Column:
    """True when ``ts`` is before 00:00 UTC of ``day`` plus ``extra_days`` + 1 days."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.col(day) if isinstance(day, str) else day
    cutoff = (F.unix_date(d) + F.lit(extra_days + 1)).cast("long") * F.lit(86400)
    return F.unix_seconds(t) < cutoff
