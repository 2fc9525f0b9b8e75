"""Parsing and formatting of time text.

All parsers are lenient: text that does not match gives null instead of
failing the job, so one bad row never stops a run.  A regular expression gates
each accepted layout and ``try_cast`` does the calendar check, which keeps the
work inside Spark's generated code.  Results do not depend on the session
time zone: wall-clock values are ``timestamp_ntz`` and instants are built from
explicit UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Click times: 'YYYY-MM-DD HH:MM:SS', an optional fraction of 1 to 6 digits, then ' UTC'.
CLICK_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$"

# The three layouts found in the flight feed, all UTC wall-clock.
FLIGHT_TIME_SPACED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
FLIGHT_TIME_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
FLIGHT_TIME_US = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"

# Whole-second text as landings and bookmarks store it.
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def click_wallclock(c: Column | str) -> Column:
    """Click time text as a UTC wall-clock ``timestamp_ntz``; null if it does not parse."""
    c = _col(c)
    body = F.regexp_replace(c, " UTC$", "")
    return F.when(c.rlike(CLICK_TIME_PATTERN), body.try_cast("timestamp_ntz"))


def click_time(c: Column | str) -> Column:
    """Click time text as a ``timestamp`` instant read in UTC; null if it does not parse."""
    c = _col(c)
    body = F.concat(F.regexp_replace(c, " UTC$", ""), F.lit("Z"))
    return F.when(c.rlike(CLICK_TIME_PATTERN), body.try_cast("timestamp"))


def flight_wallclock(c: Column | str) -> Column:
    """Flight time text in any of the feed's three layouts as UTC wall-clock."""
    c = _col(c)
    us_layout = F.concat(
        F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"),
        F.substring(c, 4, 2), F.lit(" "), F.substring(c, 12, 5), F.lit(":00"),
    )
    return (
        F.when(c.rlike(FLIGHT_TIME_SPACED), c.try_cast("timestamp_ntz"))
        .when(c.rlike(FLIGHT_TIME_ISO_Z), F.translate(F.substring(c, 1, 19), "T", " ").try_cast("timestamp_ntz"))
        .when(c.rlike(FLIGHT_TIME_US), us_layout.try_cast("timestamp_ntz"))
    )


def seconds_text(c: Column | str) -> Column:
    """Format a time as 'YYYY-MM-DD HH:MM:SS', dropping (not rounding) the fraction.

    Cuts the canonical text form instead of using ``date_format``: that would
    route a ``timestamp_ntz`` through the session time zone, where a
    wall-clock time inside a daylight-saving gap does not exist.
    """
    return F.substring(_col(c).cast("string"), 1, 19)


def seconds_wallclock(c: Column | str) -> Column:
    """Parse whole-second text back to ``timestamp_ntz``; other text gives null."""
    c = _col(c)
    return F.when(c.rlike(SECONDS_PATTERN), c.try_cast("timestamp_ntz"))


def wallclock_literal(text: str) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' parameter as a ``timestamp_ntz`` literal.

    Folded to a constant by the optimizer, so comparisons with it reach the
    file scan as pushed filters.
    """
    return F.lit(text).cast("timestamp_ntz")


def utc_instant(c: Column | str) -> Column:
    """A wall-clock time read in UTC as the ``timestamp`` instant, whatever the session zone."""
    return F.concat(_col(c).cast("string"), F.lit("Z")).try_cast("timestamp")


def _utc_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC, whatever the session zone."""
    return F.unix_micros(utc_instant(c))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` of two wall-clock times, as double (no daylight-saving shifts)."""
    return (_utc_micros(end) - _utc_micros(start)) / F.lit(3_600_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return (_utc_micros(end) - _utc_micros(start)) / F.lit(60_000_000.0)
