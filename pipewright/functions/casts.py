"""Lenient casts for landed text: bad values become null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipewright.functions.times import seconds_wallclock


def to_int(c: Column | str) -> Column:
    """Integer cast; out-of-range or non-numeric values give null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")


def to_key_text(c: Column | str) -> Column:
    """Key normalisation for lookups and partition keys: the value as text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def to_wallclock(c: Column | str) -> Column:
    """Whole-second time text to ``timestamp_ntz``; text that does not parse gives null."""
    return seconds_wallclock(c)
