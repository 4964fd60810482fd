"""Time expressions: ISO-8601 parse and render, epoch millis, window buckets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant text: date, 'T' or a space, hh:mm:ss, an optional fraction
# of up to six digits and an optional zone, 'Z' or +hh:mm / -hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Render pattern: UTC with six decimals and a +00:00 offset.
ISO_RENDER = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def parse_iso_time(text: Column) -> Column:
    """Instant denoted by ISO-8601 text; null for any other text, never an error.

    Text without a zone is read as UTC whatever the session zone is.
    """
    # In text of this form, only a zone has a sign six places from the end.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def iso_text(instant: Column) -> Column:
    """UTC ISO-8601 text with microseconds and ``+00:00`` (session pinned to UTC)."""
    return F.date_format(instant, ISO_RENDER)


def epoch_millis(instant: Column) -> Column:
    """Milliseconds since the epoch, truncated toward negative infinity."""
    return F.unix_millis(instant)


_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(duration: str) -> int:
    """Length of a fixed duration such as ``'7 minutes'`` or ``'1 hour'``."""
    total = 0
    parts = re.findall(r"(\d+)\s*([a-z]+?)s?\b", duration.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {duration!r}")
    for amount, unit in parts:
        if unit not in _UNITS_US:
            raise ValueError(f"unsupported unit {unit!r} in {duration!r}")
        total += int(amount) * _UNITS_US[unit]
    if total <= 0:
        raise ValueError(f"duration must be positive: {duration!r}")
    return total


def window_start_micros(event_us: Column, size_us: int) -> Column:
    """Start of the epoch-aligned window ``[k*size, (k+1)*size)`` holding ``event_us``."""
    return F.floor(event_us / F.lit(size_us)).cast("long") * F.lit(size_us)
