"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tickwright.functions.prices import fallback, pct_change, usable_price
from tickwright.functions.symbols import normalize_symbol, watchlist_entries
from tickwright.functions.text import decode_utf8
from tickwright.functions.times import (
    duration_micros,
    epoch_millis,
    iso_text,
    parse_iso_time,
    window_start_micros,
)

__all__ = [
    "decode_utf8",
    "duration_micros",
    "epoch_millis",
    "fallback",
    "iso_text",
    "normalize_symbol",
    "parse_iso_time",
    "pct_change",
    "usable_price",
    "watchlist_entries",
    "window_start_micros",
]
