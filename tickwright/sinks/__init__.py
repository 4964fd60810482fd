"""Sinks: Parquet and CSV tables for ticks and bars, the broker topic, previews."""

from tickwright.sinks.files import (
    CSV_OPTIONS,
    compact_partitions,
    compacted_copy,
    read_bar_table,
    read_csv_table,
    write_bars,
    write_csv,
    write_table,
)

__all__ = [
    "CSV_OPTIONS",
    "compact_partitions",
    "compacted_copy",
    "read_bar_table",
    "read_csv_table",
    "write_bars",
    "write_csv",
    "write_table",
]
