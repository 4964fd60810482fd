"""Batch bar jobs over the tick topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import duration_micros, normalize_symbol
from tickwright.operators.bars import aggregate_bars, bar_law_violations, bucket_ticks, price_bars
from tickwright.operators.dedup import delivery_key, keep_first_by
from tickwright.plans.common import topic_ticks

BAR_TICK_COLUMNS = ["symbol", "price", "ts_epoch_ms", "event_time", "timestamp", "partition", "offset"]


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_ticks(spark, tables_dir).select(*BAR_TICK_COLUMNS)


def minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per symbol (exact text) from the tick topic."""
    return price_bars(_ticks(spark, tables_dir), "1 minute")


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour bars per symbol from the tick topic."""
    return price_bars(_ticks(spark, tables_dir), "1 hour")


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar-day bars per symbol from the tick topic."""
    return price_bars(_ticks(spark, tables_dir), "1 day")


def window_bars(spark: SparkSession, tables_dir: str, size: str = "7 minutes") -> DataFrame:
    """Bars for any fixed window size, aligned to 1970-01-01 00:00 UTC."""
    return price_bars(_ticks(spark, tables_dir), size)


def normalized_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars after symbol normalisation; ticks without a symbol count nowhere."""
    return price_bars(with_normal_symbols(_ticks(spark, tables_dir)), "1 minute")


def with_normal_symbols(ticks: DataFrame) -> DataFrame:
    """``ticks`` with normalised symbols, without those that have none."""
    return ticks.withColumn("symbol", normalize_symbol(F.col("symbol"))).where(F.col("symbol").isNotNull())


def counted_ticks(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """The ticks that :func:`normalized_minute_bars` counts, each replayed one once: ``symbol``,
    ``ts_epoch_ms``, ``event_time`` and ``columns``."""
    ticks = bucket_ticks(with_normal_symbols(topic_ticks(spark, tables_dir)), "1 minute")
    kept = keep_first_by(ticks, ["symbol", "ts_epoch_ms", "window_us"], delivery_key(), ["event_time", *columns])
    return kept.drop("window_us")


GRANULARITIES = (("minute", "1 minute"), ("hour", "1 hour"), ("day", "1 day"))


def multi_window_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, hour and day bars in one long table, from one read of the topic.

    The parsed ticks are expanded once into one row per granularity, so the
    dedup and bar aggregates each run once over all three sizes, keyed by
    granularity, rather than three separate scans and plans.
    """
    ticks = _ticks(spark, tables_dir).where(F.col("event_time").isNotNull())
    expanded = _expand_granularities(ticks)
    deduped = keep_first_by(
        expanded,
        ["granularity", "symbol", "ts_epoch_ms", "window_us"],
        delivery_key(),
        ["price", "event_us", "size_us"],
    )
    bars = aggregate_bars(deduped, "1 microsecond", keys=("granularity", "symbol", "size_us"),
                          with_date=False)
    return bars.select(
        "granularity",
        "symbol",
        "window_start",
        F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.col("size_us")).alias("window_end"),
        "price_avg",
        "price_min",
        "price_max",
        "price_first",
        "price_last",
        "pct_change",
    )


def _expand_granularities(ticks: DataFrame) -> DataFrame:
    """One row per tick and granularity, with that granularity's window start."""
    sizes = F.array(
        *[
            F.struct(F.lit(name).alias("granularity"), F.lit(duration_micros(size)).alias("size_us"))
            for name, size in GRANULARITIES
        ]
    )
    event_us = F.unix_micros(F.col("event_time"))
    exploded = ticks.withColumn("event_us", event_us).withColumn("g", F.explode(sizes))
    return exploded.select(
        "*",
        F.col("g.granularity").alias("granularity"),
        F.col("g.size_us").alias("size_us"),
    ).withColumn(
        "window_us",
        F.floor(F.col("event_us") / F.col("size_us")).cast("long") * F.col("size_us"),
    ).drop("g")


def bar_open_window_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars that break a bar law, with the law's name; empty when all hold."""
    return bar_law_violations(minute_bars(spark, tables_dir), "1 minute")


def bar_gaps(bars: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per symbol and day: first and last bar, bars present, and the windows
    between them that hold no bar. One partial-then-final aggregate."""
    size_us = duration_micros(size)
    per_day = bars.groupBy("symbol", "date").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count(F.lit(1)).alias("bars"),
    )
    span = (F.unix_micros("last_window") - F.unix_micros("first_window")) / F.lit(size_us) + F.lit(1)
    return per_day.select(
        "symbol", "date", "first_window", "last_window", "bars",
        (span.cast("long") - F.col("bars")).alias("missing"),
    )


def bar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes without a bar between each symbol's first and last bar of a day,
    to spot producers that stalled."""
    return bar_gaps(minute_bars(spark, tables_dir), "1 minute")
