"""Producer-side jobs: watchlists, quote resolution and tick messages from
quote snapshots, and the publish and round-trip jobs built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.messages import encode_ticks, parse_ticks
from tickwright.operators.quotes import (
    SNAPSHOT_COLUMNS,
    field_fallback,
    fill_from_history,
    latest_closes,
    resolve_quotes,
    select_watchlist,
    to_ticks,
    watchlist_symbols as watchlist_rows,
)
from tickwright.functions import normalize_symbol
from tickwright.schemas import TICK_FIELDS
from tickwright.session import fresh_dir, pin_utc
from tickwright.sinks.topic import publish
from tickwright.sources.tables import read_table
from tickwright.sources.topic import read_topic
from tickwright.streaming.runner import run_to_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 6, 21, 0, tzinfo=dt.timezone.utc)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, name)


def watchlist(spark: SparkSession, tables_dir: str, deployment: str) -> DataFrame:
    """Normalised symbols of one deployment's watchlist (one column ``symbol``)."""
    rows = watchlist_rows(_table(spark, tables_dir, "ticker_settings"))
    return rows.where(F.col("name") == F.lit(deployment)).select("symbol")


def watchlist_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deployment's watchlist as (name, symbol) rows."""
    return watchlist_rows(_table(spark, tables_dir, "ticker_settings"))


def quote_watchlist_filter(spark: SparkSession, tables_dir: str, deployment: str = "default") -> DataFrame:
    """Snapshots of symbols on one deployment's watchlist, symbol normalised."""
    quotes = _table(spark, tables_dir, "quote_snapshots")
    return select_watchlist(quotes, watchlist(spark, tables_dir, deployment)).select(*SNAPSHOT_COLUMNS)


def quote_field_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and volume of each snapshot after the primary/alternate fallback."""
    return field_fallback(_table(spark, tables_dir, "quote_snapshots"))


def quote_history_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot prices after fallback, missing ones filled from the last day's closes."""
    quotes = field_fallback(_table(spark, tables_dir, "quote_snapshots"))
    quotes = quotes.withColumn("symbol", normalize_symbol(F.col("symbol"))).drop("volume")
    closes = _table(spark, tables_dir, "minute_closes")
    return fill_from_history(quotes, closes).select("symbol", "quote_time", "price", "filled")


def _resolved(spark: SparkSession, tables_dir: str, quotes: DataFrame | None = None,
              drop_unpriced: bool = True) -> DataFrame:
    quotes = quotes if quotes is not None else _table(spark, tables_dir, "quote_snapshots")
    closes = _table(spark, tables_dir, "minute_closes")
    return resolve_quotes(quotes, closes, drop_unpriced=drop_unpriced)


def quote_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced quotes: fallback, history fill, integer volume; unpriced dropped."""
    return _resolved(spark, tables_dir).select("symbol", "quote_time", "price", "volume")


def unpriced_quote_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised symbol and UTC day, the snapshots no price could be found for."""
    resolved = _resolved(spark, tables_dir, drop_unpriced=False)
    return resolved.where(F.col("price").isNull()).groupBy(
        "symbol", F.date_format("quote_time", "yyyy-MM-dd").alias("date")
    ).agg(F.count(F.lit(1)).alias("dropped"))


def latest_close(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest close per symbol as of ``as_of``, within the day before it."""
    return latest_closes(_table(spark, tables_dir, "minute_closes"), as_of)


def snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots with exact repeats removed."""
    return _table(spark, tables_dir, "quote_snapshots").select(*SNAPSHOT_COLUMNS).distinct()


def quote_tick_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five wire fields of each resolved quote."""
    return to_ticks(_resolved(spark, tables_dir))


def messages_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quote ticks as JSON lines in a folder, read back by a stream and parsed.

    The folder is the transport: one message per line. A file stream reads it
    to the end (``availableNow``) and its parsed ticks are stored and returned.
    """
    root = out_dir or fresh_dir(spark, "roundtrip")
    encoded = encode_ticks(to_ticks(_resolved(spark, tables_dir)))
    encoded.select(F.col("value").cast("string").alias("value")).write.mode("append").text(f"{root}/messages")
    lines = spark.readStream.text(f"{root}/messages").select(F.col("value").cast("binary").alias("value"))
    parsed = parse_ticks(lines, keep=[]).select(*TICK_FIELDS)
    return run_to_table(spark, parsed, f"{root}/parsed", f"{root}/checkpoint")


def quote_tick_messages(spark: SparkSession, tables_dir: str, deployment: str = "default") -> DataFrame:
    """Tick messages of one deployment's watched quotes: five fields and ``value``."""
    quotes = _table(spark, tables_dir, "quote_snapshots")
    listed = select_watchlist(quotes, watchlist(spark, tables_dir, deployment))
    return encode_ticks(to_ticks(_resolved(spark, tables_dir, listed)))


def quote_tick_publish(
    spark: SparkSession,
    tables_dir: str,
    deployment: str = "default",
    *,
    servers: str | None = None,
    topic: str = "events",
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the watched quotes of a deployment as tick messages of ``topic``.

    With ``servers`` the messages go to Kafka; otherwise to a topic folder,
    which is read back and returned (fields parsed from each payload).
    """
    messages = quote_tick_messages(spark, tables_dir, deployment)
    if servers:
        publish(messages, servers=servers, topic=topic)
        return messages
    topic_dir = out_dir or fresh_dir(spark, "quote-topic")
    publish(messages, path=topic_dir, topic=topic)
    return parse_ticks(read_topic(spark, path=topic_dir, topic=topic), keep=["value"]).select(*TICK_FIELDS, "value")
