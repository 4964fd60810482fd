"""Batch jobs over single ticks of the topic: decode, parse, quarantine,
dedup, and reports on replays, clock skew and untidy symbols.

Every report here is a narrow projection followed by at most one grouped
aggregate, so each runs as one scan (only ``value`` plus the broker columns it
needs) and one shuffle with a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import decode_utf8, duration_micros, epoch_millis, normalize_symbol
from tickwright.sinks.files import write_table
from tickwright.operators.dedup import dedup_ticks
from tickwright.operators.messages import decode_messages, split_quarantine
from tickwright.plans.common import topic_messages, topic_ticks
from tickwright.schemas import TICK_FIELDS
from tickwright.session import fresh_dir


def message_text_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload as UTF-8 text (bad bytes become U+FFFD), with partition and offset."""
    return decode_messages(topic_messages(spark, tables_dir), keep=["partition", "offset"])


def tick_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tick fields of every message; unreadable payloads give nulls."""
    return topic_ticks(spark, tables_dir).select("partition", "offset", *TICK_FIELDS)


def tick_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every message from its ISO-8601 ``ts`` text."""
    return topic_ticks(spark, tables_dir).select("partition", "offset", "ts", "event_time")


def symbol_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's symbol stripped of surrounding white space and upper-cased."""
    ticks = topic_ticks(spark, tables_dir)
    return ticks.select("partition", "offset", normalize_symbol(F.col("symbol")).alias("symbol"))


def tick_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tick per (symbol, ts_epoch_ms): the earliest delivered copy."""
    ticks = topic_ticks(spark, tables_dir)
    kept = dedup_ticks(
        ticks,
        keys=("symbol", "ts_epoch_ms"),
        order_by=("timestamp", "partition", "offset"),
        columns=["partition", "offset", "price", "volume", "ts", "event_time"],
    )
    return kept.select("partition", "offset", *TICK_FIELDS, "event_time")


def tick_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the topic into valid ticks and a quarantine table, in one pass.

    Every message is parsed once and written once into a table partitioned by
    ``lane`` (``valid`` or ``quarantine``); the bar jobs read the valid lane and
    the quarantine lane is returned: partition, offset, payload text, reason.
    """
    out_dir = out_dir or fresh_dir(spark, "tick-lanes")
    split = split_quarantine(topic_messages(spark, tables_dir))
    lanes = split.select(
        "partition", "offset", "timestamp", *TICK_FIELDS, "event_time",
        decode_utf8(F.col("value")).alias("text"), "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("lane"),
    )
    write_table(lanes, out_dir, partition_by=["lane"])
    stored = spark.read.parquet(out_dir)
    return stored.where(F.col("lane") == F.lit("quarantine")).select(
        "partition", "offset", F.col("text").alias("value"), "reason"
    )


def duplicate_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: messages, distinct (symbol, ts_epoch_ms) keys, replays.

    A key belongs to the day of its earliest copy. Keys are first reduced to
    (first day, copies) by a partial-then-final aggregate; the day totals are a
    second, small aggregate over keys.
    """
    ticks = topic_ticks(spark, tables_dir).where(
        F.col("symbol").isNotNull() & F.col("ts_epoch_ms").isNotNull() & F.col("event_time").isNotNull()
    )
    first = F.min_by(F.col("event_time"), F.struct("event_time", "timestamp", "partition", "offset"))
    keys = ticks.groupBy("symbol", "ts_epoch_ms").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("first_time")
    )
    per_day = keys.groupBy("symbol", F.date_format("first_time", "yyyy-MM-dd").alias("date")).agg(
        F.sum("copies").alias("messages"), F.count(F.lit(1)).alias("distinct_keys")
    )
    return per_day.select(
        "symbol", "date", "messages", "distinct_keys",
        (F.col("messages") - F.col("distinct_keys")).alias("replays"),
    )


def tick_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose ``ts_epoch_ms`` disagrees with the millisecond of their ISO time."""
    ticks = topic_ticks(spark, tables_dir)
    diff = F.col("ts_epoch_ms") - epoch_millis(F.col("event_time"))
    return ticks.select(
        "partition", "offset", "symbol", "event_time", "ts_epoch_ms", diff.alias("diff_ms")
    ).where(F.col("diff_ms") != F.lit(0))


def future_tick_report(spark: SparkSession, tables_dir: str, ahead: str = "1 hour") -> DataFrame:
    """Messages whose event time is more than ``ahead`` past their broker time."""
    ahead_us = duration_micros(ahead)
    ticks = topic_ticks(spark, tables_dir)
    lead_us = F.unix_micros(F.col("event_time")) - F.unix_micros(F.col("timestamp"))
    return ticks.where(lead_us > F.lit(ahead_us)).select(
        "partition", "offset", "symbol", "event_time", "timestamp",
        F.floor(lead_us / F.lit(1_000_000)).cast("long").alias("lead"),
    )


def topic_partition_lag(spark: SparkSession, tables_dir: str, late_after: str = "2 minutes") -> DataFrame:
    """Per broker partition: messages, late and early counts, and the largest lag."""
    late_us = duration_micros(late_after)
    ticks = topic_ticks(spark, tables_dir).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))).alias("lag")
    return ticks.select("partition", lag).groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > F.lit(late_us)).alias("late"),
        F.count_if(F.col("lag") < F.lit(0)).alias("early"),
        F.max("lag").alias("max_lag_us"),
    )


def symbol_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw symbol spellings that normalisation changes, with message counts."""
    ticks = topic_ticks(spark, tables_dir).select(F.col("symbol").alias("raw"))
    spelled = ticks.where(F.col("raw").isNotNull()).select(
        normalize_symbol(F.col("raw")).alias("symbol"), "raw"
    )
    return spelled.where(~F.col("symbol").eqNullSafe(F.col("raw"))).groupBy("symbol", "raw").agg(
        F.count(F.lit(1)).alias("messages")
    )
