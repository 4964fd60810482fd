"""Live alerts on sudden price moves.

Final one-minute bars go through one more windowed aggregate: each overlapping
window, as long as the look-back and ending with a bar, compares that bar with
the latest one before it. So Spark keeps the state, the watermark bounds it, and
a restarted stream goes on with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import duration_micros, pct_change, usable_price
from tickwright.operators.messages import parse_ticks
from tickwright.plans.bars import with_normal_symbols
from tickwright.schemas import MESSAGE
from tickwright.session import fresh_dir
from tickwright.sinks.topic import publish, to_records
from tickwright.sources.tables import table_path
from tickwright.streaming.bars import stream_bars
from tickwright.streaming.jobs import LATENESS, topic_stream
from tickwright.streaming.runner import run_until_done

ALERT = "symbol string, window_start timestamp, price_last double, previous_price double, change_pct double"


def price_moves(ticks: DataFrame, threshold: float = 1.0, lookback: str = "10 minutes", lateness: str = LATENESS) -> DataFrame:
    """Final one-minute bars of a tick stream whose price moved by ``threshold`` percent or more.

    The move is that since the symbol's latest earlier bar, if that one starts at
    most ``lookback`` before. Bars without a finite price above 0 are passed over.
    """
    minute = duration_micros("1 minute")
    width = duration_micros(lookback) // minute + 1
    bars = stream_bars(with_normal_symbols(ticks), "1 minute", lateness, with_date=False, with_window=True)
    ending = F.window("window", f"{width} minutes", "1 minute")
    is_last = F.col("window_end") == F.col("span.end")
    moves = (
        bars.where(usable_price(F.col("price_last")))
        .select("symbol", "window_start", "window_end", "price_last", ending.alias("span"))
        .groupBy("span", "symbol")
        .agg(
            F.max(F.when(is_last, F.col("window_start"))).alias("window_start"),
            F.max(F.when(is_last, F.col("price_last"))).alias("price_last"),
            F.max_by("price_last", F.when(~is_last, F.col("window_start"))).alias("previous_price"),
        )
        .withColumn("change_pct", pct_change(F.col("previous_price"), F.col("price_last")))
    )
    return moves.where(F.abs("change_pct") >= threshold).select(
        "symbol", "window_start", "price_last", "previous_price", "change_pct"
    )


def price_move_alerts(spark: SparkSession, tables_dir: str, threshold: float = 1.0, lookback: str = "10 minutes", *,
                      servers: str | None = None, topic: str = "price-alerts", root: str | None = None) -> DataFrame:
    """Publish a message for each sudden price move in the tick topic, and return all alerts so far.

    Alerts are JSON messages on a topic of their own: a folder under ``root``, and
    the broker's if ``servers`` are given. A micro-batch that is repeated after a
    failure replaces its folder and sends its messages again, so none is lost. A
    later call with the same ``root`` goes on where the last one stopped.
    """
    root = root or fresh_dir(spark, "price-alerts")
    ticks = parse_ticks(topic_stream(spark, table_path(tables_dir, "tick_messages")))

    def send(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/topic/batch_id={batch_id}"
        messages = batch.select(F.to_json(F.struct("*")).cast("binary").alias("value"))
        to_records(messages, topic).write.mode("overwrite").parquet(folder)
        if servers:
            publish(spark.read.schema(MESSAGE).parquet(folder), servers=servers, topic=topic)

    alerts = price_moves(ticks, threshold, lookback).writeStream.foreachBatch(send)
    run_until_done(spark, [alerts.option("checkpointLocation", f"{root}/checkpoints/alerts")])
    sent = spark.read.schema(MESSAGE).parquet(f"{root}/topic")
    return sent.select(F.from_json(F.col("value").cast("string"), ALERT).alias("alert")).select("alert.*")
