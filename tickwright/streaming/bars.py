"""Per-symbol bars on a stream of parsed ticks.

Final bars (append mode) are emitted once, when the watermark passes the end
of their window. Two chained aggregates make them: the earliest copy of each
tick, then the bar. Both keep state for open windows only, and both are reduced
before their shuffle.

Running bars (update mode) are re-emitted by each micro-batch that changes
them. Spark chains no aggregates in update mode, so copies are dropped by the
windowed dedup there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions import pct_change
from tickwright.operators.bars import DELIVERY_ORDER, bar_measures, count_once
from tickwright.streaming.dedup import windowed_ticks


def stream_bars(
    ticks: DataFrame,
    size: str = "1 minute",
    lateness: str = "2 minutes",
    *,
    order_by: Sequence[str] = DELIVERY_ORDER,
    tiebreak: str | None = None,
    price_scale: int | None = None,
    running: bool = False,
    with_date: bool = True,
    with_window: bool = False,
) -> DataFrame:
    """Bars of ``size`` over a tick stream with ``event_time``: final ones, or ``running`` ones.

    Copies sharing (symbol, ts_epoch_ms, window) count once, as the least by
    ``order_by``: for final bars of all copies, for running bars of those in the
    micro-batch that first brings one. ``tiebreak`` settles open and close
    between ticks at one instant. ``with_window`` keeps the column ``window``, over
    which final bars can be aggregated further.
    """
    keys = ["symbol", "ts_epoch_ms"]
    carry = ["price"] + ([tiebreak] if tiebreak else [])
    if running:
        deduped = windowed_ticks(ticks, size, lateness, keys=keys, order_by=order_by, carry=carry)
    else:
        marked = ticks.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
        windowed = marked.withColumn("window", F.window("event_time", size)).withColumn(
            "event_us", F.unix_micros("event_time")
        )
        deduped = count_once(windowed, [*keys, "window"], order_by, ["event_us", *carry])
    grouped = deduped.groupBy("window", "symbol").agg(
        *bar_measures(tiebreak=tiebreak, price_scale=price_scale)
    )
    out = grouped.select(
        *(["window"] if with_window else []),
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "price_avg",
        "price_min",
        "price_max",
        "price_first",
        "price_last",
        pct_change(F.col("price_first"), F.col("price_last")).alias("pct_change"),
    )
    if with_date:
        out = out.withColumn("date", F.date_format(F.col("window_start"), "yyyy-MM-dd"))
    return out
