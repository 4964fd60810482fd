"""Dedup of ticks on a stream, with state bounded by the watermark.

The key holds the tick's event-time window. Spark evicts a key's state once
the watermark passes the end of its window, so state holds only open windows.
A tick that arrives behind the watermark but whose window is still open is
kept, which ``dropDuplicatesWithinWatermark`` would not guarantee.

Within one micro-batch Spark keeps an arbitrary copy of a key. Where copies
may differ and a rule picks the survivor (earliest delivered, earliest
stored), :func:`earliest_per_key` first reduces each micro-batch to the least
copy per key: rows are hash-partitioned by key, so every copy of a key in the
batch meets in one task, which holds only the survivors so far.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions import duration_micros, window_start_micros

_LEAST_REDUCED = 50_000  # rows that are worth a reduction


def earliest_per_key(stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per micro-batch, one row per ``keys``: the least by ``order_by`` (nulls first).

    Null keys form one group. Rows stay in Arrow (a NaN price stays NaN, apart
    from null). A task reduces its rows as they come, whenever as many new ones
    wait as there are survivors, so its memory follows the distinct keys.
    """
    keys, order = list(keys), list(order_by)

    def reduced(batches: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(batches)
        table = table.sort_by([(c, "ascending") for c in order], null_placement="at_start")
        table = table.append_column("_row", pa.array(np.arange(table.num_rows)))
        firsts = table.group_by(keys, use_threads=False).aggregate([("_row", "min")])
        rows = firsts["_row_min"]
        return table.take(pc.take(rows, pc.sort_indices(rows))).drop_columns(["_row"])

    def least(batches):
        held, kept, waiting = [], 0, 0
        for batch in batches:
            held.append(batch)
            waiting += batch.num_rows
            if waiting >= max(kept, _LEAST_REDUCED):
                held = reduced(held).to_batches()
                kept, waiting = sum(b.num_rows for b in held), 0
        if held:
            yield from reduced(held).to_batches()

    return stream.repartition(*keys).mapInArrow(least, stream.schema)


def windowed_ticks(
    ticks: DataFrame,
    size: str,
    lateness: str,
    *,
    keys: Sequence[str] = ("symbol", "ts_epoch_ms"),
    order_by: Sequence[str] | None = None,
    carry: Sequence[str] = ("price",),
) -> DataFrame:
    """Watermarked ticks, one per (``keys``, window), with ``window`` and ``event_us``.

    ``event_time`` is replaced by its microseconds before the dedup: a stream
    may carry only one event-time column through a stateful operator, and the
    watermarked ``window`` is that column.
    """
    keep = list(dict.fromkeys([*keys, *carry, *(order_by or [])]))
    counted = ticks.where(F.col("event_time").isNotNull()).select(*keep, "event_time")
    if order_by:
        size_us = duration_micros(size)
        counted = counted.withColumn(
            "_w", window_start_micros(F.unix_micros(F.col("event_time")), size_us)
        )
        counted = earliest_per_key(counted, [*keys, "_w"], order_by).drop("_w")
    marked = counted.withWatermark("event_time", lateness)
    windowed = marked.select(
        *keep,
        F.window(F.col("event_time"), size).alias("window"),
        F.unix_micros(F.col("event_time")).alias("event_us"),
    )
    return windowed.dropDuplicates([*keys, "window"])


def stream_dedup_ticks(
    ticks: DataFrame,
    size: str = "1 minute",
    lateness: str = "2 minutes",
    order_by: Sequence[str] = ("timestamp", "partition", "offset"),
) -> DataFrame:
    """One tick per (symbol, ts_epoch_ms, window), the least by ``order_by``.

    Ticks without an event time are dropped. Output: partition, offset and the
    tick fields with ``event_time``.
    """
    carry = ["partition", "offset", "price", "volume", "ts"]
    deduped = windowed_ticks(ticks, size, lateness, order_by=order_by, carry=carry)
    return deduped.select(
        "partition", "offset", "symbol", "price", "volume", "ts", "ts_epoch_ms",
        F.timestamp_micros(F.col("event_us")).alias("event_time"),
    )
