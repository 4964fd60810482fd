"""Keep one row per key, chosen by an ordering.

Implemented as a grouped ``min_by`` rather than ``row_number``: the aggregate
runs a partial pass before the shuffle, so a key that holds a large share of
all rows (all unreadable messages share one key) is reduced map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` (nulls form one group): the row least by ``order_by``.

    ``columns`` are the non-key columns to keep; all others by default. Output
    columns are the keys followed by ``columns``.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    kept = F.min_by(F.struct(*columns), F.struct(*order_by)).alias("_kept")
    out = df.groupBy(*keys).agg(kept)
    return out.select(*keys, *[F.col("_kept").getField(c).alias(c) for c in columns])


def dedup_ticks(
    ticks: DataFrame,
    keys: Sequence[str] = ("symbol", "ts_epoch_ms"),
    order_by: Sequence[str] = ("timestamp", "partition", "offset"),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Drop replayed ticks: one per (symbol, ts_epoch_ms), the earliest delivered.

    Symbols compare as exact text and a null symbol or stamp is one value.
    """
    return keep_first(ticks, keys, order_by, columns)


# Bounds under which (timestamp, partition, offset) packs exactly into one
# decimal(38,0): microseconds below 10^17 (the year 5138), partitions below
# 10^6 and offsets below 10^15.
_MAX_PARTITION = 10**6
_MAX_OFFSET = 10**15
_MAX_MICROS = 10**17


def delivery_key(timestamp: str = "timestamp", partition: str = "partition", offset: str = "offset"):
    """One scalar that orders records as (timestamp, partition, offset) do.

    A scalar ordering keeps ``min_by`` on Spark's hash aggregate (a struct
    ordering forces a sort-based one). A record outside the packing bounds
    fails the query instead of being ordered wrongly.
    """
    wide = "decimal(38,0)"
    ts = F.unix_micros(F.col(timestamp))
    p, o = F.col(partition).cast("long"), F.col(offset)
    fits = (
        (p >= 0) & (p < F.lit(_MAX_PARTITION)) & (o >= 0) & (o < F.lit(_MAX_OFFSET))
        & (F.abs(ts) < F.lit(_MAX_MICROS))
    )
    packed = (
        ts.cast(wide) * F.lit(Decimal(_MAX_PARTITION * _MAX_OFFSET)).cast(wide)
        + p.cast(wide) * F.lit(Decimal(_MAX_OFFSET)).cast(wide)
        + o.cast(wide)
    )
    return F.when(fits, packed).otherwise(
        F.raise_error(F.lit("broker position outside the packed ordering range")).cast(wide)
    )


def keep_first_by(df: DataFrame, keys: Sequence[str], order_key, columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: ``columns`` of the row with the least ``order_key``.

    ``order_key`` must be unique per row within a key (as a broker position
    is), so every column comes from the same row. With scalar ``columns`` the
    aggregate is hash-based with a map-side partial pass.
    """
    keys = list(keys)
    with_key = df.withColumn("_order", order_key)
    out = with_key.groupBy(*keys).agg(*[F.min_by(F.col(c), F.col("_order")).alias(c) for c in columns])
    return out.select(*keys, *columns)


def order_then_content_key(df: DataFrame, order_col: str, columns: Sequence[str]):
    """One scalar ordering rows by ``order_col`` (a long or timestamp), then by a
    64-bit hash of ``columns``.

    Rows that still tie carry equal ``columns`` (barring a 64-bit hash
    collision), so ``min_by`` over each column picks values of one row even
    where the order column alone ties, as copies stored in one batch do.
    """
    wide = "decimal(38,0)"
    col = F.col(order_col)
    if df.schema[order_col].dataType.typeName() in ("timestamp", "timestamp_ntz"):
        col = F.unix_micros(col.cast("timestamp"))
    content = F.xxhash64(*[F.col(c) for c in columns]).cast(wide) + F.lit(Decimal(2**63)).cast(wide)
    fits = F.abs(col) < F.lit(_MAX_MICROS)
    packed = col.cast(wide) * F.lit(Decimal(10**20)).cast(wide) + content
    return F.when(fits, packed).otherwise(
        F.raise_error(F.lit("ordering value outside the packed range")).cast(wide)
    )
