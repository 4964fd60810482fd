"""Per-symbol price bars over epoch-aligned tumbling windows (batch).

Plan shape: ticks are bucketed by window, replays are dropped by one grouped
aggregate keyed by (symbol, ts_epoch_ms, window), and bars come from a second
grouped aggregate keyed by (symbol, window). Both aggregates are mergeable, so
Spark runs a partial pass before each shuffle; a symbol with a large share of
all ticks is spread over its windows and pre-reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import duration_micros, pct_change, window_start_micros
from tickwright.operators.dedup import delivery_key, keep_first, keep_first_by, order_then_content_key
from tickwright.schemas import BAR_COLUMNS

DELIVERY_ORDER = ("timestamp", "partition", "offset")

# Bias that maps any bigint tie-breaker onto a non-negative 20-digit number.
_TIE_BIAS = 2**63


def _ordering_key(event_us: Column, tiebreak: Column | None) -> Column:
    """Scalar key ordering ticks by time, then by ``tiebreak`` if given.

    The key is a single number so the bar aggregate stays hash-based; a struct
    key would force a sort-based aggregate.
    """
    if tiebreak is None:
        return event_us
    wide = "decimal(38,0)"
    scaled = event_us.cast(wide) * F.lit(Decimal(10**20)).cast(wide)
    return scaled + (tiebreak.cast(wide) + F.lit(Decimal(_TIE_BIAS)).cast(wide))


def _scalar_order(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("long", "integer", "timestamp", "timestamp_ntz")


def bucket_ticks(ticks: DataFrame, size: str, time_col: str = "event_time") -> DataFrame:
    """Drop ticks without a time and add ``event_us`` and ``window_us``."""
    size_us = duration_micros(size)
    event_us = F.unix_micros(F.col(time_col))
    return (
        ticks.where(F.col(time_col).isNotNull())
        .withColumn("event_us", event_us)
        .withColumn("window_us", window_start_micros(F.col("event_us"), size_us))
    )


def bar_measures(*, tiebreak: str | None = None, price_scale: int | None = None) -> list[Column]:
    """The five bar aggregates over ``price`` ordered by ``event_us``.

    Open and close order ticks by a scalar key that is null where the price is
    null, so ``min_by`` / ``max_by`` skip unpriced ticks and stay hash-based.
    """
    price = F.col("price")
    tie = F.col(tiebreak) if tiebreak else None
    order = F.when(price.isNotNull(), _ordering_key(F.col("event_us"), tie))
    if price_scale is None:
        avg = F.avg(price)
    else:
        exact = F.sum(price.cast(f"decimal(18,{price_scale})")).cast("double")
        avg = F.try_divide(exact, F.count(price).cast("double"))
    return [
        avg.alias("price_avg"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        F.min_by(price, order).alias("price_first"),
        F.max_by(price, order).alias("price_last"),
    ]


def aggregate_bars(
    bucketed: DataFrame,
    size: str,
    *,
    keys: Sequence[str] = ("symbol",),
    tiebreak: str | None = None,
    price_scale: int | None = None,
    with_date: bool = True,
) -> DataFrame:
    """Bars from deduplicated, bucketed ticks (``event_us``, ``window_us``, ``price``).

    ``price_scale`` switches the average to an exact decimal sum over the count,
    for prices known to carry that many decimals.
    """
    size_us = duration_micros(size)
    bars = bucketed.groupBy(*keys, "window_us").agg(
        *bar_measures(tiebreak=tiebreak, price_scale=price_scale)
    )
    start = F.timestamp_micros(F.col("window_us"))
    out = bars.select(
        *keys,
        start.alias("window_start"),
        F.timestamp_micros(F.col("window_us") + F.lit(size_us)).alias("window_end"),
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


def count_once(ticks: DataFrame, keys: Sequence[str], order_by: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One tick per ``keys``, with the columns ``carry`` of the copy that is least by ``order_by``.

    A grouped aggregate, so it also runs on streams, where its state holds one row per key.
    """
    if tuple(order_by) == DELIVERY_ORDER:
        return keep_first_by(ticks, keys, delivery_key(), carry)
    if len(order_by) == 1 and _scalar_order(ticks, order_by[0]):
        return keep_first_by(ticks, keys, order_then_content_key(ticks, order_by[0], carry), carry)
    return keep_first(ticks, keys, order_by, carry)


def price_bars(
    ticks: DataFrame,
    size: str = "1 minute",
    *,
    time_col: str = "event_time",
    dedup_keys: Sequence[str] = ("symbol", "ts_epoch_ms"),
    order_by: Sequence[str] = DELIVERY_ORDER,
    tiebreak: str | None = None,
    price_scale: int | None = None,
    dedup: bool = True,
) -> DataFrame:
    """One bar per symbol and non-empty window ``[start, start + size)``.

    Ticks without a time count nowhere. When ``dedup`` is on, ticks sharing
    ``dedup_keys`` within one window count once: the least by ``order_by``
    (earliest delivered by default). Average, low and high skip null prices
    (NaN is highest and makes the average NaN). Open and close are the prices of
    the earliest and latest ticks with a price; ``tiebreak`` names a column that
    settles ticks at one instant (least opens, greatest closes).
    """
    bucketed = bucket_ticks(ticks, size, time_col)
    if dedup:
        carry = ["price", "event_us"] + ([tiebreak] if tiebreak else [])
        bucketed = count_once(bucketed, [*dedup_keys, "window_us"], order_by, carry)
    return aggregate_bars(
        bucketed, size, tiebreak=tiebreak, price_scale=price_scale
    ).select(*BAR_COLUMNS)


def bar_law_violations(bars: DataFrame, size: str = "1 minute") -> DataFrame:
    """Bars breaking a law, with the first broken law's name.

    Laws: open and close within [low, high]; average within it; the window is
    ``size`` long; ``date`` is the window start's UTC day. NaN breaks no law, nor
    does an average that lies outside by rounding alone.
    """
    size_us = duration_micros(size)
    lo, hi = F.col("price_min"), F.col("price_max")

    def outside(c: Column, slack: float = 0.0) -> Column:
        allowed = F.lit(slack) * F.greatest(F.abs(lo), F.abs(hi))
        bad = (c < lo - allowed) | (c > hi + allowed)
        nan = F.isnan(c) | F.isnan(lo) | F.isnan(hi)
        return F.coalesce(bad & ~nan, F.lit(False))

    span = F.unix_micros(F.col("window_end")) - F.unix_micros(F.col("window_start"))
    law = (
        F.when(outside(F.col("price_first")) | outside(F.col("price_last")), "open_close_range")
        .when(outside(F.col("price_avg"), 1e-9), "avg_range")
        .when(~F.coalesce(span == F.lit(size_us), F.lit(False)), "window_size")
        .when(
            ~F.coalesce(
                F.col("date") == F.date_format(F.col("window_start"), "yyyy-MM-dd"), F.lit(False)
            ),
            "date",
        )
    )
    return bars.select("symbol", "window_start", law.alias("law")).where(F.col("law").isNotNull())
