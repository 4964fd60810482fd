"""What analysts ask of one-minute bars and ticks: unbroken prices, daily moves, and checks of what arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import normalize_symbol, pct_change, usable_price, window_start_micros

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def unbroken_minutes(bars: DataFrame) -> DataFrame:
    """A price for every minute between a symbol's first and last one-minute bar of each UTC day.

    ``price`` is the last one known that day (NaN is a price), null before the
    first; ``has_bar`` tells minutes with a bar of their own. Each bar fills the
    minutes up to the next one, so there is no join, and a window holds the bars
    of one symbol and day, 1,440 at most.
    """
    so_far = Window.partitionBy("symbol", "date").orderBy("window_start")
    next_bar = F.coalesce(F.lead("window_start").over(so_far), F.col("window_end"))
    held = bars.select(
        "symbol",
        "window_start",
        F.last("price_last", ignorenulls=True).over(so_far).alias("price"),
        F.expr("INTERVAL 1 MINUTE").alias("step"),
        next_bar.alias("next_bar"),
    )
    minutes = F.sequence("window_start", F.col("next_bar") - F.col("step"), F.col("step"))
    return held.select("symbol", "window_start", "price", F.explode(minutes).alias("minute")).select(
        "symbol", "minute", "price", (F.col("minute") == F.col("window_start")).alias("has_bar")
    )


def movers(bars: DataFrame) -> DataFrame:
    """All symbols of each day, ranked by their change since their close of an earlier day.

    A day's close is its last price; days without one don't count. Equal changes
    share a rank and leave a gap after it, NaN ranks first, and a change from a
    close of 0 is null and has no rank.
    """
    closes = bars.where("price_last is not null").groupBy("symbol", "date").agg(
        F.max_by("price_last", "window_start").alias("close")
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    changes = closes.withColumn("previous_close", before).where("previous_close is not null")
    changes = changes.withColumn("change_pct", pct_change(F.col("previous_close"), F.col("close")))
    place = F.rank().over(Window.partitionBy("date").orderBy(F.desc_nulls_last("change_pct")))
    return changes.withColumn("rank", F.when(F.col("change_pct").isNotNull(), place))


def close_differences(bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Last prices of one-minute bars beside a provider's closes (``symbol``, ``bar_time``, ``close``).

    A minute that only one side has stays, with null for the other. Of several
    closes for one minute the highest counts.
    """
    ours = bars.where("price_last is not null").select("symbol", F.col("window_end").alias("bar_time"), "price_last")
    theirs = (
        closes.where("close is not null and bar_time is not null")
        .groupBy(normalize_symbol(F.col("symbol")).alias("symbol"), "bar_time")
        .agg(F.max("close").alias("close"))
        .where("symbol is not null")
    )
    both = ours.join(theirs, ["symbol", "bar_time"], "full")
    return both.withColumn("diff_pct", pct_change(F.col("close"), F.col("price_last")))


def coverage(watchlists: DataFrame, ticks: DataFrame) -> DataFrame:
    """What arrived for each ``name`` and ``symbol`` of ``watchlists``: messages, distinct minutes, last delivery.

    ``ticks`` are parsed messages, replays and those without price or time
    included. Each symbol is counted once, however many lists it is on; symbols
    without messages have 0, 0 and null.
    """
    listed = watchlists.select("symbol").distinct()
    minute = window_start_micros(F.unix_micros("event_time"), MINUTE_US)
    seen = (
        ticks.select(normalize_symbol(F.col("symbol")).alias("symbol"), minute.alias("minute"), "timestamp")
        .join(listed, "symbol", "left_semi")
        .groupBy("symbol", "minute")
        .agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_seen"))
        .groupBy("symbol")
        .agg(F.sum("messages").alias("messages"), F.count("minute").alias("minutes"), F.max("last_seen").alias("last_seen"))
    )
    return watchlists.join(seen, "symbol", "left").select(
        "name", "symbol", F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("minutes", F.lit(0)).alias("minutes"), "last_seen",
    )


def index_levels(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Equally weighted index of each watchlist (``name``, ``symbol``), minute by minute within each UTC day.

    A symbol joins with its first usable price of the day at 100 and holds its
    last value until its next bar. The index runs from the first to the last bar
    of the list's symbols that day. A price above 0 that is a number is usable;
    other bars count nowhere.
    """
    day = Window.partitionBy("symbol", "date").orderBy("window_start")
    last_minute = F.timestamp_micros(F.unix_micros(F.date_trunc("day", "window_start")) + F.lit(24 * HOUR_US - MINUTE_US))
    step = F.expr("INTERVAL 1 MINUTE")
    values = bars.where(usable_price(F.col("price_last"))).select(
        "symbol",
        "date",
        "window_start",
        (F.col("price_last") / F.first("price_last").over(day) * 100).alias("value"),
        F.coalesce(F.lead("window_start").over(day) - step, last_minute).alias("held_until"),
    )
    levels = (
        values.join(watchlists.select("name", "symbol").distinct(), "symbol")
        .select(
            "name", "date", "window_start", "value",
            F.explode(F.sequence("window_start", "held_until", step)).alias("minute"),
        )
        .groupBy("name", "date", "minute")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.avg("value").alias("level"),
            F.max("window_start").alias("last_bar"),
        )
    )
    # Values are held until midnight above; the list's last bar of the day ends its index.
    end = F.max("last_bar").over(Window.partitionBy("name", "date"))
    return levels.withColumn("end", end).where("minute <= end").select("name", "minute", "symbols", "level")


def hourly_correlations(bars: DataFrame) -> DataFrame:
    """Pearson's correlation of the hourly price changes of each pair of symbols, over the hours both have one.

    An hour's price is that of its last bar with a usable price; a change needs a
    price in the hour directly before. ``correlation`` is null with fewer than two
    common hours, or where one side always changes alike. Pairs meet hour by hour
    and are summed up before they are shuffled, so what travels grows with the
    pairs that are returned, not with the hours.
    """
    hour = window_start_micros(F.unix_micros("window_start"), HOUR_US)
    prices = (
        bars.where(usable_price(F.col("price_last")))
        .groupBy("symbol", hour.alias("hour"))
        .agg(F.max_by("price_last", "window_start").alias("price"))
    )
    before = Window.partitionBy("symbol").orderBy("hour")
    changes = (
        prices.withColumn("previous", F.when(F.lag("hour").over(before) == F.col("hour") - HOUR_US, F.lag("price").over(before)))
        .where("previous is not null")
        .select("symbol", "hour", (F.col("price") / F.col("previous") - 1).alias("change"))
    )
    one = changes.select("hour", F.col("symbol").alias("symbol_a"), F.col("change").alias("a"))
    other = changes.select("hour", F.col("symbol").alias("symbol_b"), F.col("change").alias("b"))
    pairs = one.join(other, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # F.corr would fail where one side doesn't vary.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.agg(F.count(F.lit(1)).alias("hours"), F.when(both_vary, correlation).alias("correlation"))


def volume_weighted(ticks: DataFrame) -> DataFrame:
    """Ticks, volume and volume-weighted average price per symbol and UTC day.

    Ticks without a price or without a volume above 0 don't count. Zero and
    negative prices do, and NaN makes the average NaN.
    """
    volume = F.sum(F.col("volume").cast("decimal(19,0)"))
    return (
        ticks.where("price is not null and volume > 0")
        .groupBy("symbol", F.date_format("event_time", "yyyy-MM-dd").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            volume.cast("decimal(38,0)").alias("volume"),
            (F.sum(F.col("price") * F.col("volume")) / volume.cast("double")).alias("vwap"),
        )
    )


def typical_prices(ticks: DataFrame) -> DataFrame:
    """Exact median price of each symbol and ``date``; NaN, infinite and null prices are left out.

    Equal prices are counted first, and the middle is found by running counts over
    the different ones, which spill to disk, so a busy symbol needs no more memory.
    """
    day = Window.partitionBy("symbol", "date")
    up_to = F.sum("n").over(day.orderBy("price"))
    half = F.sum("n").over(day) / 2  # the middle ticks are number half and half + 1, or half + 0.5
    return (
        ticks.where("abs(price) < double('infinity')")
        .groupBy("symbol", "date", "price")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("symbol", "date", "price", "n", up_to.alias("up_to"), half.alias("half"))
        .where("up_to >= half and up_to - n <= half")
        .groupBy("symbol", "date")
        .agg((F.min("price") / 2 + F.max("price") / 2).alias("typical_price"))
    )


def mark_outliers(ticks: DataFrame, max_pct: float = 20) -> DataFrame:
    """``ticks`` (with ``date``) with ``typical_price`` and ``outlier``.

    An outlier is NaN, infinite, or more than ``max_pct`` percent away from the
    symbol's median price of the day. A tick without a price is none.
    """
    price, typical = F.col("price"), F.col("typical_price")
    far = F.abs(price - typical) * 100 > F.abs(typical) * max_pct
    odd = F.isnan(price) | (F.abs(price) == float("inf"))
    marked = ticks.join(typical_prices(ticks), ["symbol", "date"], "left")
    return marked.withColumn("outlier", F.coalesce(price.isNotNull() & (odd | far), F.lit(False)))
