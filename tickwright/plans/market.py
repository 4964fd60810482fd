"""Jobs on the prices of the tick topic, for charts, rankings and checks of what was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import market
from tickwright.operators.market import close_differences, coverage, movers, unbroken_minutes
from tickwright.plans.bars import counted_ticks, normalized_minute_bars
from tickwright.plans.common import topic_ticks
from tickwright.plans.quotes import watchlist_symbols
from tickwright.session import fresh_dir
from tickwright.sinks.files import write_table
from tickwright.sources.tables import read_table


def continuous_minute_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price for every minute of each symbol's day, carried over minutes without ticks."""
    return unbroken_minutes(normalized_minute_bars(spark, tables_dir))


def daily_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All symbols of each day, ranked by their change since the previous close."""
    return movers(normalized_minute_bars(spark, tables_dir))


def provider_close_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last price of each minute beside the provider's own close."""
    return close_differences(normalized_minute_bars(spark, tables_dir), read_table(spark, tables_dir, "minute_closes"))


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the topic delivered for every symbol on every deployment's watchlist."""
    return coverage(watchlist_symbols(spark, tables_dir), topic_ticks(spark, tables_dir))


def watchlist_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each deployment's whole watchlist moves, minute by minute, as one index that starts at 100 a day."""
    return market.index_levels(normalized_minute_bars(spark, tables_dir), watchlist_symbols(spark, tables_dir))


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the hourly price changes of each pair of symbols move together."""
    path = fresh_dir(spark, "bars-to-correlate")
    normalized_minute_bars(spark, tables_dir).write.parquet(path)  # both sides of a pair read them
    return market.hourly_correlations(spark.read.parquet(path))


def volume_weighted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported volume and volume-weighted average price per symbol and day."""
    return market.volume_weighted(counted_ticks(spark, tables_dir, ["price", "volume"]))


def price_outlier_quarantine(
    spark: SparkSession, tables_dir: str, max_pct: float = 20, out_dir: str | None = None
) -> DataFrame:
    """Ticks priced more than ``max_pct`` percent off their symbol's median price of the day.

    All counted ticks are written once, to a table partitioned by ``lane``: bars
    are built from ``lane=valid`` (its columns are those of the tick archive's
    ticks, with the broker position), and ``lane=quarantine`` is returned.
    """
    out_dir = out_dir or fresh_dir(spark, "price-lanes")
    staged = fresh_dir(spark, "priced-ticks")
    ticks = counted_ticks(spark, tables_dir, ["price", "volume", "ts", "timestamp", "partition", "offset"])
    ticks.withColumn("date", F.date_format("event_time", "yyyy-MM-dd")).write.parquet(staged)
    marked = market.mark_outliers(spark.read.parquet(staged), max_pct)
    lane = F.when(F.col("outlier"), "quarantine").otherwise("valid")
    write_table(marked.withColumn("lane", lane).drop("outlier", "date"), out_dir, partition_by=["lane"])
    return spark.read.parquet(out_dir).where("lane = 'quarantine'").select(
        "partition", "offset", "symbol", "event_time", "price", "typical_price"
    )
