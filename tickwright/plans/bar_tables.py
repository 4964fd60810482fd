"""Jobs over the date-partitioned bar table: write, read one day, compact,
reconcile two bar sources, and merge late ticks into stored bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import duration_micros
from tickwright.operators.bars import aggregate_bars, bucket_ticks
from tickwright.operators.dedup import keep_first
from tickwright.plans.archive import archive_bars, archive_ticks
from tickwright.plans.bars import minute_bars
from tickwright.plans.common import topic_ticks
from tickwright.schemas import BAR_COLUMNS
from tickwright.session import fresh_dir, require_made_here
from tickwright.sinks.files import compact_partitions, compacted_copy, read_bar_table, write_bars, write_table

DEFAULT_DAY = "2026-03-04"


def bars_parquet_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-minute bars to Parquet partitioned by date; read the table back."""
    path = out_dir or fresh_dir(spark, "bars-parquet")
    write_bars(minute_bars(spark, tables_dir), path)
    return read_bar_table(spark, path).select(*BAR_COLUMNS)


def bars_csv_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-minute bars to CSV with headers, partitioned by date; read back."""
    path = out_dir or fresh_dir(spark, "bars-csv")
    write_bars(minute_bars(spark, tables_dir), path, fmt="csv")
    return read_bar_table(spark, path, fmt="csv").select(*BAR_COLUMNS)


def bars_for_day(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Bars of one day from a bar table; the filter on the partition column
    prunes every other date folder at planning time."""
    return read_bar_table(spark, path).where(F.col("date") == F.lit(day)).select(*BAR_COLUMNS)


def bars_for_date(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                  table_dir: str | None = None) -> DataFrame:
    """One day's bars from the bar table (written first when no table is given)."""
    if table_dir is None:
        table_dir = fresh_dir(spark, "bars-table")
        write_bars(minute_bars(spark, tables_dir), table_dir)
    return bars_for_day(spark, table_dir, day)


def bar_partition_compaction(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Compact every date partition of the bar table; report bars per date after.

    Without a table, one is first written the way a stream writes it, several
    small files per date, and compacted in place. A given table stays as it is
    and is compacted into ``out_dir``, a new folder.
    """
    if table_dir is None:
        table_dir = fresh_dir(spark, "bars-table")
        write_table(minute_bars(spark, tables_dir), table_dir, partition_by=["date"])
        compacted = compact_partitions(spark, table_dir, fresh_dir(spark, "bars-compaction-staging"))
    else:
        compacted = compacted_copy(spark, table_dir, out_dir or fresh_dir(spark, "bars-compacted"))
    return compacted.groupBy(F.col("date").cast("string").alias("date")).agg(
        F.count(F.lit(1)).alias("bars")
    )


def reconcile_bars(left: DataFrame, right: DataFrame, *, left_name: str, right_name: str,
                   rel: float = 1e-9) -> DataFrame:
    """Keys (symbol, window_start) whose bars differ or exist on one side only.

    ``status`` is ``only_<left_name>``, ``only_<right_name>`` or ``differ``.
    Averages match within ``rel``; other measures exactly; NaN equals NaN.
    """
    keys = ["symbol", "window_start"]
    measures = ["price_avg", "price_min", "price_max", "price_first", "price_last"]
    l = left.select(*keys, *[F.col(m).alias(f"l_{m}") for m in measures], F.lit(True).alias("l_here"))
    r = right.select(*keys, *[F.col(m).alias(f"r_{m}") for m in measures], F.lit(True).alias("r_here"))
    joined = l.join(r, [l[k].eqNullSafe(r[k]) for k in keys], "full_outer").select(
        *[F.coalesce(l[k], r[k]).alias(k) for k in keys], *[c for c in l.columns + r.columns if c not in keys]
    )

    def same(m: str) -> F.Column:
        a, b = F.col(f"l_{m}"), F.col(f"r_{m}")
        both_nan = F.isnan(a) & F.isnan(b)
        if m == "price_avg":
            near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
            equal = a.eqNullSafe(b) | F.coalesce(near, F.lit(False))
        else:
            equal = a.eqNullSafe(b)
        return equal | F.coalesce(both_nan, F.lit(False))

    all_same = same(measures[0])
    for m in measures[1:]:
        all_same = all_same & same(m)
    status = (
        F.when(F.col("r_here").isNull(), F.lit(f"only_{left_name}"))
        .when(F.col("l_here").isNull(), F.lit(f"only_{right_name}"))
        .when(~all_same, F.lit("differ"))
    )
    return joined.select(*keys, status.alias("status")).where(F.col("status").isNotNull())


def bar_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars from the topic against bars rebuilt from the archive."""
    stream_side = minute_bars(spark, tables_dir)
    archive_side = archive_bars(archive_ticks(spark, tables_dir))
    return reconcile_bars(stream_side, archive_side, left_name="stream", right_name="archive")


# Tick columns both sources share, and the order that picks the counted copy:
# the time a copy was stored or delivered, then its broker position.
_MERGE_TICKS = ["symbol", "price", "ts_epoch_ms", "event_time", "arrived", "partition", "offset"]


def _archive_side(rows: DataFrame) -> DataFrame:
    return rows.select(
        "symbol", "price", "ts_epoch_ms", "event_time", F.col("write_time").alias("arrived"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
    )


def _message_side(ticks: DataFrame) -> DataFrame:
    return ticks.select(
        "symbol", "price", "ts_epoch_ms", "event_time", F.col("timestamp").alias("arrived"),
        "partition", "offset",
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys`` where a null key matches a null key (a
    null symbol is one symbol)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def _touched_days(bucketed: DataFrame) -> list[dt.date]:
    """UTC days holding a window of the new ticks; one row per day reaches the
    driver, so the list is bounded by the calendar, not by the data."""
    day = F.to_date(F.timestamp_micros(F.col("window_us")))
    rows = bucketed.select(day.alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def _within_days(df: DataFrame, time_col: str, days: list[dt.date], reach_us: int) -> DataFrame:
    """Rows whose ``time_col`` falls in a window starting on one of ``days``
    (UTC): ranges of consecutive days, each extended by ``reach_us`` for a
    window that runs past midnight. Parquet readers use them to skip row groups."""
    if not days:
        return df.where(F.lit(False))
    ranges, start, prev = [], days[0], days[0]
    for d in days[1:]:
        if d != prev + dt.timedelta(days=1):
            ranges.append((start, prev))
            start = d
        prev = d
    ranges.append((start, prev))
    t = F.col(time_col)
    cond = None
    for a, b in ranges:
        lo = dt.datetime.combine(a, dt.time(), dt.timezone.utc)
        hi = dt.datetime.combine(b + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        hi += dt.timedelta(microseconds=reach_us)
        c = (t >= F.lit(lo)) & (t < F.lit(hi))
        cond = c if cond is None else cond | c
    return df.where(cond)


def merge_late_ticks(spark: SparkSession, table_dir: str, stored_ticks: DataFrame,
                     new_ticks: DataFrame, size: str = "1 minute", *, into: str | None = None) -> None:
    """Upsert the bars touched by ``new_ticks`` into the bar table at ``table_dir``.

    Bars keep no tick counts or open/close times, so a touched bar is rebuilt
    from all its ticks: the stored ticks of the touched (symbol, minute) keys
    plus the new ones. Only the dates holding a touched bar are rewritten
    (dynamic partition overwrite); untouched bars of those dates are copied as
    they are. Both tick frames hold ``_MERGE_TICKS``. Only a table that this run
    created has its date folders replaced; for any other, name a new folder
    ``into`` which the whole merged table is written, and the old one stays.
    """
    if into is None:
        require_made_here(table_dir)
    # The new ticks are bucketed once and staged, so the source is read and
    # parsed once although the keys and the rebuild both use them.
    staged_new = fresh_dir(spark, "bar-merge-new-ticks")
    write_table(bucket_ticks(new_ticks.select(*_MERGE_TICKS), size), staged_new)
    new_b = spark.read.parquet(staged_new)
    touched = new_b.select("symbol", "window_us").distinct()
    days = _touched_days(new_b)

    stored = _within_days(stored_ticks.select(*_MERGE_TICKS), "event_time", days, duration_micros(size))
    old_b = bucket_ticks(stored, size)
    old_touched = _null_safe_join(old_b, touched, ["symbol", "window_us"], "left_semi")
    union = old_touched.unionByName(new_b)
    deduped = keep_first(
        union, ["symbol", "ts_epoch_ms", "window_us"],
        # Copies stored in one batch tie on all but their content.
        ["arrived", "partition", "offset", "price", "event_us"], ["price", "event_us"],
    )
    rebuilt = aggregate_bars(deduped, size).select(*BAR_COLUMNS)

    staging = fresh_dir(spark, "bar-merge-staging")
    write_table(rebuilt, staging)
    fresh = spark.read.parquet(staging)
    whole = read_bar_table(spark, table_dir)
    affected = F.coalesce(F.col("date").isin([d.isoformat() for d in days]), F.lit(False))
    current = whole.where(affected)
    kept = _null_safe_join(
        current, fresh.select("symbol", "window_start"), ["symbol", "window_start"], "left_anti",
    )
    merged = kept.select(*BAR_COLUMNS).unionByName(fresh.select(*BAR_COLUMNS))
    if into is not None:
        write_bars(merged.unionByName(whole.where(~affected).select(*BAR_COLUMNS)), into, mode="error")
        return
    staged_merge = fresh_dir(spark, "bar-merge-dates")
    write_table(merged, staged_merge, partition_by=["date"])
    write_bars(read_bar_table(spark, staged_merge), table_dir, mode="overwrite")


def bar_late_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Start from the archive's bars, merge the topic's ticks, return the table.

    A given table stays as it is; the merged one is written to ``out_dir``, a new folder.
    """
    stored = archive_ticks(spark, tables_dir)
    if table_dir is None:
        table_dir = fresh_dir(spark, "bars-table")
        write_bars(archive_bars(stored), table_dir)
    else:
        out_dir = out_dir or fresh_dir(spark, "bars-merged")
    new = _message_side(topic_ticks(spark, tables_dir))
    merge_late_ticks(spark, table_dir, _archive_side(stored), new, into=out_dir)
    return read_bar_table(spark, out_dir or table_dir).select(*BAR_COLUMNS)


__all__ = [
    "bar_late_upsert",
    "bar_partition_compaction",
    "bar_reconcile",
    "bars_csv_write",
    "bars_for_date",
    "bars_parquet_write",
    "merge_late_ticks",
    "reconcile_bars",
]
