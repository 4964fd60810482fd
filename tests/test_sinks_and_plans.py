import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from tickwright.operators.bars import price_bars
from tickwright.plans import bar_tables, bars
from tickwright.schemas import ARCHIVE, ARCHIVE_COLUMNS
from tickwright.session import fresh_dir
from tickwright.sinks.files import compact_partitions, read_bar_table, read_csv_table, write_bars, write_csv, write_table

TICK_COPIES = ("symbol string, price double, ts_epoch_ms bigint, event_time timestamp, arrived timestamp, "
               "partition int, offset bigint")


def test_csv_round_trip_keeps_text_nulls_nan_and_microseconds(spark, scratch):
    # Made-up archive rows with awkward text.
    t = dt.datetime(2026, 3, 2, 14, 30, 0, 123456)
    rows = [
        ('a,"b"\nc', float("nan"), None, "", 1, t, t),
        ("", 1.5, 2, None, None, None, t),
        (None, None, None, "  padded\t", -5, t, t),
        ("\\", -0.0, 0, "x", 0, t, t),
    ]
    df = spark.createDataFrame(rows, ARCHIVE)
    write_csv(df, f"{scratch}/csv")
    back = read_csv_table(spark, f"{scratch}/csv", ARCHIVE).collect()
    header = open(glob.glob(f"{scratch}/csv/*.csv")[0]).readline().strip()
    assert header == ",".join(ARCHIVE_COLUMNS)

    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)


def test_reading_one_day_prunes_other_partitions(spark, small_tables, scratch):
    write_bars(bars.minute_bars(spark, small_tables), f"{scratch}/bars")
    day = bar_tables.bars_for_day(spark, f"{scratch}/bars", "2026-03-04")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2026-03-04" in plan
    assert day.where(F.col("date") != "2026-03-04").count() == 0


def test_compaction_keeps_rows_and_folders(spark, small_tables, scratch):
    table = fresh_dir(spark, "bars")
    write_table(bars.minute_bars(spark, small_tables).repartition(8), table, partition_by=["date"])
    before = sorted((tuple(r) for r in read_bar_table(spark, table).select("symbol", "window_start", "date").collect()),
                    key=str)
    folders = sorted(os.listdir(table))
    files_before = len(glob.glob(f"{table}/date=*/*.parquet"))
    compact_partitions(spark, table, fresh_dir(spark, "staging"))
    after = sorted((tuple(r) for r in read_bar_table(spark, table).select("symbol", "window_start", "date").collect()),
                   key=str)
    assert after == before
    assert sorted(os.listdir(table)) == folders
    assert len(glob.glob(f"{table}/date=*/*.parquet")) < files_before


def test_in_place_rewrites_refuse_foreign_tables(spark, small_tables, scratch):
    table = f"{scratch}/bars"
    write_table(bars.minute_bars(spark, small_tables), table, partition_by=["date"])
    with pytest.raises(PermissionError):
        compact_partitions(spark, table, fresh_dir(spark, "staging"))


def test_merged_copies_of_one_batch_tie_the_same_way(spark):
    at = dt.datetime(2026, 3, 3, 12, 0)
    # Made-up copies of one tick, stored in one batch with different prices.
    copies = [("A", price, 1, at, at, None, None) for price in (12.0, 10.0, 11.0)]
    late = spark.createDataFrame([("A", 20.0, 2, at, at, 0, 7)], TICK_COPIES)
    for order in (copies, copies[::-1]):
        stored, table = spark.createDataFrame(order, TICK_COPIES), fresh_dir(spark, "bars")
        write_bars(price_bars(stored, order_by=("arrived",)), table)
        bar_tables.merge_late_ticks(spark, table, stored, late)
        (bar,) = read_bar_table(spark, table).collect()
        assert (bar["price_min"], bar["price_max"]) == (10.0, 20.0)


def test_reconciling_names_each_kind_of_difference(spark):
    start = dt.datetime(2026, 3, 3, 12, 0)
    schema = "symbol string, window_start timestamp, " + ", ".join(
        f"price_{m} double" for m in ("avg", "min", "max", "first", "last"))

    def table(**lows):
        return spark.createDataFrame([(s, start, 2.0, low, 3.0, 2.0, 2.0) for s, low in lows.items()], schema)

    found = bar_tables.reconcile_bars(
        table(SAME=1.0, NAN=math.nan, LOW=1.0, LEFT=1.0), table(SAME=1.0, NAN=math.nan, LOW=1.5, RIGHT=1.0),
        left_name="stream", right_name="archive")
    assert {r["symbol"]: r["status"] for r in found.collect()} == {
        "LOW": "differ", "LEFT": "only_stream", "RIGHT": "only_archive"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_plan_is_jvm_only_and_hash_aggregated(spark, small_tables):
    plan = _plan(bars.minute_bars(spark, small_tables))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_topic_scan_reads_only_needed_columns(spark, small_tables):
    df = bars.minute_bars(spark, small_tables)
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in scan


def test_merge_rebuilds_a_window_that_runs_past_midnight(spark):
    from tickwright.plans.bar_tables import merge_late_ticks

    # Made-up ticks: 7-minute windows; the window starting 2026-03-05 23:55
    # ends 00:02 the next day.
    stored = spark.createDataFrame([
        ("A", 10.0, 1, dt.datetime(2026, 3, 6, 0, 1), dt.datetime(2026, 3, 6, 0, 1), None, None),
        ("A", 50.0, 2, dt.datetime(2026, 3, 3, 12, 0), dt.datetime(2026, 3, 3, 12, 0), None, None),
    ], TICK_COPIES)
    new = spark.createDataFrame([
        ("A", 20.0, 3, dt.datetime(2026, 3, 5, 23, 56), dt.datetime(2026, 3, 6, 1, 0), 0, 7),
    ], TICK_COPIES)
    table = fresh_dir(spark, "bars")
    write_bars(price_bars(stored, "7 minutes", order_by=("arrived",)), table)
    merge_late_ticks(spark, table, stored, new, size="7 minutes")
    got = {(r["window_start"], r["date"]): (r["price_first"], r["price_last"], r["price_avg"])
           for r in read_bar_table(spark, table).collect()}
    assert got[(dt.datetime(2026, 3, 5, 23, 55), "2026-03-05")] == (20.0, 10.0, 15.0)
    assert len(got) == 2
