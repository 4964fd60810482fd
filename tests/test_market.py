"""Unbroken prices, movers, close checks and coverage on small made-up bars and ticks."""

import datetime as dt
import math

import pytest

from tests.helpers import messages, tick
from tickwright.operators import market
from tickwright.operators.messages import parse_ticks

BARS = "symbol string, window_start timestamp, window_end timestamp, price_last double, date string"
NAN = float("nan")


def bars(spark, *rows):
    """Rows of symbol, "day hh:mm" in March 2026, and last price."""
    made = []
    for symbol, text, price in rows:
        at = dt.datetime.strptime(f"2026-03-{text}", "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)
        made.append((symbol, at, at + dt.timedelta(minutes=1), price, at.strftime("%Y-%m-%d")))
    return spark.createDataFrame(made, BARS)


def test_prices_are_carried_over_gaps_within_a_day(spark):
    table = bars(spark, ("A", "02 23:57", None), ("A", "02 23:59", 10.0), ("A", "03 14:30", NAN), ("A", "03 14:32", None),
                 ("A", "03 14:33", 12.0), ("B", "03 14:31", 5.0))
    found = {(r["symbol"], r["minute"].strftime("%d %H:%M")): (r["price"], r["has_bar"]) for r in market.unbroken_minutes(table).collect()}
    assert math.isnan(found.pop(("A", "03 14:30"))[0]) and math.isnan(found.pop(("A", "03 14:31"))[0])
    price, has_bar = found.pop(("A", "03 14:32"))
    assert math.isnan(price) and has_bar
    assert found == {
        ("A", "02 23:57"): (None, True), ("A", "02 23:58"): (None, False), ("A", "02 23:59"): (10.0, True),
        ("A", "03 14:33"): (12.0, True), ("B", "03 14:31"): (5.0, True),
    }


def test_movers_share_ranks_and_reach_back_over_missing_days(spark):
    closes = {"A": (10.0, 11.0), "B": (20.0, 22.0), "C": (0.0, 5.0), "D": (10.0, NAN), "E": (10.0, 9.0)}
    rows = [(s, f"{day} 15:00", price) for s, both in closes.items() for day, price in zip(("02", "05"), both)]
    table = bars(spark, *rows, ("A", "04 15:00", None), ("A", "05 16:00", None), ("F", "05 15:00", 1.0))
    found = {r["symbol"]: (r["previous_close"], r["rank"]) for r in market.movers(table).collect()}
    assert found == {"D": (10.0, 1), "A": (10.0, 2), "B": (20.0, 2), "E": (10.0, 4), "C": (0.0, None)}


def test_closes_of_both_sides_stay(spark):
    at = dt.datetime(2026, 3, 2, 15, 1, tzinfo=dt.timezone.utc)
    late = at + dt.timedelta(minutes=5)
    closes = [("a ", at, 9.0), ("A", at, 10.0), ("A", late, 3.0), ("A", late, None), (" ", at, 1.0), (None, at, 1.0)]
    theirs = spark.createDataFrame(closes, "symbol string, bar_time timestamp, close double")
    found = market.close_differences(bars(spark, ("A", "02 15:00", 11.0), ("B", "02 15:00", 2.0), ("A", "02 15:04", None)), theirs)
    rows = {(r["symbol"], r["price_last"], r["close"]): r["diff_pct"] for r in found.collect()}
    assert rows == {("A", 11.0, 10.0): pytest.approx(10.0), ("B", 2.0, None): None, ("A", None, 3.0): None}


def test_coverage_counts_a_symbol_alike_on_every_list(spark):
    lists = spark.createDataFrame([("x", "A"), ("y", "A"), ("y", "SILENT")], "name string, symbol string")
    sent = [tick(" a", 1.0, "2026-03-02T15:00:00Z")] * 2 + [tick("A", None, "2026-03-02T15:02:00Z"), tick("B", 1.0, "2026-03-02T15:00:00Z"),
            '{"symbol": "A", "ts": "no time"}', None]
    ticks = parse_ticks(messages(spark, sent))
    found = {(r["name"], r["symbol"]): (r["messages"], r["minutes"], r["last_seen"]) for r in market.coverage(lists, ticks).collect()}
    last = parse_ticks(messages(spark, sent)).where("offset = 4").first()["timestamp"]
    assert found == {("x", "A"): (4, 2, last), ("y", "A"): (4, 2, last), ("y", "SILENT"): (0, 0, None)}


def test_index_holds_values_and_ends_with_the_day(spark):
    table = bars(spark, ("A", "02 14:30", 10.0), ("B", "02 14:31", 50.0), ("A", "02 14:32", 11.0), ("A", "02 14:33", NAN),
                 ("B", "02 14:34", 0.0), ("B", "03 14:30", 7.0))
    lists = spark.createDataFrame([("x", "A"), ("x", "B"), ("y", "B"), ("z", "NONE")], "name string, symbol string")
    found = {(r["name"], r["minute"].strftime("%d %H:%M")): (r["symbols"], r["level"]) for r in market.index_levels(table, lists).collect()}
    assert found == {
        ("x", "02 14:30"): (1, 100.0), ("x", "02 14:31"): (2, 100.0), ("x", "02 14:32"): (2, pytest.approx(105.0)),
        ("x", "03 14:30"): (1, 100.0), ("y", "02 14:31"): (1, 100.0), ("y", "03 14:30"): (1, 100.0),
    }


def test_correlations_need_changes_in_common_hours(spark):
    prices = {"A": (10, 11, 10, 12), "B": (20, 22, 20, 24), "C": (12, 11, 12, None), "D": (5, 5, 5, 5), "E": (1, None, 3, None)}
    rows = [(s, f"02 {14 + k}:{10 * k:02}", float(p)) for s, of in prices.items() for k, p in enumerate(of) if p]
    found = {(r["symbol_a"], r["symbol_b"]): (r["hours"], r["correlation"]) for r in market.hourly_correlations(bars(spark, *rows)).collect()}
    assert found == {
        ("A", "B"): (3, pytest.approx(1.0)), ("A", "C"): (2, pytest.approx(-1.0)), ("A", "D"): (3, None),
        ("B", "C"): (2, pytest.approx(-1.0)), ("B", "D"): (3, None), ("C", "D"): (2, None),
    }


def priced(spark, *rows):
    at = dt.datetime(2026, 3, 2, 15, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s, at, "2026-03-02", p, v) for s, p, v in rows],
                                 "symbol string, event_time timestamp, date string, price double, volume long")


def test_volume_weighted_prices_add_up_exactly(spark):
    big = 2**62
    table = priced(spark, ("A", 10.0, 100), ("A", 12.0, 300), ("A", None, 5), ("A", 9.0, 0), ("A", 9.0, None), ("B", 2.0, big),
                   ("B", 2.0, big), ("B", 2.0, big + 1), ("C", NAN, 1), ("D", 1.0, -4))
    found = {r["symbol"]: (r["ticks"], int(r["volume"]), r["vwap"]) for r in market.volume_weighted(table).collect()}
    assert math.isnan(found.pop("C")[2])
    assert found == {"A": (2, 400, 11.5), "B": (3, 3 * big + 1, 2.0)}


def test_outliers_are_far_from_the_median(spark):
    table = priced(spark, *(("A", p, 1) for p in (10.0, 10.2, 0.0, 10.1, NAN, None)), ("B", float("inf"), 1), ("C", -5.0, 1), ("C", -5.0, 1),
                   ("C", -6.0, 1), ("C", -6.5, 1), ("C", -5.0, 1))
    rows = market.mark_outliers(table).where("outlier").collect()
    found = sorted((r["symbol"], str(r["price"]), r["typical_price"]) for r in rows)
    assert found == [("A", "0.0", 10.05), ("A", "nan", 10.05), ("B", "inf", None), ("C", "-6.5", -5.0)]
