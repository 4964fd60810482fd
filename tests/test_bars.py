import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import messages, tick
from tickwright.operators.bars import bar_law_violations, price_bars
from tickwright.operators.messages import parse_ticks

W = dt.datetime(2026, 3, 2, 14, 30)


def _bars(spark, payloads, size="1 minute", **kw):
    return {(r["symbol"], r["window_start"]): r
            for r in price_bars(parse_ticks(messages(spark, payloads)), size, **kw).collect()}


def test_open_and_close_follow_event_time_not_arrival(spark):
    # Made-up ticks, delivered out of time order.
    got = _bars(spark, [
        tick("A", 12.0, "2026-03-02T14:30:40.000000+00:00"),
        tick("A", 10.0, "2026-03-02T14:30:05.000000+00:00"),
        tick("A", 11.0, "2026-03-02T14:30:20.000000+00:00"),
    ])
    bar = got[("A", W)]
    assert (bar["price_first"], bar["price_last"]) == (10.0, 12.0)
    assert (bar["price_min"], bar["price_max"], bar["price_avg"]) == (10.0, 12.0, 11.0)
    assert bar["pct_change"] == 20.0
    assert bar["window_end"] == W + dt.timedelta(minutes=1) and bar["date"] == "2026-03-02"


def test_replays_count_once_and_null_prices_are_skipped(spark):
    a = tick("A", 10.0, "2026-03-02T14:30:05.000000+00:00")
    got = _bars(spark, [a, a, a, tick("A", None, "2026-03-02T14:30:50.000000+00:00"),
                        tick("A", 14.0, "2026-03-02T14:30:30.000000+00:00")])
    bar = got[("A", W)]
    assert bar["price_avg"] == 12.0 and bar["price_last"] == 14.0


def test_only_null_prices_give_a_bar_of_nulls(spark):
    got = _bars(spark, [tick("Z", None, "2026-03-02T14:30:05.000000+00:00")])
    bar = got[("Z", W)]
    assert all(bar[m] is None for m in ["price_avg", "price_min", "price_max", "price_first",
                                        "price_last", "pct_change"])


def test_nan_is_highest_and_zero_open_gives_null_change(spark):
    got = _bars(spark, [tick("N", 0.0, "2026-03-02T14:30:01.000000+00:00"),
                        tick("N", float("nan"), "2026-03-02T14:30:02.000000+00:00"),
                        tick("N", 5.0, "2026-03-02T14:30:03.000000+00:00")])
    bar = got[("N", W)]
    assert math.isnan(bar["price_max"]) and math.isnan(bar["price_avg"])
    assert bar["price_min"] == 0.0 and bar["pct_change"] is None


def test_earliest_delivered_copy_counts(spark):
    # Two different made-up ticks share symbol, stamp and minute: the first delivered counts.
    ts = "2026-03-02T14:30:05.000000+00:00"
    got = _bars(spark, [tick("A", 1.0, ts), tick("A", 2.0, ts)])
    assert got[("A", W)]["price_avg"] == 1.0


def test_unparseable_time_counts_nowhere(spark):
    got = _bars(spark, [tick("A", 1.0, "junk", ms=5), tick("A", 2.0, "2026-03-02T14:30:05Z")])
    assert got[("A", W)]["price_avg"] == 2.0 and len(got) == 1


def test_windows_of_any_size_are_epoch_aligned(spark):
    got = _bars(spark, [tick("A", 1.0, "2026-03-02T14:33:00.000000+00:00")], size="7 minutes")
    (key,) = got
    start = key[1]
    assert (start - dt.datetime(1970, 1, 1)).total_seconds() % 420 == 0
    assert start <= dt.datetime(2026, 3, 2, 14, 33) < start + dt.timedelta(minutes=7)


prices = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), prices, st.integers(0, 179)), min_size=1, max_size=25),
       st.integers(0, 2**31))
def test_bars_ignore_order_and_replays(spark, ticks, seed):
    payloads = [tick(s, p, (W + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.000000+00:00"))
                for s, p, sec in ticks]
    # Ticks sharing a key must be exact copies for order not to matter.
    unique = list({(s, sec): pl for (s, _, sec), pl in zip(ticks, payloads)}.values())
    shuffled = unique + random.Random(seed).sample(unique, k=min(3, len(unique)))
    random.Random(seed).shuffle(shuffled)
    a = _bars(spark, unique)
    b = _bars(spark, shuffled)
    assert a.keys() == b.keys()
    for k in a:
        for m in ["price_min", "price_max", "price_first", "price_last"]:
            assert a[k][m] == b[k][m]
        if a[k]["price_avg"] is not None:
            assert math.isclose(a[k]["price_avg"], b[k]["price_avg"], rel_tol=1e-12)
    bars = price_bars(parse_ticks(messages(spark, unique)), "1 minute")
    assert bar_law_violations(bars).count() == 0


def test_each_law_has_a_bar_that_breaks_it(spark):
    """Bars with one fault each, and one whose average is off by rounding alone."""
    good = {"symbol": "A", "price_min": 0.1, "price_max": 0.1, "price_avg": 0.10000000000000002, "price_first": 0.1,
            "price_last": 0.1, "start": "2026-03-02 14:30:00", "end": "2026-03-02 14:31:00", "date": "2026-03-02"}
    faults = [{}, {"price_last": 0.2}, {"price_avg": 0.11}, {"end": "2026-03-02 14:32:00"}, {"date": "2026-03-03"}]
    rows = [good | fault | {"symbol": str(k)} for k, fault in enumerate(faults)]
    bars = spark.createDataFrame(rows).selectExpr("*", "timestamp(start) window_start", "timestamp(end) window_end")
    found = {r["symbol"]: r["law"] for r in bar_law_violations(bars).collect()}
    assert found == {"1": "open_close_range", "2": "avg_range", "3": "window_size", "4": "date"}
