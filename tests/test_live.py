"""The live ingest as a whole, running bars as versions, and stamps that survive a restart."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import messages, tick
from tickwright.operators.messages import parse_ticks
from tickwright.streaming import alerts, jobs, live
from tickwright.streaming.bars import stream_bars
from tickwright.streaming.versions import VersionsSink, folded_by, latest_versions

PAYLOADS = [tick("A", price, f"2026-03-02T14:{minute}:00Z") for minute, price in ((30, 1.0), (31, 2.0), (40, 3.0))]


def deliver(spark, tables, payloads, topic="events", first=0):
    """Add payloads (made up for the test) to the topic of the table folder ``tables``."""
    rows = messages(spark, payloads).withColumn("topic", F.lit(topic)).withColumn("offset", F.col("offset") + first)
    rows.coalesce(1).write.mode("append").parquet(f"{tables}/tick_messages.parquet")


def outputs(table):
    return {r["output"]: r["rows"] for r in table.collect()}


def test_all_six_outputs_count_only_their_topic_and_are_printed(spark, scratch, request):
    deliver(spark, scratch, [*PAYLOADS, PAYLOADS[0], "{broken" + "x" * 300])
    deliver(spark, scratch, [tick("B", 9.0, "2027-03-02T14:30:00Z")], topic="Events")
    root = f"{scratch}/live"
    found = outputs(live.live_topic_ingest(spark, scratch, root=root))
    assert found == {"archive_parquet": 5, "archive_csv": 5, "bars_parquet": 2, "bars_csv": 2, "running_bars": 3, "message_preview": 5}
    captured = request.config.pluginmanager.getplugin("capturemanager")
    if captured.is_globally_capturing():  # Spark's own process prints, too
        printed = captured.read_global_capture().out
        assert "{broken" + "x" * 300 in printed and "|price_avg|" in printed and "|3.0" in printed
    assert len(os.listdir(f"{root}/checkpoints")) == 5  # one for each written table


def test_latest_skips_what_is_there_at_the_first_start(spark, scratch):
    deliver(spark, scratch, PAYLOADS)
    root = f"{scratch}/live"
    assert set(outputs(live.live_topic_ingest(spark, scratch, start="latest", root=root)).values()) == {0}
    deliver(spark, scratch, [tick("A", 4.0, "2026-03-02T15:00:00Z")], first=10)
    assert outputs(live.live_topic_ingest(spark, scratch, start="latest", root=root))["archive_parquet"] == 1


def test_a_restart_leaves_earlier_stamps(spark, scratch):
    deliver(spark, scratch, PAYLOADS)
    root = f"{scratch}/latency"
    before = {r["window_start"]: r["write_time"] for r in jobs.stream_bar_latency(spark, scratch, root).collect()}
    deliver(spark, scratch, [tick("A", 4.0, "2026-03-02T15:00:00Z")], first=10)
    after = jobs.stream_bar_latency(spark, scratch, root).collect()
    assert len(before) == 2 and len(after) == 3
    assert {r["window_start"]: r["write_time"] for r in after if r["window_start"] in before} == before
    assert {r["write_time"] for r in after if r["window_start"] not in before}.isdisjoint(before.values())
    assert all(r["latency_us"] == (r["write_time"] - r["window_end"]).total_seconds() * 1e6 for r in after)


def test_final_bars_run_without_python(spark, small_tables, capsys):
    bars = stream_bars(parse_ticks(jobs.topic_stream(spark, f"{small_tables}/tick_messages.parquet")))
    bars.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "InArrow" not in plan and "InPandas" not in plan and "Python" not in plan


def test_the_earliest_delivered_copy_counts_across_batches(spark, scratch):
    """The copy delivered first arrives in the second file."""
    deliver(spark, scratch, [tick("A", 7.0, "2026-03-02T14:30:00Z", ms=1)], first=5)
    files = len(os.listdir(f"{scratch}/tick_messages.parquet"))
    deliver(spark, scratch, [tick("A", 1.0, "2026-03-02T14:30:00Z", ms=1)], first=0)
    assert len(os.listdir(f"{scratch}/tick_messages.parquet")) > files
    deliver(spark, scratch, [tick("A", 2.0, "2026-03-02T15:30:00Z")], first=9)
    ticks = parse_ticks(jobs.topic_stream(spark, f"{scratch}/tick_messages.parquet", files_per_trigger=1))
    jobs.run_until_done(spark, [jobs.final_bar_writer(ticks, f"{scratch}/out")])
    assert [r["price_avg"] for r in spark.read.parquet(f"{scratch}/out/bars/parquet").collect()] == [1.0]


def test_repeated_snapshots_change_no_quote_bars(spark, small_tables, scratch):
    for name in ("ticker_settings", "minute_closes", "quote_snapshots"):
        table = spark.read.parquet(f"{small_tables}/{name}.parquet")
        copies = table.union(table) if name == "quote_snapshots" else table
        copies.write.parquet(f"{scratch}/{name}.parquet")
    once, twice = (sorted(map(str, jobs.watchlist_quote_bars(spark, t, topic="quotes").collect())) for t in (small_tables, scratch))
    assert once == twice and once


@pytest.mark.parametrize("repeated", [False, True])
def test_old_versions_are_folded_away(spark, scratch, monkeypatch, repeated):
    monkeypatch.setattr("tickwright.streaming.versions.FOLD", 3)
    assert [folded_by(b) for b in range(9)] == [1, 1, 3, 1, 1, 3, 1, 1, 9]
    sink = VersionsSink(f"{scratch}/v", ["key"])
    for batch in range(20):
        rows = [(None if batch % 5 == 4 else batch % 5, batch), (100 + batch, batch)]
        for _ in range(1 + (repeated and batch % 4 == 2)):
            sink(spark.createDataFrame(rows, "key long, value long"), batch)
        table = {r["key"]: r["value"] for r in latest_versions(spark, f"{scratch}/v", ["key"]).collect()}
        expected = {100 + b: b for b in range(batch + 1)}
        expected |= {(None if b % 5 == 4 else b % 5): b for b in range(batch + 1)}
        assert table == expected
    assert len([f for f in os.listdir(f"{scratch}/v") if f.startswith("batch_id")]) <= 10


def test_price_alerts_survive_a_restart(spark, scratch):
    """A bar that comes after a restart is compared with one from before, and no alert is repeated."""

    def ticks(*rows):
        return [tick(symbol, price, f"2026-03-02T{time}Z") for symbol, price, time in rows]

    root = f"{scratch}/alerts"
    deliver(spark, scratch, ticks(("A", 100.0, "14:30:00"), ("clock", 1.0, "14:33:10")))
    assert alerts.price_move_alerts(spark, scratch, root=root).collect() == []
    later = (" a", 102.0, "14:33:00"), ("A", 90.0, "14:50:00"), ("A", float("nan"), "14:51:00"), ("A", 90.5, "14:52:00")
    deliver(spark, scratch, ticks(*later, ("clock", 1.0, "15:00:00")), first=10)
    for _ in range(2):
        found = alerts.price_move_alerts(spark, scratch, root=root).collect()
        moves = [(r["symbol"], f"{r['window_start']:%H:%M}", r["previous_price"], r["change_pct"]) for r in found]
        assert moves == [("A", "14:33", 100.0, 2.0)]
