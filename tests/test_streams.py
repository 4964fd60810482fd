import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import messages, tick
from tickwright.operators.messages import decode_messages, parse_ticks
from tickwright.plans import ticks as tick_jobs
from tickwright.streaming import jobs, live
from tickwright.streaming.bars import stream_bars
from tickwright.streaming.dedup import stream_dedup_ticks
from tickwright.streaming.runner import StreamGroup, file_sink, run_until_done


def _rows(df):
    def key(row):
        return tuple((v is not None, str(v)) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def _deliver(spark, folder, batches):
    """Write each batch of payloads as one file, in order, with rising modification times."""
    offset = 0
    for i, payloads in enumerate(batches):
        df = messages(spark, payloads, start=dt.datetime(2026, 3, 2, 15, 0, tzinfo=dt.timezone.utc)
                      + dt.timedelta(minutes=i))
        df = df.withColumn("offset", F.col("offset") + F.lit(offset))
        offset += len(payloads)
        df.coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and not getattr(_deliver, "seen", set()).__contains__(path):
                os.utime(path, (1_000_000 + i, 1_000_000 + i))
                _deliver.seen = getattr(_deliver, "seen", set()) | {path}


def test_late_tick_in_open_window_counts_and_closed_window_drops(spark, scratch):
    # Made-up ticks: batch 1 moves the watermark to 14:38:30. Spark filters
    # late rows by the previous batch's watermark, so batch 2 is a filler and
    # batch 3 brings one tick behind the watermark whose window is still open
    # and one whose window has closed.
    topic = f"{scratch}/topic"
    _deliver(spark, topic, [
        [tick("A", 1.0, "2026-03-02T14:30:00.000000+00:00"), tick("A", 2.0, "2026-03-02T14:40:30.000000+00:00")],
        [tick("B", 9.0, "2026-03-02T14:40:00.000000+00:00")],
        [tick("A", 3.0, "2026-03-02T14:38:10.000000+00:00"), tick("A", 4.0, "2026-03-02T14:30:30.000000+00:00")],
        [tick("A", 5.0, "2026-03-02T15:00:00.000000+00:00")],
    ])
    ticks = parse_ticks(jobs.topic_stream(spark, topic, files_per_trigger=1))
    bars = stream_bars(ticks, "1 minute", "2 minutes")
    (query,) = run_until_done(spark, [file_sink(bars, f"{scratch}/bars", f"{scratch}/ck", partition_by=["date"])])
    got = {r["window_start"].strftime("%H:%M"): r["price_avg"]
           for r in spark.read.parquet(f"{scratch}/bars").where("symbol = 'A'").collect()}
    assert got == {"14:30": 1.0, "14:38": 3.0, "14:40": 2.0}
    dropped = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    assert dropped >= 1


def test_dedup_state_is_evicted_behind_the_watermark(spark, scratch):
    topic = f"{scratch}/topic"
    same = tick("A", 1.0, "2026-03-02T14:30:00.000000+00:00")
    _deliver(spark, topic, [[same, same], [same, tick("A", 2.0, "2026-03-02T15:30:00.000000+00:00")]])
    kept = stream_dedup_ticks(parse_ticks(jobs.topic_stream(spark, topic, files_per_trigger=1)))
    (query,) = run_until_done(spark, [file_sink(kept, f"{scratch}/out", f"{scratch}/ck")])
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 2
    assert out.where("price = 1.0").first()["offset"] == 0
    state = [op.numRowsTotal for op in query.lastProgress.stateOperators]
    assert max(state) <= 1


def test_restart_on_checkpoint_equals_one_run(spark, small_tables):
    resumed = jobs.bars_resume_after_stop(spark, small_tables, rows_per_batch=500, stop_after=2)
    once = jobs.uninterrupted_capped_bars(spark, small_tables, rows_per_batch=500)
    assert resumed.count() == resumed.select("symbol", "window_start").distinct().count()
    assert _rows(resumed) == _rows(once)


def test_capped_batches_stay_under_the_limit(spark, small_tables):
    per_batch = jobs.stream_intake_limit(spark, small_tables).collect()
    assert sum(r["input_rows"] for r in per_batch) == 2400
    assert max(r["input_rows"] for r in per_batch) <= 10_000


@pytest.mark.parametrize("job", ["late_tick_drops", "stream_intake_limit", "stream_late_tick_count", "bars_resume_after_stop"])
def test_small_batches_keep_their_state_in_one_partition(spark, small_tables, job):
    found = f"{spark.conf.get('spark.checkpoint.dir')}/*/checkpoints/bars_parquet/state/0"
    earlier, partitions = set(glob.glob(found)), spark.conf.get("spark.sql.shuffle.partitions")
    getattr(jobs, job)(spark, small_tables)
    (state,) = set(glob.glob(found)) - earlier
    assert [p for p in os.listdir(state) if p.isdigit()] == ["0"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions != "1"


def test_stream_quarantine_equals_batch(spark, odd_tables):
    streamed = jobs.stream_tick_quarantine(spark, odd_tables)
    batch = tick_jobs.tick_quarantine(spark, odd_tables)
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_archive_stream_and_preview_keep_every_message(spark, odd_tables):
    archived = jobs.tick_archive_stream(spark, odd_tables)
    assert archived.count() == 24_000
    assert archived.where(F.col("write_time").isNull()).count() == 0
    preview = jobs.raw_message_preview(spark, odd_tables)
    decoded = tick_jobs.message_text_decode(spark, odd_tables).select("value")
    assert _rows(preview.select(F.coalesce("value", F.lit("<null>")))) == _rows(
        decoded.select(F.coalesce("value", F.lit("<null>"))))


@pytest.fixture()
def small_results(spark):
    """Jobs may send no more than 1 MB to the driver."""
    conf, name = spark.sparkContext._jsc.sc().conf(), "spark.driver.maxResultSize"
    before = conf.get(name, "1g")
    conf.set(name, "1m")
    yield
    conf.set(name, before)


def _long_messages(n):
    """Texts of 5,000 letters, made up for the test."""
    return [f"message {i} " + "".join(chr(97 + (i * k) % 23) for k in range(5_000)) for i in range(n)]


def test_a_preview_sends_only_printed_rows_to_the_driver(spark, scratch, capsys, small_results):
    made_up = _long_messages(1_000)
    _deliver(spark, f"{scratch}/topic", [made_up])
    text = decode_messages(jobs.topic_stream(spark, f"{scratch}/topic")).observe("seen", F.count(F.lit(1)).alias("rows"))
    (query,) = run_until_done(spark, [jobs.preview(text, rows=3)])
    printed = capsys.readouterr().out
    assert all(m in printed for m in made_up[:3]) and made_up[3] not in printed
    assert sum(p.observedMetrics["seen"]["rows"] for p in query.recentProgress if p.observedMetrics) == 1_000


def test_raw_messages_are_kept_but_not_sent_to_the_driver(spark, scratch, small_results):
    _deliver(spark, f"{scratch}/tick_messages.parquet", [_long_messages(1_000)])
    assert jobs.raw_message_preview(spark, scratch).where("length(value) > 5000").count() == 1_000


@pytest.mark.parametrize("failing", [0, 1])
def test_a_failed_query_stops_the_group(spark, scratch, failing):
    topic = f"{scratch}/topic"
    _deliver(spark, topic, [[tick("A", 1.0, "2026-03-02T14:30:00Z")]])
    streams = [jobs.topic_stream(spark, topic) for _ in range(2)]
    streams[failing] = streams[failing].select(F.raise_error(F.lit("made-up failure")).alias("value"))
    group = StreamGroup(spark)
    for k, stream in enumerate(streams):
        group.add(file_sink(stream, f"{scratch}/{k}", f"{scratch}/ck-{k}").trigger(processingTime="1 second").start())
    with pytest.raises(RuntimeError):
        group.wait(poll_seconds=30)
    assert not any(q.isActive for q in group.queries)


def test_more_batches_than_the_default_history_all_count(spark, small_tables):
    name = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(name)
    spark.conf.set(name, 2)
    try:
        _, queries = jobs._capped_bar_run(spark, small_tables, rows=400)
        assert spark.conf.get(name) == "2"
    finally:
        spark.conf.set(name, before)
    rows = jobs._progress_rows(spark, queries).where("input_rows > 0").collect()
    assert len(rows) >= 6 and sum(r["input_rows"] for r in rows) == 2400


def test_a_resumed_quarantine_loses_and_repeats_nothing(spark, small_tables, scratch):
    first = _rows(jobs.stream_tick_quarantine(spark, small_tables, root=scratch))
    assert _rows(jobs.stream_tick_quarantine(spark, small_tables, root=scratch)) == first


def test_quote_publishing_goes_on_where_it_stopped(spark, small_tables, scratch):
    tables, quotes = f"{scratch}/tables", spark.read.parquet(f"{small_tables}/quote_snapshots.parquet")
    for name in ("ticker_settings", "minute_closes"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    early = F.coalesce(F.dayofmonth("quote_time") < 6, F.lit(False))
    for part in (early, ~early):
        quotes.where(part).coalesce(1).write.mode("append").parquet(f"{tables}/quote_snapshots.parquet")
        published = _rows(jobs.stream_quote_publish(spark, tables, root=f"{scratch}/sent"))
    assert published == _rows(jobs.stream_quote_publish(spark, small_tables))


def test_one_future_tick_does_not_stop_the_bars(spark, scratch):
    """A made-up topic of another name, with one tick stamped a year ahead."""
    topic = f"{scratch}/topic"
    _deliver(spark, topic, [[tick("A", 1.0, "2026-03-02T15:00:00Z"), tick("A", 9.0, "2027-03-02T15:00:00Z")],
                            [tick("A", 2.0, "2026-03-02T15:01:00Z")], [tick("A", 3.0, "2026-03-02T15:10:00Z")]])
    renamed = f"{scratch}/renamed"
    for file in sorted(glob.glob(f"{topic}/*.parquet"), key=os.path.getmtime):
        spark.read.parquet(file).withColumn("topic", F.lit("quotes")).coalesce(1).write.mode("append").parquet(renamed)
    root = f"{scratch}/live"
    group = live.start_pipeline(spark, renamed, root, topic="quotes", window="1 minute", max_ahead="1 day",
                                bar_trigger="1 second", archive_trigger="1 second", rocksdb_state=False)
    with group:
        group.finish(group.queries)
    bars = spark.read.parquet(f"{root}/bars/parquet")
    assert {r["price_avg"] for r in bars.collect()} == {1.0, 2.0}
    assert [r["price"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == [9.0]
    assert spark.read.parquet(f"{root}/bars/running").where("price_avg = 3.0").count() == 1


def test_capped_stream_matches_a_batch_replay_of_its_watermark(spark, small_tables):
    """Brute force: replay the micro-batches in batch mode. A tick in batch k is
    late when its window ends at or before the watermark Spark filters with in
    that batch (greatest event time of batches up to k-2, minus 2 minutes);
    the final bars are the bars of the other ticks whose window ends at or
    before the last watermark."""
    from tickwright.operators.bars import price_bars

    root, queries = jobs._capped_bar_run(spark, small_tables, rows=400)
    files = sorted(glob.glob(f"{root}/topic/*.parquet"), key=os.path.getmtime)
    assert len(files) >= 4
    batches = [parse_ticks(spark.read.parquet(f)).withColumn("batch", F.lit(i)) for i, f in enumerate(files)]
    ticks = batches[0]
    for b in batches[1:]:
        ticks = ticks.unionByName(b)
    ticks = ticks.where(F.col("event_time").isNotNull()).cache()
    highs = {r["batch"]: r["high"] for r in ticks.groupBy("batch").agg(F.max("event_time").alias("high")).collect()}
    lag = dt.timedelta(minutes=2)
    late_mark = {}
    for k in range(len(files)):
        seen = [highs[j] for j in range(k - 1) if j in highs]
        late_mark[k] = max(seen) - lag if seen else None
    marks = spark.createDataFrame([(k, v) for k, v in late_mark.items()], "batch int, mark timestamp")
    window_end = F.timestamp_micros(
        (F.floor(F.unix_micros("event_time") / F.lit(60_000_000)) + F.lit(1)).cast("long") * F.lit(60_000_000))
    checked = ticks.join(F.broadcast(marks), "batch").withColumn(
        "late", F.coalesce(window_end <= F.col("mark"), F.lit(False)))
    final_mark = max(highs.values()) - lag
    want = price_bars(checked.where(~F.col("late")), "1 minute").where(F.col("window_end") <= F.lit(final_mark))
    got = spark.read.parquet(f"{root}/bars/parquet")
    cols = ["symbol", "window_start", "price_min", "price_max", "price_first", "price_last"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))
    dropped = sum(op.numRowsDroppedByWatermark for q in queries for p in q.recentProgress
                  for op in p.stateOperators)
    # Copies within one micro-batch are reduced to one before the watermark
    # filter, so Spark counts late keys per batch, not late rows.
    minute = F.floor(F.unix_micros("event_time") / F.lit(60_000_000))
    late_keys = checked.where("late").groupBy("batch", "symbol", "ts_epoch_ms", minute.alias("m")).count()
    assert dropped == late_keys.count() > 0
    ticks.unpersist()
