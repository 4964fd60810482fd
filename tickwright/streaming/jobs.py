"""Streaming jobs over the tick topic, the tick archive and quote snapshots.

Each job takes ``(spark, tables_dir)``, runs its queries until the input
present at start is consumed (``availableNow``), and returns the table its
sink wrote, read back as a batch. :mod:`tickwright.streaming.live` runs the same
queries together and continuously.

Layout under a job's root: ``ticks/{parquet,csv}``, ``bars/{parquet,csv}``,
``checkpoints/<query>``; every sink has its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.functions import duration_micros
from tickwright.operators.bars import DELIVERY_ORDER
from tickwright.operators.messages import decode_messages, encode_ticks, parse_ticks, split_quarantine
from tickwright.operators.quotes import resolve_quotes, select_watchlist, to_ticks
from tickwright.operators.quotes import watchlist_symbols as watchlist_rows
from tickwright.plans.archive import archive_rows
from tickwright.schemas import ARCHIVE, BAR, MESSAGE, TICK_FIELDS
from tickwright.session import fresh_dir, pin_utc
from tickwright.sinks.files import CSV_OPTIONS, read_bar_table
from tickwright.sinks.topic import publish, spool_topic
from tickwright.sources.tables import read_table, read_table_stream, table_path
from tickwright.sources.topic import read_topic
from tickwright.streaming.bars import stream_bars
from tickwright.streaming.dedup import stream_dedup_ticks
from tickwright.streaming.runner import file_sink, partitions_for, progress_history, run_until_done
from tickwright.streaming.versions import latest_versions, versions_writer

LATENESS = "2 minutes"
BAR_KEYS = ["symbol", "window_start"]


# --- sources ---------------------------------------------------------------

def topic_stream(spark: SparkSession, path: str | None, *, servers: str | None = None,
                 topic: str = "events", start: str = "earliest", since: float | None = None,
                 max_per_trigger: int | None = None, files_per_trigger: int | None = None,
                 group_prefix: str | None = None) -> DataFrame:
    """The tick topic as a stream, with a fixed schema; by default from the earliest offset.

    A Kafka topic is split over the cluster's cores by ``minPartitions``; a
    folder standing in for the topic, by its files' splits; ``since`` leaves out
    its files from before that time.
    """
    pin_utc(spark)
    return read_topic(
        spark, path=path, servers=servers, topic=topic, stream=True, start=start, since=since,
        max_per_trigger=max_per_trigger, files_per_trigger=files_per_trigger,
        group_prefix=group_prefix,
    )


def _topic(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return topic_stream(spark, table_path(tables_dir, "tick_messages"), **kw)


def _spooled_topic(spark: SparkSession, tables_dir: str, root: str, rows: int) -> tuple[str, list[str]]:
    """The topic in a folder of files of at most ``rows`` records, and these files.
    A stream that reads one per micro-batch stands in for ``maxOffsetsPerTrigger``."""
    pin_utc(spark)
    spool = f"{root}/topic"
    messages = read_topic(spark, path=table_path(tables_dir, "tick_messages"))
    return spool, spool_topic(spark, messages, spool, rows_per_file=rows)


# --- writers ---------------------------------------------------------------

def final_bar_writer(ticks: DataFrame, root: str, *, size: str = "1 minute", lateness: str = LATENESS,
                     order_by: Sequence[str] = DELIVERY_ORDER, tiebreak: str | None = None,
                     price_scale: int | None = None, stamped: bool = False, name: str = "bars_parquet"):
    """Append-mode bars into ``root/bars/parquet``, partitioned by date.

    Copies sharing a dedup key count as the least by ``order_by`` (earliest
    delivered by default). ``stamped`` bars have the time of their micro-batch in
    ``write_time``; the checkpoint keeps it, so a repeated batch has it again."""
    bars = stream_bars(ticks, size, lateness, order_by=order_by, tiebreak=tiebreak,
                       price_scale=price_scale)
    if stamped:
        bars = bars.withColumn("write_time", F.current_timestamp())
    return file_sink(bars, f"{root}/bars/parquet", f"{root}/checkpoints/{name}",
                     partition_by=["date"]).queryName(f"{name}_{_tag(root)}")


def running_bar_writer(ticks: DataFrame, root: str, *, size: str = "1 minute", lateness: str = LATENESS,
                       shown: int = 20):
    """Update-mode bars: each micro-batch's changed ones are printed, ``shown`` of
    them untruncated, and kept as versions under ``root/bars/running``."""
    bars = stream_bars(ticks, size, lateness, running=True, with_date=False)
    return versions_writer(bars, f"{root}/bars/running", f"{root}/checkpoints/running", BAR_KEYS, shown).queryName(
        f"running_{_tag(root)}")


def csv_mirror_writer(spark: SparkSession, source: str, target: str, checkpoint: str,
                      schema, *, partition_by: Sequence[str] | None = None, name: str):
    """Copy a Parquet table written by a file sink to CSV, as a stream.

    The file source reads the sink's committed files only (its metadata log),
    and the CSV sink's own checkpoint makes each file copied exactly once.
    """
    copied = spark.readStream.schema(schema).parquet(source)
    return file_sink(copied, target, checkpoint, fmt="csv", options=CSV_OPTIONS,
                     partition_by=partition_by).queryName(f"{name}_{_tag(target)}")


def archive_writer(messages: DataFrame, root: str, name: str = "archive_parquet"):
    """Every message as an archive row, stamped per micro-batch, into ``root/ticks/parquet``."""
    rows = archive_rows(messages)
    return file_sink(rows, f"{root}/ticks/parquet", f"{root}/checkpoints/{name}").queryName(
        f"{name}_{_tag(root)}"
    )


def _tag(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")


def preview(stream: DataFrame, *, rows: int = 20, output_mode: str = "append"):
    """Prints whole values (untruncated), the first ``rows`` of each batch.

    Every row is read, but only printed ones go to the driver; Spark's console
    sink would gather the whole batch there."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}:")
        batch.orderBy(F.monotonically_increasing_id()).show(rows, truncate=False)

    return stream.writeStream.outputMode(output_mode).foreachBatch(show)


# --- jobs over the topic ----------------------------------------------------

def kafka_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the topic, read as a stream from the earliest offset."""
    root = fresh_dir(spark, "topic-scan")
    run_until_done(spark, [file_sink(_topic(spark, tables_dir), f"{root}/records", f"{root}/checkpoints/scan")])
    return spark.read.parquet(f"{root}/records")


def run_final_bars(spark: SparkSession, messages: DataFrame, root: str, *, size: str = "1 minute",
                   mirror_csv: bool = True) -> DataFrame:
    """Final bars of a message stream into Parquet, then the CSV copy."""
    ticks = parse_ticks(messages)
    run_until_done(spark, [final_bar_writer(ticks, root, size=size)])
    if mirror_csv:
        run_until_done(spark, [csv_mirror_writer(
            spark, f"{root}/bars/parquet", f"{root}/bars/csv", f"{root}/checkpoints/bars_csv",
            BAR, partition_by=["date"], name="bars_csv")])
    return read_bar_table(spark, f"{root}/bars/parquet")


def minute_bars_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job: final one-minute bars to date-partitioned Parquet and CSV."""
    return run_final_bars(spark, _topic(spark, tables_dir), fresh_dir(spark, "minute-bars-stream"))


def stream_bar_latency(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """How long after its window each final bar was written, in microseconds.

    Bars of ticks dated in the future have a negative latency. A later call with
    the same ``root`` goes on where the last one stopped, and bars that are
    written already keep their time.
    """
    root = root or fresh_dir(spark, "bar-latency")
    run_until_done(spark, [final_bar_writer(parse_ticks(_topic(spark, tables_dir)), root, stamped=True)])
    written = T.StructType([*BAR.fields, T.StructField("write_time", T.TimestampType())])
    latency = F.unix_micros("write_time") - F.unix_micros("window_end")
    return spark.read.schema(written).parquet(f"{root}/bars/parquet").select(
        "symbol", "window_start", "window_end", "write_time", latency.alias("latency_us")
    )


def stream_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final one-hour bars, appended when each hour closes."""
    root = fresh_dir(spark, "hourly-bars-stream")
    return run_final_bars(spark, _topic(spark, tables_dir), root, size="1 hour", mirror_csv=False)


def stream_bar_csv_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV copy of the final bar table, read back with the bar schema."""
    root = fresh_dir(spark, "bar-csv-mirror")
    run_final_bars(spark, _topic(spark, tables_dir), root)
    return read_bar_table(spark, f"{root}/bars/csv", fmt="csv")


def tick_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every message as a stamped tick to Parquet, then copy it to CSV."""
    root = fresh_dir(spark, "tick-archive-stream")
    run_until_done(spark, [archive_writer(_topic(spark, tables_dir), root)])
    run_until_done(spark, [csv_mirror_writer(
        spark, f"{root}/ticks/parquet", f"{root}/ticks/csv", f"{root}/checkpoints/archive_csv",
        ARCHIVE, name="archive_csv")])
    return spark.read.schema(ARCHIVE).parquet(f"{root}/ticks/parquet")


def _running_bars(spark: SparkSession, tables_dir: str, size: str) -> DataFrame:
    root = fresh_dir(spark, "running-bars")
    ticks = parse_ticks(_topic(spark, tables_dir))
    run_until_done(spark, [running_bar_writer(ticks, root, size=size)])
    return latest_versions(spark, f"{root}/bars/running", BAR_KEYS)


def running_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running one-minute bars; the last emitted version of each."""
    return _running_bars(spark, tables_dir, "1 minute")


def stream_running_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running one-hour bars; the last emitted version of each."""
    return _running_bars(spark, tables_dir, "1 hour")


def raw_message_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message as raw UTF-8 text, appended to a table as it is consumed; some are printed."""
    root = fresh_dir(spark, "raw-preview")
    text = decode_messages(_topic(spark, tables_dir))
    run_until_done(spark, [file_sink(text, f"{root}/text", f"{root}/checkpoints/preview"), preview(text)])
    return spark.read.parquet(f"{root}/text")


def stream_tick_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks with replays dropped across micro-batches, state bounded by the watermark."""
    root = fresh_dir(spark, "tick-dedup-stream")
    kept = stream_dedup_ticks(parse_ticks(_topic(spark, tables_dir)), "1 minute", LATENESS)
    run_until_done(spark, [file_sink(kept, f"{root}/ticks", f"{root}/checkpoints/dedup")])
    return spark.read.parquet(f"{root}/ticks")


def stream_tick_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Valid ticks and the quarantine, each appended to its own table; returns the latter.

    A later call with the same ``root`` goes on where the last one stopped.
    """
    root = root or fresh_dir(spark, "quarantine-stream")
    split = split_quarantine(_topic(spark, tables_dir))
    bad = split.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.make_valid_utf8(F.col("value").cast("string")).alias("value"), "reason"
    )
    good = split.where(F.col("reason").isNull()).select("partition", "offset", "timestamp", *TICK_FIELDS,
                                                         "event_time")
    run_until_done(spark, [
        file_sink(bad, f"{root}/quarantine", f"{root}/checkpoints/quarantine"),
        file_sink(good, f"{root}/valid", f"{root}/checkpoints/valid"),
    ])
    return spark.read.parquet(f"{root}/quarantine")


# --- capped micro-batches: late ticks, intake limit, restarts ---------------

def _progress_rows(spark: SparkSession, queries) -> DataFrame:
    """Per micro-batch of the given queries: id, input rows, rows dropped behind
    the watermark, and the watermark after the batch. Fails if a batch is missing."""
    rows = []
    for q in queries:
        progress = q.recentProgress
        if {p.batchId for p in progress} != set(range(len({p.batchId for p in progress}))):
            raise RuntimeError("the query's progress history lacks some of its batches")
        for p in progress:
            dropped = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
            wm = (p.eventTime or {}).get("watermark")
            rows.append((int(p.batchId), int(p.numInputRows), int(dropped), wm))
    schema = "batch_id bigint, input_rows bigint, dropped bigint, watermark string"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("watermark", F.to_timestamp("watermark"))


def _capped_bar_run(spark: SparkSession, tables_dir: str, rows: int = 10_000):
    root = fresh_dir(spark, "capped-bars")
    spool, files = _spooled_topic(spark, tables_dir, root, rows)
    ticks = parse_ticks(topic_stream(spark, spool, files_per_trigger=1))
    with progress_history(spark, 2 * len(files) + 10), partitions_for(spark, rows):
        queries = run_until_done(spark, [final_bar_writer(ticks, root)])
    return root, queries


def late_tick_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final bars when the topic arrives in micro-batches of at most 10,000
    messages; ticks behind the watermark are dropped (and counted per batch
    by :func:`stream_late_tick_count`)."""
    root, _ = _capped_bar_run(spark, tables_dir)
    return read_bar_table(spark, f"{root}/bars/parquet")


def stream_intake_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per micro-batch of the capped bar stream (never above 10,000)."""
    _, queries = _capped_bar_run(spark, tables_dir)
    return _progress_rows(spark, queries).where(F.col("input_rows") > 0)


def stream_late_tick_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks the capped bar stream dropped for arriving behind the watermark
    (copies of one tick within a micro-batch count once)."""
    _, queries = _capped_bar_run(spark, tables_dir)
    progress = _progress_rows(spark, queries)
    return progress.agg(
        F.sum("input_rows").alias("messages"), F.sum("dropped").alias("dropped_late"),
        F.count(F.lit(1)).alias("batches"),
    )


def bars_resume_after_stop(spark: SparkSession, tables_dir: str, *, rows_per_batch: int = 5_000,
                           stop_after: int = 2) -> DataFrame:
    """Final bars of a stream stopped while it can see only the topic's first
    ``stop_after`` files, then restarted twice on its checkpoint with the whole
    topic in sight (the second restart finds nothing new).

    The first run uses a processing-time trigger and is stopped as a live
    query is: once it has committed the last batch it can see, possibly in
    the middle of a following no-data batch. The result equals one
    uninterrupted run over the whole topic (:func:`uninterrupted_capped_bars`).
    """
    if stop_after < 1:
        raise ValueError("stop_after must be at least 1")
    pin_utc(spark)
    root = fresh_dir(spark, "resume-bars")
    spool, files = _spooled_topic(spark, tables_dir, root, rows_per_batch)
    names = ",".join(f.rsplit("/", 1)[-1] for f in files[:stop_after])
    first = (
        spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", f"{{{names}}}").parquet(spool)
    )
    with partitions_for(spark, rows_per_batch):  # restarts take their number from the checkpoint
        query = final_bar_writer(parse_ticks(first), root).trigger(processingTime="0 seconds").start()
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress and int(progress["batchId"]) >= min(stop_after, len(files)) - 1:
                break
            query.awaitTermination(0.2)
        if query.exception():
            raise RuntimeError("bar stream failed") from query.exception()
    finally:
        query.stop()
    for _ in range(2):
        restarted = final_bar_writer(parse_ticks(topic_stream(spark, spool, files_per_trigger=1)), root)
        run_until_done(spark, [restarted])
    return read_bar_table(spark, f"{root}/bars/parquet")


def uninterrupted_capped_bars(spark: SparkSession, tables_dir: str, rows_per_batch: int = 5_000) -> DataFrame:
    """The same capped bar stream run once without stopping, for comparison."""
    root, _ = _capped_bar_run(spark, tables_dir, rows_per_batch)
    return read_bar_table(spark, f"{root}/bars/parquet")


def stream_watermark_progress(spark: SparkSession, tables_dir: str, lateness: str = LATENESS) -> DataFrame:
    """The watermark the minute-bar stream reaches over the whole topic, and
    the (symbol, minute) windows still open in its state.

    The greatest event time is observed on the stream itself (a metric of each
    micro-batch); the watermark is that instant minus ``lateness``. Spark keeps
    its own watermark in whole milliseconds, which this report does not round.
    """
    root = fresh_dir(spark, "watermark-progress")
    ticks = parse_ticks(_topic(spark, tables_dir)).observe(
        "event_time_seen", F.max(F.unix_micros("event_time")).alias("max_event_us")
    )
    queries = run_until_done(spark, [final_bar_writer(ticks, root)])
    seen = []
    for p in queries[0].recentProgress:
        metric = (p.observedMetrics or {}).get("event_time_seen")
        if metric is not None and metric["max_event_us"] is not None:
            seen.append(int(metric["max_event_us"]))
    last = queries[0].lastProgress
    open_windows = 0
    for op in last.get("stateOperators", []):
        if op.get("operatorName") == "stateStoreSave":
            open_windows = int(op.get("numRowsTotal", 0))
    high = max(seen) if seen else None
    lateness_us = duration_micros(lateness)
    one = spark.createDataFrame([(high, open_windows)], "max_event_us bigint, open_windows bigint")
    return one.select(
        F.timestamp_micros("max_event_us").alias("max_event_time"),
        (F.timestamp_micros("max_event_us") - F.expr(f"INTERVAL {lateness_us} MICROSECONDS")).alias("watermark"),
        "open_windows",
    )


# --- archive and quotes -----------------------------------------------------

def stream_archive_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up: final minute bars from the archive folder read as a file stream."""
    pin_utc(spark)
    root = fresh_dir(spark, "archive-bars-stream")
    rows = read_table_stream(spark, tables_dir, "archived_ticks")
    run_until_done(spark, [final_bar_writer(rows, root, order_by=["write_time"])])
    return read_bar_table(spark, f"{root}/bars/parquet")


def watchlist_quote_bars(spark: SparkSession, tables_dir: str, *, topic: str = "events",
                         root: str | None = None) -> DataFrame:
    """From quotes to final one-minute bars by way of the topic.

    The priced quotes of all symbols on any watchlist are published as tick
    messages, which the final-bar job then reads as a stream. Of ticks that share
    symbol and millisecond, the earliest counts, then the one with the lowest
    price; so repeated snapshots change nothing, in whatever order they arrive.
    """
    pin_utc(spark)
    root = root or fresh_dir(spark, "quote-bars")
    listed = watchlist_rows(read_table(spark, tables_dir, "ticker_settings")).select("symbol")
    quotes = select_watchlist(read_table(spark, tables_dir, "quote_snapshots"), listed)
    resolved = resolve_quotes(quotes, read_table(spark, tables_dir, "minute_closes"))
    publish(encode_ticks(to_ticks(resolved)), path=f"{root}/topic", topic=topic)
    ticks = parse_ticks(topic_stream(spark, f"{root}/topic", topic=topic))
    run_until_done(spark, [final_bar_writer(ticks, root, order_by=("event_time", "price"))])
    return read_bar_table(spark, f"{root}/bars/parquet")


def stream_quote_publish(spark: SparkSession, tables_dir: str, deployment: str = "default",
                         *, servers: str | None = None, topic: str = "events", root: str | None = None) -> DataFrame:
    """Publish watched quote snapshots as tick messages as they arrive.

    Each micro-batch is resolved as a table: the watchlist filter, fallback
    fields, and the history fill against closes of that batch's time range
    (the as-of join needs a window, so it runs per micro-batch). A retried
    batch republishes its messages: at least once. A later call with the same
    ``root`` goes on where the last one stopped. Returns the messages published
    under ``root`` so far, also where a broker gets them.
    """
    pin_utc(spark)
    root = root or fresh_dir(spark, "quote-publish-stream")
    settings = read_table(spark, tables_dir, "ticker_settings")
    listed = watchlist_rows(settings).where(F.col("name") == F.lit(deployment)).select("symbol")
    closes = read_table(spark, tables_dir, "minute_closes")
    snapshots = read_table_stream(spark, tables_dir, "quote_snapshots")
    watched = select_watchlist(snapshots, listed)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            span = batch.agg(F.min("quote_time").alias("lo"), F.max("quote_time").alias("hi")).first()
            near = closes
            if span and span["lo"] is not None:
                near = closes.where(
                    (F.col("bar_time") >= F.lit(span["lo"]) - F.expr("INTERVAL 25 HOURS"))
                    & (F.col("bar_time") <= F.lit(span["hi"]))
                )
            messages = encode_ticks(to_ticks(resolve_quotes(batch, near)))
            sent = f"{root}/topic/batch_id={batch_id}"
            messages.write.mode("overwrite").parquet(sent)
            if servers:
                publish(spark.read.parquet(sent), servers=servers, topic=topic)
        finally:
            batch.unpersist()

    query = (
        watched.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{root}/checkpoints/publish")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception():
        raise RuntimeError("quote publish stream failed") from query.exception()
    return spark.read.parquet(f"{root}/topic").drop("batch_id")


__all__ = [
    "bars_resume_after_stop",
    "kafka_topic_scan",
    "late_tick_drops",
    "minute_bars_stream",
    "preview",
    "raw_message_preview",
    "running_minute_bars",
    "stream_archive_bars",
    "stream_bar_latency",
    "stream_bar_csv_mirror",
    "stream_hourly_bars",
    "stream_intake_limit",
    "stream_late_tick_count",
    "stream_quote_publish",
    "stream_running_hourly_bars",
    "stream_tick_dedup",
    "stream_tick_quarantine",
    "stream_watermark_progress",
    "tick_archive_stream",
    "uninterrupted_capped_bars",
    "watchlist_quote_bars",
]
