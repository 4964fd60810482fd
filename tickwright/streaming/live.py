"""The live ingest of one topic: all its outputs as one group of queries.

Layout under ``root``: ``ticks/{parquet,csv}`` (every message, parsed),
``bars/{parquet,csv}`` (final bars, partitioned by date), ``bars/running``
(versions of running bars), ``quarantine`` and ``checkpoints/<query>``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import duration_micros
from tickwright.operators.messages import decode_messages, parse_ticks
from tickwright.schemas import ARCHIVE, BAR
from tickwright.session import fresh_dir, pin_utc
from tickwright.sinks.files import read_bar_table, read_csv_table
from tickwright.sources.tables import table_path
from tickwright.streaming.jobs import (
    BAR_KEYS,
    LATENESS,
    archive_writer,
    csv_mirror_writer,
    final_bar_writer,
    preview,
    running_bar_writer,
    topic_stream,
)
from tickwright.streaming.runner import StreamGroup, file_sink, progress_history, with_trigger
from tickwright.streaming.versions import latest_versions

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _await_sink_log(group: StreamGroup, path: str, timeout_s: float = 600.0) -> None:
    """Wait until the file sink writing ``path`` has created its metadata log."""
    jvm = group.spark.sparkContext._jvm
    log = jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata")
    fs = log.getFileSystem(group.spark.sparkContext._jsc.hadoopConfiguration())
    deadline = time.time() + timeout_s
    while not fs.exists(log):
        group.raise_failure()
        if time.time() > deadline:
            raise TimeoutError(f"no sink log under {path} after {timeout_s} s")
        time.sleep(0.5)


def _start_mirrors(spark: SparkSession, group: StreamGroup, root: str, archive_trigger: str, bar_trigger: str) -> None:
    """Start the CSV copies of the archive and the bar table under ``root``.

    A copy reads only committed files when its source already holds the sink's
    metadata log, which the sink creates as it starts.
    """
    for table, schema, dates, trigger in (("ticks", ARCHIVE, None, archive_trigger), ("bars", BAR, ["date"], bar_trigger)):
        _await_sink_log(group, f"{root}/{table}/parquet")
        writer = csv_mirror_writer(spark, f"{root}/{table}/parquet", f"{root}/{table}/csv",
                                   f"{root}/checkpoints/{table}_csv", schema, partition_by=dates, name=f"{table}_csv")
        group.add(with_trigger(writer, trigger).start(), copies=True)


def _first_start(spark: SparkSession, root: str) -> float:
    """When the ingest under ``root`` was first started, in seconds; later starts read it back."""
    path = f"{root}/first_start"
    spark.range(1).select(F.lit(time.time()).alias("at")).write.mode("ignore").parquet(path)
    return spark.read.parquet(path).first()["at"]


def start_pipeline(spark: SparkSession, topic_path: str | None, root: str, *,
                   servers: str | None = None, topic: str = "events", start: str = "earliest",
                   group_prefix: str | None = None, window: str = "1 minute", lateness: str = LATENESS,
                   max_ahead: str | None = None, bar_trigger: str | None = "1 minute",
                   archive_trigger: str | None = "30 seconds", max_per_trigger: int | None = None,
                   files_per_trigger: int | None = None, rocksdb_state: bool = True) -> StreamGroup:
    """Start the live ingest of one topic and return its queries as a group:

    the archive and the final bars of ``window`` (each in Parquet, with a CSV
    copy), running bars, printed whenever they change and kept as versions under
    ``bars/running``, and a console preview of some messages of each batch.
    ``wait()`` raises the first failure after stopping the other queries. With
    triggers of ``None``, ``drain()`` takes in what is there and ends.

    Only messages of ``topic`` (exact text) count. A ``start`` of "latest" skips
    those that are there when ``root`` is first used. Intake is uncapped unless
    ``max_per_trigger`` (Kafka) or ``files_per_trigger`` says otherwise. A tick
    stamped far in the future would move the watermark past all others; with
    ``max_ahead``, ticks further ahead of their broker time than this count in no
    bar and go to ``quarantine`` instead.

    With ``rocksdb_state`` the window state lives in RocksDB (off the JVM heap,
    spilling to local disk) unless the session already names a state store; a
    checkpoint keeps the provider it was started with. The number of state
    partitions is likewise fixed at the first start by
    ``spark.sql.shuffle.partitions``, so size it for the largest expected
    micro-batch before that start.
    """
    pin_utc(spark)
    if rocksdb_state and not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    since = _first_start(spark, root) if start == "latest" and not servers else None

    def source() -> DataFrame:
        return topic_stream(spark, topic_path, servers=servers, topic=topic, start=start, since=since,
                            max_per_trigger=max_per_trigger, files_per_trigger=files_per_trigger,
                            group_prefix=group_prefix)

    far = F.lit(False)
    if max_ahead:
        ahead = F.unix_micros("event_time") - F.unix_micros("timestamp")
        far = F.coalesce(ahead > duration_micros(max_ahead), F.lit(False))
    ticks = parse_ticks(source()).where(~far)
    shown = decode_messages(source()).observe("previewed", F.count(F.lit(1)).alias("rows"))
    group = StreamGroup(spark)
    with group:
        group.add(with_trigger(archive_writer(source(), root), archive_trigger).start())
        group.add(with_trigger(final_bar_writer(ticks, root, size=window, lateness=lateness), bar_trigger).start())
        group.add(with_trigger(running_bar_writer(ticks, root, size=window, lateness=lateness), bar_trigger).start())
        group.add(with_trigger(preview(shown).queryName(f"preview_{root.rsplit('/', 1)[-1]}"), archive_trigger).start())
        if max_ahead:
            refused = file_sink(parse_ticks(source()).where(far), f"{root}/quarantine", f"{root}/checkpoints/quarantine")
            group.add(with_trigger(refused, archive_trigger).start())
        _start_mirrors(spark, group, root, archive_trigger or "1 second", bar_trigger or "1 second")
    return group


def _written(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows of the archive and of the final bars under ``root``, as Parquet and as CSV."""
    return {
        "archive_parquet": spark.read.schema(ARCHIVE).parquet(f"{root}/ticks/parquet").count(),
        "archive_csv": read_csv_table(spark, f"{root}/ticks/csv", ARCHIVE).count(),
        "bars_parquet": read_bar_table(spark, f"{root}/bars/parquet").count(),
        "bars_csv": read_bar_table(spark, f"{root}/bars/csv", fmt="csv").count(),
    }


def ingest_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and bar queries on one topic, in Parquet and CSV; rows per sink.

    All four queries start together. Those that copy a Parquet table to CSV run
    on until they have all of it. A failure stops the others and is raised.
    """
    root, path = fresh_dir(spark, "fanout"), table_path(tables_dir, "tick_messages")
    with StreamGroup(spark) as group:
        group.add(archive_writer(topic_stream(spark, path), root).trigger(availableNow=True).start())
        group.add(final_bar_writer(parse_ticks(topic_stream(spark, path)), root).trigger(availableNow=True).start())
        _start_mirrors(spark, group, root, "1 second", "1 second")
        group.drain()
    return spark.createDataFrame(list(_written(spark, root).items()), "sink string, rows long")


def live_topic_ingest(spark: SparkSession, tables_dir: str, *, topic: str = "events", window: str = "1 minute",
                      lateness: str = LATENESS, start: str = "earliest", root: str | None = None) -> DataFrame:
    """The whole live ingest of a topic, run over what the topic holds; rows that each output received.

    A running bar that is emitted again counts once. A later call with the same
    ``root`` goes on where the last one stopped; previewed messages are then
    those of this call.
    """
    root = root or fresh_dir(spark, "live-ingest")
    with progress_history(spark, 10_000):
        group = start_pipeline(spark, table_path(tables_dir, "tick_messages"), root, topic=topic, window=window,
                               lateness=lateness, start=start, bar_trigger=None, archive_trigger=None)
        with group:
            group.drain()
        batches = [p.observedMetrics for q in group.queries for p in q.recentProgress]
    rows = _written(spark, root)
    rows["running_bars"] = latest_versions(spark, f"{root}/bars/running", BAR_KEYS).count()
    rows["message_preview"] = sum(seen["previewed"]["rows"] for seen in batches if "previewed" in seen)
    return spark.createDataFrame(list(rows.items()), "output string, rows long")
