"""Start, wait for and stop streaming queries.

Finite runs use ``availableNow``: every input present at start is consumed in
as many micro-batches as the source's limits allow, then the query stops. Live
runs use a processing-time trigger. A group of queries is watched together:
when one fails, the others are stopped and the failure is raised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROWS_PER_TASK = 10_000  # of a capped micro-batch


def file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: Sequence[str] | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """A file sink writer with its own checkpoint (the sink's commit log makes
    each micro-batch's files visible exactly once)."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` runs until the available input is consumed; else a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


@contextmanager
def _setting(spark: SparkSession, name: str, choose: Callable[[int], int]) -> Iterator[None]:
    """Meanwhile, the session's number ``name`` is what ``choose`` makes of it."""
    before = spark.conf.get(name)
    spark.conf.set(name, choose(int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def progress_history(spark: SparkSession, updates: int) -> AbstractContextManager[None]:
    """Have queries that run meanwhile keep at least so many progress updates."""
    return _setting(spark, "spark.sql.streaming.numRecentProgressUpdates", lambda before: max(updates, before))


def partitions_for(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Have queries that start meanwhile deal their micro-batches of at most ``rows`` rows to few tasks.

    Each state partition costs a task and a commit per micro-batch, which take
    longer than the few rows in it. A query's checkpoint keeps their number."""
    return _setting(spark, "spark.sql.shuffle.partitions", lambda before: min(before, -(-rows // ROWS_PER_TASK)))


class StreamGroup:
    """Queries that start, run and stop as one unit.

    Some may be copies, which read what the others write."""

    def __init__(self, spark: SparkSession, queries: Sequence[StreamingQuery] = ()):
        self.spark = spark
        self.queries: list[StreamingQuery] = list(queries)
        self._copies: list[StreamingQuery] = []

    def add(self, query: StreamingQuery, *, copies: bool = False) -> StreamingQuery:
        self.queries.append(query)
        if copies:
            self._copies.append(query)
        return query

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, failed, *_) -> None:
        """Stop all queries if starting or watching them failed."""
        if failed:
            self.stop()

    def finish(self, queries: Sequence[StreamingQuery]) -> None:
        """Let running ``queries`` take in what is there for them, then stop them."""
        for q in queries:
            try:
                q.processAllAvailable()
            except StreamingQueryException:
                break
            q.stop()
        self.wait(queries)

    def drain(self) -> None:
        """Wait until the queries have ended, and let copies take in all that these wrote."""
        self.wait([q for q in self.queries if q not in self._copies])
        self.finish(self._copies)

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()

    def raise_failure(self) -> None:
        """If a query has failed, stop the rest and raise its failure."""
        for query in self.queries:
            if failure := query.exception():
                self.stop()
                raise RuntimeError(f"streaming query {query.name or query.id} failed") from failure

    def wait(self, queries: Sequence[StreamingQuery] | None = None, poll_seconds: float = 1.0) -> None:
        """Wait until ``queries`` (by default all) have ended; on the first failure
        of any query in the group stop the rest and raise."""
        waiting = self.queries if queries is None else queries
        try:
            while any(q.isActive for q in waiting):
                self.raise_failure()
                for q in waiting:
                    q.awaitTermination(poll_seconds)
        except StreamingQueryException:
            pass  # raised below with the query's name
        self.raise_failure()


def run_until_done(spark: SparkSession, writers: Sequence[DataStreamWriter]) -> list[StreamingQuery]:
    """Start finite queries together and wait for all of them."""
    group = StreamGroup(spark)
    with group:
        for w in writers:
            group.add(w.trigger(availableNow=True).start())
        group.wait()
    return group.queries


def run_to_table(
    spark: SparkSession,
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``stream`` into a Parquet folder until its input is consumed; read it back."""
    run_until_done(spark, [file_sink(stream, path, checkpoint, partition_by=partition_by)])
    return spark.read.parquet(path)
