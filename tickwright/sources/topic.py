"""The tick topic as a batch or stream of broker records.

With ``servers`` the topic is read from Kafka (the connector must be on the
classpath). Without, ``path`` names Parquet files holding the same columns
(topic, partition, offset, timestamp, value), for example a spooled copy of the
topic; this is how the jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.schemas import MESSAGE
from tickwright.sources.tables import stream_path

# Session setting: tasks that a topic read from files is dealt to before it is parsed.
PARSE_TASKS = "spark.tickwright.parseTasks"

MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]


def kafka_options(
    servers: str,
    topic: str = "events",
    *,
    start: str = "earliest",
    max_per_trigger: int | None = None,
    group_prefix: str | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Source options for one topic: earliest offsets, a group id prefix per
    query, and ``minPartitions`` to split a topic with few partitions over
    more tasks."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": "true",
    }
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_topic(
    spark: SparkSession,
    *,
    path: str | None = None,
    servers: str | None = None,
    topic: str = "events",
    stream: bool = False,
    start: str = "earliest",
    since: float | None = None,
    max_per_trigger: int | None = None,
    files_per_trigger: int | None = None,
    group_prefix: str | None = None,
) -> DataFrame:
    """Every record of the topic once: topic, partition, offset, timestamp, value.

    ``start`` is where a Kafka stream begins. For a folder, ``since`` does the
    same: files last changed before it, in seconds since 1970, are left out.

    Parsing takes as many tasks as the read has splits. A topic that lies in few
    row groups is dealt to more tasks where the session sets ``PARSE_TASKS``; this
    shuffles all payloads, so leave it unset for topics of many files.
    """
    if servers:
        opts = kafka_options(
            servers, topic, start=start, max_per_trigger=max_per_trigger if stream else None,
            group_prefix=group_prefix, min_partitions=spark.sparkContext.defaultParallelism,
        )
        reader = spark.readStream if stream else spark.read
        df = reader.format("kafka").options(**opts).load()
        return df.select(*MESSAGE_COLUMNS)
    if path is None:
        raise ValueError("either servers or path is required")
    if stream:
        reader = spark.readStream.schema(MESSAGE)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        df = stream_path(spark, reader, path)
    else:
        df = spark.read.schema(MESSAGE).parquet(path)
    if since is not None:
        df = df.where(F.col("_metadata.file_modification_time") >= F.timestamp_micros(F.lit(int(since * 1e6))))
    df = df.where(F.col("topic") == F.lit(topic)) if topic else df
    tasks = spark.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df
