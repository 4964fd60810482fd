import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickwright.functions import parse_iso_time
from tickwright.sources.topic import kafka_options


def test_kafka_source_options():
    opts = kafka_options("broker:9092", "events", max_per_trigger=10_000, group_prefix="bars")
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "events" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "10000" and opts["groupIdPrefix"] == "bars"
    assert "kafka.group.id" not in opts


def parsed_again(ticks):
    """Archive rows with the time that their text denotes, as a consumer of the messages sees them."""
    return ticks.withColumn("event_time", parse_iso_time(F.col("ts")))
