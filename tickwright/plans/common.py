"""Shared job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.messages import parse_ticks
from tickwright.session import pin_utc
from tickwright.sources.tables import table_path
from tickwright.sources.topic import read_topic


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored copy of the tick topic, read as a batch."""
    pin_utc(spark)
    return read_topic(spark, path=table_path(tables_dir, "tick_messages"))


def topic_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ticks with partition, offset and broker timestamp."""
    return parse_ticks(topic_messages(spark, tables_dir))
