"""Sources: the tick topic (Kafka or its file stand-in) and stored tables."""

from tickwright.sources.tables import read_table
from tickwright.sources.topic import kafka_options, read_topic

__all__ = ["kafka_options", "read_table", "read_topic"]
