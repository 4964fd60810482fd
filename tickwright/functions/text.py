"""Payload text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Payload bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
