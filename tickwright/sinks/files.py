"""Parquet and CSV tables.

CSV is written so that it reads back equal to Parquet: times with all six
decimals, white space around text kept, an empty string kept apart from null
(null is written as ``\\N``, so a text value of exactly ``\\N`` reads back as
null), and text with delimiters, quotes or line breaks quoted. Readers
therefore parse with ``multiLine``; writers bound file size so each file stays
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.schemas import BAR
from tickwright.session import require_made_here

# Options shared by CSV writers and readers.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true"}

# Rows per output file; keeps any one file (and the task reading it) bounded.
MAX_ROWS_PER_FILE = 5_000_000


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] | None = None,
    mode: str = "append",
) -> None:
    """Write ``df`` as Parquet under ``path``, optionally partitioned; ``overwrite``
    replaces only the partitions that ``df`` holds."""
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] | None = None,
    mode: str = "append",
) -> None:
    """Write ``df`` as CSV with a header line in every file."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table written by :func:`write_csv` with its schema."""
    return spark.read.schema(schema).options(**_CSV_READ).csv(path)


def _by_date(bars: DataFrame) -> DataFrame:
    """Cluster bars by date (then symbol) so each date lands in few files.

    A range partitioning keeps every file to one contiguous stretch of dates
    while splitting a heavy date over several tasks, so no task holds a whole
    large day.
    """
    return bars.repartitionByRange(F.col("date"), F.col("symbol"))


def write_bars(bars: DataFrame, path: str, *, fmt: str = "parquet", mode: str = "append") -> None:
    """Write bars partitioned by ``date``; files hold the nine bar columns."""
    clustered = _by_date(bars)
    if fmt == "parquet":
        write_table(clustered, path, partition_by=["date"], mode=mode)
    elif fmt == "csv":
        write_csv(clustered, path, partition_by=["date"], mode=mode)
    else:
        raise ValueError(f"unknown bar format {fmt!r}")


def read_bar_table(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """A date-partitioned bar table with ``date`` as text, as the bar schema."""
    if fmt == "parquet":
        return spark.read.schema(BAR).parquet(path)
    return spark.read.schema(BAR).options(**_CSV_READ).csv(path)


def compacted_copy(spark: SparkSession, path: str, into: str, *, partition_col: str = "date",
                   order_col: str = "symbol") -> DataFrame:
    """Write a Parquet table into the new folder ``into``, each partition in few large files.

    The table at ``path`` stays as it is, so its readers can change folders once
    the copy is complete. Files are ranges of (partition, ``order_col``), so a
    heavy partition is written by several tasks.
    """
    clustered = spark.read.parquet(path).repartitionByRange(F.col(partition_col), F.col(order_col))
    write_table(clustered, into, partition_by=[partition_col], mode="error")
    return spark.read.parquet(into)


def compact_partitions(spark: SparkSession, path: str, staging: str, *, partition_col: str = "date",
                       order_col: str = "symbol") -> DataFrame:
    """Rewrite every partition of a Parquet table that this run made into few large files.

    The rows are first copied into the new folder ``staging``; then Spark's
    dynamic partition overwrite replaces each partition of ``path`` from that
    copy when the job commits. It removes a partition just before it puts the new
    one in place, so a table with readers should use :func:`compacted_copy`.
    """
    require_made_here(path)
    staged = compacted_copy(spark, path, staging, partition_col=partition_col, order_col=order_col)
    clustered = staged.repartitionByRange(F.col(partition_col), F.col(order_col))
    write_table(clustered, path, partition_by=[partition_col], mode="overwrite")
    return spark.read.parquet(path)


__all__ = [
    "CSV_OPTIONS",
    "compact_partitions",
    "compacted_copy",
    "read_bar_table",
    "read_csv_table",
    "write_bars",
    "write_csv",
    "write_table",
]
