"""Stored input tables, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas

_SCHEMAS = {
    "tick_messages": schemas.MESSAGE,
    "archived_ticks": schemas.ARCHIVE,
    "quote_snapshots": schemas.QUOTE_SNAPSHOT,
    "minute_closes": schemas.MINUTE_CLOSE,
    "ticker_settings": schemas.TICKER_SETTING,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables get their fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    *,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one stored table (a folder or a single Parquet file)."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return stream_path(spark, reader, table_path(tables_dir, name))


def stream_path(spark: SparkSession, reader, path: str) -> DataFrame:
    """File streams read folders; a lone file is read through its folder and a
    glob on its name. The check goes through Hadoop's file system, so it holds
    for local, HDFS and object-store paths alike."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
