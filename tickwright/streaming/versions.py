"""Results that change while a stream runs, kept as a table of versions.

Each micro-batch adds a folder ``batch_id=<id>`` with the rows that it changed.
So that neither the folders nor the old versions pile up, every sixteenth batch
folds the folders since the sixteenth before it into its own, every 256th those
of sixteen such folds, and so on. A row is thereby rewritten once per sixteenfold
growth of the table, and readers meet few folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

FOLD = 16


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The last version of each key of a versions table (nulls are one key)."""
    return _latest(spark.read.parquet(path), keys).drop("batch_id")


def _latest(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = [c for c in table.columns if c not in keys]
    last = table.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
    return last.select(*keys, "last.*")


def folded_by(batch_id: int) -> int:
    """How many batches up to and with this one end up in its folder."""
    span = 1
    while (batch_id + 1) % (span * FOLD) == 0:
        span *= FOLD
    return span


class VersionsSink:
    """Writes a stream's changed rows to a versions table, and prints some of them if ``shown`` is set.

    A repeated batch adds the same rows again, which changes no result. Only
    folders that this sink made itself are removed, one fold after they were
    folded, so that readers can finish. Those of an earlier run stay.
    """

    def __init__(self, path: str, keys: Sequence[str], shown: int = 0) -> None:
        self._path, self._keys, self._shown = path, list(keys), shown
        self._held: list[int] = []  # batches of this run with a folder that no later one holds
        self._folded: list[int] = []

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("append").parquet(self._folder(batch_id))
        if self._shown:
            changed = spark.read.schema(batch.schema).parquet(self._folder(batch_id))
            if not changed.isEmpty():
                print(f"Batch {batch_id}, changed:")
                changed.orderBy(*self._keys).show(self._shown, truncate=False)
        older = [b for b in self._held if batch_id - folded_by(batch_id) < b < batch_id]
        if older:
            folders = [self._folder(b) for b in [*older, batch_id]]
            versions = spark.read.option("basePath", self._path).parquet(*folders)
            _latest(versions, self._keys).drop("batch_id").write.mode("append").parquet(self._folder(batch_id))
            self._remove(spark, self._folded)
            self._folded = older
        self._held = [b for b in self._held if b not in older and b != batch_id] + [batch_id]

    def _remove(self, spark: SparkSession, batches: Sequence[int]) -> None:
        for batch_id in batches:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(batch_id))
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def versions_writer(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], shown: int = 0) -> DataStreamWriter:
    """Update-mode output of ``stream`` into the versions table at ``path``."""
    sink = VersionsSink(path, keys, shown)
    return stream.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
