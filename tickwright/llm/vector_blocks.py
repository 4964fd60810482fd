"""Vectors as blocks of whole numbers, which add up exactly in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.session import fresh_dir

STEPS = 1024  # whole numbers count steps of 1 / 1024
BLOCK_NUMBERS = 1 << 16  # components in a block, about
LIMIT = 1 << 27  # whole numbers below it have exact sums of squares


def is_sound(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(fine, F.lit(False))


def whole_blocks(rows: DataFrame, width: int) -> RDD:
    """``(number, (ids, matrix))`` for blocks of ``rows`` with columns ``id`` and ``vector``.

    Every vector has ``width`` components; the matrix holds each as its number of
    steps, rounded down. Blocks are numbered from 0 and kept in the shared folder,
    so a lost one is read again. Components of 131,072 or more are an error.
    """
    height = max(1, BLOCK_NUMBERS // max(width, 1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, height):
                part = batch.slice(start, height)
                numbers = np.floor(STEPS * part.column("vector").flatten().to_numpy())
                if len(numbers) and np.abs(numbers).max() >= LIMIT:
                    raise ValueError(f"vectors have components of {LIMIT // STEPS} or more")
                ids = pa.array([part.column("id").to_pylist()], pa.list_(pa.int64()))
                packed = pa.array([numbers.astype(np.int32).tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, packed], ["ids", "numbers"])

    path = fresh_dir(rows.sparkSession, "vectors")
    rows.select("id", "vector").mapInArrow(pack, "ids array<long>, numbers binary").write.parquet(path)

    def unpack(row) -> tuple[list, np.ndarray]:
        return row["ids"], np.frombuffer(row["numbers"], np.int32).reshape(len(row["ids"]), width).astype(np.int64)

    blocks = rows.sparkSession.read.parquet(path).rdd.zipWithIndex()
    return blocks.map(lambda pair: (pair[1], unpack(pair[0])))
