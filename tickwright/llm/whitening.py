"""Whitening of embeddings with distributed block matrices.

Centred vectors are the rows of a matrix that lies in blocks over the cluster.
Its transpose times itself gives the covariance, small enough to be taken apart on
one machine. The matrix times the whitening matrix then gives components that have
variance 1 and don't correlate.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.vector_blocks import BLOCK_NUMBERS, is_sound, whole_blocks
from tickwright.session import fresh_dir
from tickwright.sources.tables import table_path

COMPONENTS = 8
CELL_BLOCKS = 32  # row blocks whose products one task adds up, about


def _dense(matrix: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*matrix.shape, matrix.ravel(order="F"))


def scatter(centred: RDD, n_blocks: int, height: int, width: int) -> np.ndarray:
    """Sum of the outer products of all rows; ``centred`` has ``(number, matrix)`` for each block of rows.

    As one product, all blocks would meet in a single task. So each block stands in
    a column of its own choice on either side of the product, and thereby adds to
    one of many cells, which are summed up afterwards.
    """
    side = math.ceil(math.sqrt(n_blocks / CELL_BLOCKS))
    dealt = centred.repartition(max(side * side, 1))

    def arranged(column) -> BlockMatrix:
        blocks = dealt.map(lambda block: ((block[0], column(block[0])), _dense(block[1])))
        return BlockMatrix(blocks, height, width, n_blocks * height, side * width)

    cells = arranged(lambda k: k % side).transpose().multiply(arranged(lambda k: k // side % side))
    return cells.blocks.map(lambda cell: cell[1].toArray()).treeReduce(np.add)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Uncorrelated components of unit variance for each row of ``vectors`` (``id``, ``vector``).

    Vectors are sound and of one length; their components are rounded down to
    1/1024. The result has ``id``; ``n``, the number of vectors; ``deviation``, the
    exact sum of squares of ``n * x - s`` where ``x`` counts steps of 1/1024 and
    ``s`` is its sum over all vectors; ``whitened``, the components by falling
    variance; and ``explained``, their shares of the variance. Components without
    variance are null, with a share of 0. Repeated rows all count.
    """
    spark = vectors.sparkSession
    schema = "id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"
    facts = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = facts["n"], facts["width"]
    if not width:
        return spark.createDataFrame([], schema)
    height = max(1, BLOCK_NUMBERS // width)
    blocks = whole_blocks(vectors, width)
    n_blocks = blocks.count()
    sums = blocks.map(lambda block: block[1][1].sum(0).astype(object)).treeReduce(np.add)
    # The mean is a whole number and a rest, so that no large numbers are subtracted.
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)

    def centre(block: tuple[list, np.ndarray]) -> np.ndarray:
        rows = np.zeros((height, width))  # blocks of one size; rows of zeros add nothing
        rows[: len(block[0])] = (block[1] - whole) - rest / n
        return rows

    centred = blocks.mapValues(centre)
    covariance = scatter(centred, n_blocks, height, width) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varied = values > 1e-12 * max(np.trace(covariance), 1e-300)
    projection = directions / np.sqrt(np.where(varied, values, 1))
    explained = [float(v / np.trace(covariance)) if some else 0.0 for v, some in zip(values, varied)]

    matrix = BlockMatrix(
        centred.map(lambda block: ((block[0], 0), _dense(block[1]))), height, width, n_blocks * height, width
    )
    to_components = spark.sparkContext.parallelize([((0, 0), _dense(projection))], 1)
    projected = matrix.multiply(BlockMatrix(to_components, width, len(values), width, len(values)))

    def deviations(block: tuple[list, np.ndarray]) -> tuple[list, list]:
        ids, matrix = block
        off = matrix - whole
        squares, mixed, last = (off**2).sum(1), (off * rest).sum(1), sum(int(r) ** 2 for r in rest)
        return ids, [Decimal(n * n * s - 2 * n * m + last) for s, m in zip(squares.tolist(), mixed.tolist())]

    def rows(joined):
        (ids, off), found = joined[1]
        found = found.toArray().tolist()
        return [
            (i, n, d, [x if some else None for x, some in zip(row, varied)], explained)
            for i, d, row in zip(ids, off, found)
        ]

    found = projected.blocks.map(lambda block: (block[0][0], block[1]))
    path = fresh_dir(spark, "whitened")
    spark.createDataFrame(blocks.mapValues(deviations).join(found).flatMap(rows), schema).write.parquet(path)
    return spark.read.parquet(path)


def identity_error(rows: DataFrame, components: int) -> float:
    """Largest difference of the covariance of ``whitened`` from the identity, over components with variance."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    part = [F.get("whitened", F.lit(i)) for i in range(components)]
    found = rows.agg(*(F.covar_pop(part[i], part[j]).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, found) if c is not None), default=0.0)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding that is sound.

    Vectors that are null or hold null or non-finite components are left out;
    shorter ones count as if filled up with zeros. ``deviation`` is null where it
    doesn't fit into a long, from some millions of vectors on;
    ``exact_deviation`` always holds it.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(is_sound(F.col("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    found = whitened(rows.select("id", F.concat("vector", zeros).alias("vector")))
    error = identity_error(found, COMPONENTS)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("id", "n", "deviation", each).select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"),
        F.lit(error).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )
