"""Centroid clustering of long vectors whose columns are spread over the cluster.

Vectors are cut into blocks of rows and of columns. A task works out the part of
each distance that its columns add, with the slice of the centroids for these
columns only. The parts are added up by row block, each vector goes to its nearest
centroid, and every column block then moves its own slice of the centroids. All
numbers are whole, so results don't depend on how the work is dealt out.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.vector_blocks import STEPS, is_sound, whole_blocks
from tickwright.session import fresh_dir
from tickwright.sources.tables import table_path

COLUMNS = 32  # in a column block
CLUSTERS = 8
ROUNDS = 10


def column_blocks(blocks: RDD, width: int) -> RDD:
    """``((column block, row block), matrix)`` of blocks made by :func:`whole_blocks`."""

    def cut(block):
        number, (_, matrix) = block
        return [((at, number), matrix[:, at : at + COLUMNS]) for at in range(0, width, COLUMNS)]

    return blocks.flatMap(cut).partitionBy(blocks.context.defaultParallelism)


def nearest(columns: RDD, centroids: np.ndarray) -> RDD:
    """``(row block, (clusters, distances))``: the nearest centroid of each vector; ties go to the first."""

    def part(block):
        (at, number), matrix = block
        slice_ = centroids[:, at : at + COLUMNS]
        return number, np.stack([((matrix - middle) ** 2).sum(1) for middle in slice_], axis=1)

    def least(distances):
        return distances.argmin(1), distances.min(1)

    return columns.map(part).reduceByKey(np.add, columns.getNumPartitions()).mapValues(least)


def moved(columns: RDD, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the middle of the vectors that are nearest to them, rounded down; empty ones stay."""
    width = centroids.shape[1]

    def to_columns(found):
        number, (clusters, _) = found
        return [((at, number), clusters) for at in range(0, width, COLUMNS)]

    def total(block):
        (at, _), (matrix, clusters) = block
        sums = np.zeros((len(centroids), matrix.shape[1] + 1), np.int64)
        np.add.at(sums[:, 1:], clusters, matrix)
        sums[:, 0] = np.bincount(clusters, minlength=len(centroids))
        return at, sums.astype(object)  # Python's integers, which don't overflow

    def middle(of_slice):
        at, sums = of_slice
        before = centroids[:, at : at + COLUMNS]
        return at, [[int(x) // row[0] for x in row[1:]] if row[0] else list(old) for row, old in zip(sums, before)]

    # Vectors stay where they are; only the cluster numbers travel to them.
    own = nearest(columns, centroids).flatMap(to_columns)
    slices = columns.join(own, columns.getNumPartitions()).map(total).reduceByKey(np.add).map(middle)
    return np.concatenate([np.array(s, np.int64) for _, s in sorted(slices.collect())], axis=1)


def clustered(vectors: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The nearest of the final centroids for each vector, and these centroids.

    ``vectors`` has columns ``id`` and ``vector``, all sound and of one length;
    ``seeds`` has the first centroids in column ``vector``, few enough for one
    machine. Components are rounded down to 1/1024, and distances, squared, count
    such steps. The result has ``id``, ``cluster`` from 0 and ``distance`` for
    every row, those with repeated or null ids too. Without seeds it is empty.
    """
    spark, schema = vectors.sparkSession, "id long, cluster int, distance long"
    first = [row["vector"] for row in seeds.collect()]
    if not first:
        return spark.createDataFrame([], schema), np.zeros((0, 0), np.int64)
    centroids = np.floor(STEPS * np.array(first, float)).astype(np.int64)
    blocks = whole_blocks(vectors, centroids.shape[1])
    columns = column_blocks(blocks, centroids.shape[1])
    for _ in range(rounds):
        before, centroids = centroids, moved(columns, centroids)
        if (before == centroids).all():
            break

    def rows(joined):
        ids, (clusters, distances) = joined[1]
        return zip(ids, clusters.tolist(), distances.tolist())

    ids = blocks.mapValues(lambda block: block[0])
    found = spark.createDataFrame(ids.join(nearest(columns, centroids)).flatMap(rows), schema)
    path = fresh_dir(spark, "clusters")
    found.write.parquet(path)
    return spark.read.parquet(path), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 sound components, with each cluster's spread.

    The first centroids are the vectors whose ids have the smallest hashes.
    ``inertia`` is the sum of squared distances. Other vectors are left out.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(is_sound(F.col("vector")) & (F.size("vector") == 64))
    place = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    found, centroids = clustered(rows, rows.orderBy(place.asc_nulls_last(), "vector").limit(CLUSTERS))
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    rows = [(k, inertia, sum(spread.values()), names[k]) for k, inertia in spread.items()]
    spread = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(spread), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
