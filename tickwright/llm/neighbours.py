"""Approximate nearest neighbours by inner product, with balanced posting lists.

A bounded sample is split into equal halves again and again; the middles of the
last parts are the centroids. Every vector is listed under its nearest centroid,
and near a boundary under others as well. Centroids are found by a search in a
graph of near centroids, which fits in memory. A query reads the lists whose
centroids are not much farther than the nearest. Long lists are read in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.sources.tables import table_path

SAMPLE = 16_384  # vectors that the centroids are made from, at most about
PER_LIST = 64  # distinct vectors a list has at least on average, while centroids are few
MOST_LISTS = 4096
LINKS = 24  # centroids each centroid is linked with
BEAM = 64  # centroids a search keeps
COPIES = 4  # lists that a vector may stand in
NEAR_LIST = 1.15  # distance ratio up to which a vector is listed again
NEAR_QUERY = 1.6  # distance ratio up to which a query reads lists
BLOCK = 4096  # vectors or queries compared at a time


class Index(NamedTuple):
    centroids: np.ndarray
    links: np.ndarray  # row k: centroids near centroid k
    length: float  # of the longest vector


def _split(points: np.ndarray, parts: int, rng: np.random.Generator) -> list[np.ndarray]:
    """``points`` in ``parts`` (a power of two) parts of equal size that lie close together."""
    if parts == 1 or len(points) < 2:
        return [points]
    ends = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(6):
        side = points @ (ends[1] - ends[0])
        order = np.argsort(side, kind="stable")
        halves = np.split(points[order], [len(points) // 2])
        ends = np.stack([h.mean(0) for h in halves])
    return [part for half in halves for part in _split(half, parts // 2, rng)]


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length.

    Among these the largest inner product with a query is the least distance.
    """
    rest = np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.concatenate([vectors, np.sqrt(rest)[:, None]], axis=1).astype(np.float32)


def build_index(sample: np.ndarray, n_vectors: int, length: float) -> Index:
    """Centroids and their graph from sampled vectors; ``n_vectors`` are to be listed."""
    wanted = max(1, min(MOST_LISTS, n_vectors // PER_LIST, len(sample) // 4))
    parts = _split(_lifted(sample, length), 1 << (wanted.bit_length() - 1), np.random.default_rng(7))
    centroids = np.stack([part.mean(0) for part in parts])
    squares = np.einsum("ij,ij->i", centroids, centroids)
    near = np.argsort(squares - 2 * centroids @ centroids.T, axis=1, kind="stable")[:, : LINKS // 2 + 1]
    # Random links keep the graph connected and make long steps.
    far = np.random.default_rng(11).integers(0, len(centroids), (len(centroids), LINKS // 2))
    return Index(centroids, np.concatenate([near, far], axis=1), length)


def nearest_centroids(points: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and distances of up to ``BEAM`` near centroids for each point, nearest first.

    All points search the graph together: each keeps its best centroids so far
    and follows the links of the best one not followed yet, until none is left.
    """
    n, rows = len(index.centroids), np.arange(len(points))[:, None]
    squares = np.einsum("ij,ij->i", index.centroids, index.centroids)
    own = np.einsum("ij,ij->i", points, points)[:, None]
    beam = np.broadcast_to(np.linspace(0, n - 1, min(n, BEAM)).astype(int), (len(points), min(n, BEAM)))
    distances = own + squares[beam] - 2 * np.einsum("id,ijd->ij", points, index.centroids[beam])
    seen = np.zeros((len(points), n), bool)
    followed = np.zeros((len(points), n), bool)
    seen[rows, beam] = True
    while True:
        order = np.argsort(distances, axis=1, kind="stable")[:, :BEAM]
        beam, distances = np.take_along_axis(beam, order, 1), np.take_along_axis(distances, order, 1)
        open_ = ~followed[rows, beam] & np.isfinite(distances)
        active = np.flatnonzero(open_.any(1))
        if not len(active):
            return beam, np.sqrt(np.maximum(distances, 0))
        best = beam[active, open_[active].argmax(1)]
        followed[active, best] = True
        linked = index.links[best]
        found = own[active] + squares[linked] - 2 * np.einsum("id,ijd->ij", points[active], index.centroids[linked])
        found[seen[active[:, None], linked]] = np.inf
        seen[active[:, None], linked] = True
        more, far = np.zeros((len(points), linked.shape[1]), int), np.full((len(points), linked.shape[1]), np.inf)
        more[active], far[active] = linked, found
        beam, distances = np.concatenate([beam, more], 1), np.concatenate([distances, far], 1)


def _listed(df: DataFrame, index: Index, ratio: float, most: int, query: bool) -> DataFrame:
    """Rows of ``df`` once for each list they belong to, in column ``list``."""

    def over_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.iloc[at : at + 1024]
                vectors = np.stack(rows["vector"]).astype(np.float32)
                if query:  # any length finds the same neighbours; this one lies among the vectors
                    vectors = vectors * (index.length / np.linalg.norm(vectors, axis=1, keepdims=True))
                near, distances = nearest_centroids(_lifted(vectors, index.length), index)
                near, distances = near[:, :most], distances[:, :most]
                row, column = np.nonzero(distances <= ratio * distances[:, :1] + 1e-6)
                # A centroid reached by two links in one step stands there twice.
                pairs = np.unique(np.stack([row, near[row, column]]), axis=1)
                yield rows.iloc[pairs[0]].assign(list=pairs[1])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInPandas(over_batches, f"{fields}, list int")


def _in_blocks(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with a block number within its list, and the number of blocks of each list."""
    blocks = df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(f"{column}s"))
    numbered = df.join(F.broadcast(blocks), "list")  # MOST_LISTS rows
    return numbered.withColumn(column, F.pmod(F.xxhash64("key"), F.col(f"{column}s")).cast("int")), blocks


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct rows of ``id`` and ``vector``, without those that can't be compared."""
    vector = F.col(vector_column).cast("array<double>")
    sound = (
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & sound)
        .distinct()
    )


def nearest(vectors: DataFrame, is_query, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, itself left out.

    ``is_query`` is a condition on ``id``. Columns: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; equal scores go by id. Null and zero vectors
    and those with null or non-finite components take no part; repeated rows
    count once. All vectors should have as many components; shorter ones count
    as if filled up with zeros. Equal vectors are compared once: only the k + 1
    smallest ids of each can be in a result.
    """
    rows = usable(vectors, id_column, vector_column)
    facts = rows.agg(
        F.max(F.size("vector")).alias("size"),
        F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("length"),
    ).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not facts["size"]:
        return vectors.sparkSession.createDataFrame([], result)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(facts["size"]) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    order = Window.partitionBy("vector").orderBy("id")
    groups = (
        rows.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("key", F.col("ids")[0])
    )
    groups = groups.checkpoint()
    n = groups.count()
    share = min(1.0, SAMPLE / max(n, 1))
    sample = groups.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) <= int(share * (1 << 20))).select("key", "vector")
    sample = np.stack([r["vector"] for r in sorted(sample.collect())]) if n > 1 else np.ones((1, facts["size"]))
    index = build_index(sample, n, facts["length"])

    asked = rows.where(is_query)
    queries = asked.groupBy("vector").agg(F.min("id").alias("key"))
    lists, list_blocks = _in_blocks(_listed(groups, index, NEAR_LIST, COPIES, False), "block")
    probes, probe_blocks = _in_blocks(_listed(queries, index, NEAR_QUERY, BEAM, True), "part")
    lists = lists.join(F.broadcast(probe_blocks), "list").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    probes = probes.join(F.broadcast(list_blocks), "list").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )

    def compare(asked: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(listed):
            return pd.DataFrame({"key": [], "found": []})
        left, right = np.stack(asked["vector"]), np.stack(listed["vector"])
        products = left @ right.T
        last = min(k, len(right) - 1)
        least = -np.partition(-products, last, axis=1)[:, last]
        # Rounding may part equal scores here, so a little less than the least counts too.
        least -= 1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
        ids = listed["ids"].to_numpy()
        smallest = np.array([i[0] for i in ids])
        found = []
        for a, row, bound in zip(left, products, least, strict=True):
            best = np.flatnonzero(row >= bound)
            # Row by row, so that a pair's score is the same wherever it is computed.
            far = 0.0 - (right[best] * a).sum(1)
            order = np.lexsort((smallest[best], far))[: k + 1]
            found.append([{"far": far[j], "ids": ids[best[j]]} for j in order])
        return pd.DataFrame({"key": asked["key"].to_numpy(), "found": found})

    keys = ["list", "block", "part"]
    found = (
        probes.select("key", "vector", *keys)
        .groupBy(*keys)
        .cogroup(lists.select("ids", "vector", *keys).groupBy(*keys))
        .applyInPandas(compare, "key long, found array<struct<far: double, ids: array<bigint>>>")
        .groupBy("key")
        .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
        .select("key", F.slice(F.sort_array("found"), 1, k + 1).alias("found"))
    )
    hits = F.flatten(
        F.transform("found", lambda x: F.transform(x["ids"], lambda i: F.struct(x["far"].alias("far"), i.alias("id"))))
    )
    of_query = F.slice(F.sort_array(F.filter("hits", lambda x: x["id"] != F.col("id"))), 1, k)
    return (
        asked.join(queries.join(found.select("key", hits.alias("hits")), "key"), "vector")
        .select("id", F.posexplode(of_query).alias("at", "hit"))
        .selectExpr("id query_id", "at + 1 rank", "hit.id vec_id", "0 - hit.far score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("id") % 20 == 0, 20)
