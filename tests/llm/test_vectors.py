"""Clustering and whitening of embeddings against plain NumPy versions."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwright.llm import sharded_clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, n long"


def vectors(rows, width=64, seed=5):
    middles = np.random.default_rng(seed).normal(0, 0.2, (5, width))
    return (middles[np.arange(rows) % 5] + np.random.default_rng(seed + 1).normal(0, 0.1, (rows, width))).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Vectors, a third of them equal, among null, short and non-finite ones; other columns have clashing names."""
    found = vectors(300)
    found[200:] = found[7]
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    rows = [(k, v.tolist()) for k, v in enumerate(found)] + [(1000 + k, v) for k, v in enumerate(odd)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([(i, v, 1, "x", 3) for i, v in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder, found


def whole(found):
    return np.floor(1024 * found.astype(np.float64)).astype(np.int64)


def test_clusters_equal_plain_rounds(spark, table):
    folder, found = table
    points = whole(found)
    order = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = points[order[:8]]
    for _ in range(10):
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.stack(
            [points[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)]
        )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    rows = {r["vec_id"]: r for r in sharded_clusters.embedding_clusters(spark, folder).collect()}
    assert sorted(rows) == list(range(len(points)))
    for i, row in rows.items():
        k = distances[i].argmin()
        assert (row["cluster"], row["distance"]) == (k, distances[i, k])
        assert row["cluster_inertia"] == distances.min(1)[distances.argmin(1) == k].sum()
        assert row["inertia"] == distances.min(1).sum()
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()


def test_column_blocks_stay_in_place(spark, table):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table[1])], "id long, vector array<double>")
    columns = sharded_clusters.column_blocks(sharded_clusters.whole_blocks(rows, 64), 64)
    joined = columns.join(columns.mapValues(len), columns.getNumPartitions())
    assert joined.getNumPartitions() == columns.getNumPartitions()
    assert len(set(re.findall(r"ShuffledRDD\[\d+\]", joined.toDebugString().decode()))) == 1


def test_whitened_components(spark, table, tmp_path):
    """Short vectors count as if filled up with zeros."""
    folder, found = table
    points = whole(np.concatenate([found, np.zeros((1, 64), np.float32), [[0.5] * 63 + [0.0]]]))
    n, sums = len(points), points.sum(0)
    values, directions = np.linalg.eigh(np.cov(points.T, bias=True))
    rows = whitening.embedding_components(spark, folder).collect()
    assert len(rows) == n * 8
    ids = [*range(len(found)), 1001, 1002]
    ours = {(r["vec_id"], r["component"]): r for r in rows}
    for component in range(1, 9):
        value, direction = values[-component], directions[:, -component]
        expected = (points - sums / n) @ direction / np.sqrt(value)
        got = np.array([ours[i, component]["whitened"] for i in ids])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-8)
        assert ours[0, component]["explained"] == pytest.approx(value / values.sum(), rel=1e-9)
    for i, point in zip(ids, points, strict=True):
        assert ours[i, 1]["deviation"] == sum(int(x) ** 2 for x in n * point - sums)
    assert rows[0]["n"] == n and rows[0]["identity_error"] < 1e-9


def test_scatter_is_dealt_to_many_cells(spark):
    blocks = [(k, np.random.default_rng(k).normal(size=(4, 3))) for k in range(150)]
    found = whitening.scatter(spark.sparkContext.parallelize(blocks, 6), len(blocks), 4, 3)
    assert np.allclose(found, sum(b.T @ b for _, b in blocks))


def test_vectors_without_variance_or_rows(spark, tmp_path):
    same = [(k, [0.25, 0.5], 0, "", 0) for k in range(3)]
    for name, rows, expected in (("same", same, 6), ("none", [], 0), ("null", [(1, None, 0, "", 0)], 0)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = whitening.embedding_components(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == expected and all(r["whitened"] is None and r["explained"] == 0 for r in found)
        assert sharded_clusters.embedding_clusters(spark, f"{tmp_path}/{name}").collect() == []


def test_clusters_of_fewer_vectors_than_centroids(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0])], "id long, vector array<double>")
    found, centroids = sharded_clusters.clustered(rows, rows.where("id is null"), 2)
    assert centroids.tolist() == [[341, 682]]
    assert found.agg(F.count("*"), F.count("id")).first() == (3, 2)
