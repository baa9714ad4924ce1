"""K-means over embeddings, with the threshold algorithm for the nearest centroid.

For each dimension the centroids are sorted by their value. From a vector's own value, these
lists are walked outward, one centroid per dimension and step. Each centroid met is compared
exactly. A centroid not met yet is at least as far away in every dimension as the walk has come
there, so the search ends once the sum of those squared distances exceeds the best one found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm import vectors
from marquee.llm.tables import read_table, written

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
ROWS = 2048


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and the squared distance; ties go to the lower number."""
    k, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    far = np.int64(1) << 30
    # Sorted values of each dimension, with an end on both sides that is never reached.
    values = np.pad(np.take_along_axis(centroids.T, order, axis=1), ((0, 0), (1, 1)), constant_values=((0, 0), (-far, far)))
    order = np.pad(order, ((0, 0), (1, 1)))
    at = np.arange(dimensions)
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), k)
    met = np.zeros((len(points), k), bool)
    above = np.stack([np.searchsorted(values[d], points[:, d]) for d in at], axis=1)
    below = above - 1
    open_rows = np.arange(len(points))
    for _ in range(k):
        x = points[open_rows]
        down, up = x - values[at, below], values[at, above] - x
        go_down = down <= up
        frontier = np.where(go_down, down, up)
        step = order[at, np.where(go_down, below, above)]
        below, above = below - go_down, above + ~go_down
        new = np.zeros((len(open_rows), k), bool)
        new[np.arange(len(open_rows))[:, None], step] = True
        new &= ~met[open_rows]
        met[open_rows] |= new
        row, centroid = np.nonzero(new)
        distance = np.full(new.shape, np.iinfo(np.int64).max)
        distance[row, centroid] = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
        candidate = distance.argmin(axis=1)  # the first, so the lowest number
        distance = distance[np.arange(len(open_rows)), candidate]
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (candidate < found[open_rows]))
        best[open_rows[better]], found[open_rows[better]] = distance[better], candidate[better]
        going = (frontier ** 2).sum(axis=1) <= best[open_rows]
        open_rows, below, above = open_rows[going], below[going], above[going]
        if not len(open_rows):
            break
    return found, best


def _assigned(column: pa.Array, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for start in range(0, len(column), ROWS):
        points = vectors.matrix(column.slice(start, ROWS))
        yield points, *nearest(points, centroids)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floored means of their vectors; those without vectors stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for values, cluster, _ in _assigned(batch.column(0), centroids):
                np.add.at(sums, cluster, values)
                counts += np.bincount(cluster, minlength=len(counts))
        used = np.flatnonzero(counts)
        cell = np.repeat(used, sums.shape[1]), np.tile(np.arange(sums.shape[1]), len(used))
        yield pa.record_batch([cell[0], cell[1], sums[cell], counts[cell[0]]], names=["cluster", "dimension", "total", "n"])

    # One row per task and component is shuffled, and one per component comes to the driver.
    cells = (points.select("vector").mapInArrow(add_up, "cluster long, dimension long, total long, n long")
             .groupBy("cluster", "dimension").agg(F.sum("total"), F.sum("n")).collect())
    moved = centroids.copy()
    for cluster, dimension, total, n in cells:
        moved[cluster, dimension] = total // n
    return moved


def cluster_vectors(df: DataFrame, first: Column, *, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, cluster, distance (squared, to its centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all) and centroid (its centroid's components).

    Vectors become whole numbers as in :func:`vectors.whole`. Only those with exactly ``dimensions``
    finite components take part. The centroids start at the ``clusters`` vectors that come first
    in order of ``first`` (fewer if there are fewer vectors; ties by id, then components). Repeated
    rows each count; other columns are ignored. The centroids and one sum for each of their
    components are kept on the driver.
    """
    kept = df.where(vectors.is_finite(F.col(vector_col)) & (F.size(vector_col) == dimensions))
    points = written(kept.select(F.col(id_col).alias("id"), vectors.whole(F.col(vector_col)).alias("vector"), first.alias("first")), "points")
    start = points.orderBy(F.col("first").asc_nulls_last(), "id", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in start], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if start else 0):
        centroids = _moved(points, centroids)
    schema = T.StructType([points.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(cluster, distance) for _, cluster, distance in _assigned(batch.column(1), centroids)]
            if parts:
                cluster, distance = map(np.concatenate, zip(*parts))
                yield pa.record_batch([batch.column(0), cluster.astype(np.int32), distance], names=schema.names)

    result = written(points.select("id", "vector").mapInArrow(assign, schema), "clusters")
    sums = {r.cluster: r.inertia for r in result.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    described = df.sparkSession.createDataFrame(
        [(k, sums.get(k), total, c.tolist()) for k, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return result.join(described, "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings, from seeded random vectors, with a checksum of each centroid."""
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), first)
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", checksum).drop("centroid")
