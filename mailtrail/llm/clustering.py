"""Centroid clustering that rescans only vectors whose cluster may change.

Every vector knows its distance to its own centroid, and a lower bound of the
distance to any other.  When centroids have moved, the bound is loosened by as
much as another centroid can have come nearer.  That is at most the length of its
move, but mostly less: the vectors of a cluster lie in a sphere around the
cluster's old centroid, and seen from the middle of the move that sphere covers
directions at some least angle to it.  Distances to the two ends of the move
differ at most by its length times the cosine of that angle (hyperbolas with the
ends as foci lie within their asymptotes).  Angle and cosine are found in the
plane through the sphere's centre and the move.  A vector whose own centroid is
nearer than the loosened bound stays; the others are compared with all centroids.

Components are quantised to whole numbers and all distances are exact, so the
result is that of the plain method: ties go to the centroid with the smaller
number, and clusters without vectors keep their centroid.

Each round reads and writes the table once; only one row of sums per cluster is
shuffled.  Vectors that are null, hold null or non-finite components, or have
another length take no part.  Rows may share an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mailtrail.llm.whole_vectors import finite, matrix, quantised, squared_distances
from mailtrail.session import new_work_dir

#: Far above the rounding errors of the bounds, far below distances that matter.
SLACK = 1e-6

STATE = "id long, vector array<int>, cluster int, distance long, lower double"


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much a vector in the sphere around its old centroid can at most have come nearer to another centroid."""
    move, middle = (new - old).astype(float), (new + old) / 2
    length = np.sqrt((move * move).sum(axis=1))
    out = np.zeros(len(old))
    for i in np.flatnonzero(radius >= 0):
        from_middle = old[i] - middle
        far = np.maximum(np.sqrt((from_middle * from_middle).sum(axis=1)), 1e-300)
        along = np.clip((from_middle * move).sum(axis=1) / np.maximum(length * far, 1e-300), -1, 1)
        angle = np.arccos(along) - np.arcsin(np.minimum(radius[i] / far, 1))
        nearer = length * np.cos(np.clip(angle, 0, np.pi / 2))
        nearer[far <= radius[i]] = length[far <= radius[i]]
        nearer[i] = 0
        out[i] = nearer.max()
    return out + SLACK


def reassigned(x: np.ndarray, cluster: np.ndarray, lower: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster, exact squared distance and lower bound of each vector, given its old cluster and loosened bound."""
    own = x - centroids[cluster]
    distance = (own * own).sum(axis=1)
    unsure = np.flatnonzero(~(np.sqrt(distance) < lower))
    for rows in np.array_split(unsure, len(unsure) * len(centroids) // (1 << 20) + 1):
        found = squared_distances(x[rows], centroids)
        best = found.argmin(axis=1)
        cluster[rows], distance[rows] = best, found[np.arange(len(rows)), best]
        others = found.astype(float)
        others[np.arange(len(rows)), best] = np.inf
        lower[rows] = np.sqrt(others.min(axis=1))
    return cluster, distance, lower


def cluster_vectors(rows: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, dims: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of each vector (``id_col``, ``cluster``, ``distance``), and the centroids.

    The first centroids are the ``k`` vectors whose ``seed:id`` has the smallest SHA-256; of fewer vectors, all.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "clusters")

    def written(df: DataFrame, name: object) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, n = quantised(matrix(batch.column(1), dims), scale), batch.num_rows
            yield state(batch.column(0), x, np.zeros(n, int), np.zeros(n, int), np.full(n, -np.inf))

    def state(ids: pa.Array, x: np.ndarray, cluster: np.ndarray, distance: np.ndarray, lower: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * dims, pa.int32()), pa.array(x.ravel(), pa.int32()))
        return pa.record_batch([ids, lists, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(lower)],
                               ["id", "vector", "cluster", "distance", "lower"])

    vector = F.col(vector_col).cast("array<double>")
    kept = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(finite(F.col("vector")) & (F.size("vector") == dims))
    table = written(kept.mapInArrow(whole, STATE), 0)
    first = table.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256).alias("h"), "vector")
    centroids = np.array([r.vector for r in first.orderBy("h", "vector").limit(k).collect()], np.int64).reshape(-1, dims)
    looser = np.zeros(len(centroids))
    for turn in range(1, rounds + 2):
        if not len(centroids):
            break

        def assign(batches: Iterator[pa.RecordBatch], centroids=centroids, looser=looser) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, cluster = matrix(batch.column(1), dims).astype(np.int64), batch.column(2).to_numpy().copy()
                yield state(batch.column(0), x, *reassigned(x, cluster, batch.column(4).to_numpy() - looser[cluster], centroids))

        table = written(table.mapInArrow(assign, STATE), turn)
        if turn <= rounds:
            sums = table.groupBy("cluster").agg(F.count("*"), F.max("distance"), *(F.sum(F.col("vector")[i]) for i in range(dims))).collect()
            moved, radius = centroids.copy(), np.full(len(centroids), -1.0)
            for cluster, n, far, *total in sums:
                moved[cluster], radius[cluster] = np.array(total, np.int64) // n, np.sqrt(far) + SLACK
            centroids, looser = moved, loosening(centroids, moved, radius)
    return table.select(F.col("id").alias(id_col), "cluster", "distance"), centroids
