"""Clustering vectors around centroids with the threshold algorithm.

For each dimension the centroids are listed in the order of their values there.
From a vector's own value the lists are walked outwards, all dimensions at
once. The distance to each centroid met is computed exactly. A centroid not met
yet is at least as far away in every dimension as the walk has come, so the
search ends once the sum of those squares exceeds the smallest distance found.

All components are integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, read_table, written

SCALE = 1024
LARGEST = 1 << 27  # components are held within this, so that sums of squares fit 64 bits
CELLS = 1 << 16  # distances of a block of vectors
FAR = np.iinfo(np.int64).max


class SortedCentroids:
    """The centroids (one row each) listed by value in each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.values = np.take_along_axis(centroids.T, self.order, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller of equals) and squared distance for each vector."""
        size = max(1, CELLS // len(self.centroids))
        found = [self._search(vectors[at : at + size]) for at in range(0, len(vectors), size)]
        return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, dimension = len(self.centroids), np.arange(vectors.shape[1])
        above = np.column_stack([np.searchsorted(v, x) for v, x in zip(self.values, vectors.T)])
        below = above - 1
        distance = np.full((len(vectors), count), FAR)
        live = np.arange(len(vectors))
        for _ in range(count):
            own, up, down = vectors[live], above[live], below[live]
            rise = np.where(up < count, self.values[dimension, np.minimum(up, count - 1)] - own, FAR)
            fall = np.where(down >= 0, own - self.values[dimension, np.maximum(down, 0)], FAR)
            climbs = rise < fall
            met = np.zeros((len(live), count), bool)
            met[np.arange(len(live))[:, None], self.order[dimension, np.where(climbs, up, down)]] = True
            row, centroid = np.nonzero(met & (distance[live] == FAR))
            distance[live[row], centroid] = ((own[row] - self.centroids[centroid]) ** 2).sum(axis=1)
            above[live], below[live] = up + climbs, down - ~climbs
            frontier = (np.minimum(rise, fall) ** 2).sum(axis=1)
            live = live[frontier <= distance[live].min(axis=1)]
            if not len(live):
                break
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(vectors)), best]


def whole_vectors(rows: DataFrame, key: str, vector: str, length: int) -> DataFrame:
    """``id`` and ``vector`` of each usable row, its components as packed 32-bit integers floor(1024 x).

    Usable vectors have ``length`` components, none null or non-finite. Integers
    beyond 2^27 are set to that bound.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
            good = np.isfinite(components).all(axis=1)
            whole = np.clip(np.floor(components[good] * SCALE), -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_arrays([
                batch.column(0).filter(pa.array(good)), pa.array([v.tobytes() for v in whole], pa.binary())], ["id", "vector"])

    sized = rows.where((F.size(vector) == length) & ~F.exists(vector, lambda x: x.isNull()))
    return sized.select(F.col(key).cast("long").alias("id"), vector).mapInArrow(pack, "id long, vector binary")


def components(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; all, if there are fewer than ``count``."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id is not null").orderBy(mark, "vector").limit(count).collect()
    return components(pa.array([bytes(r.vector) for r in rows], pa.binary())) if rows else np.zeros((0, 0), np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    lists, width = SortedCentroids(centroids), centroids.shape[1] + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width), np.int64)
        for batch in batches:
            if len(batch):
                own = components(batch.column(0))
                cluster, _ = lists.nearest(own)
                np.add.at(total, cluster, np.column_stack([np.ones(len(own), np.int64), own]))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "total": total.ravel()})

    # One row per component of each centroid, however many vectors there are.
    sums = vectors.select("vector").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    total = np.zeros((len(centroids), width), object)
    for cell, value in sums.collect():
        total[divmod(cell, width)] = int(value)
    held = total[:, 0] > 0
    result = centroids.copy()
    result[held] = (total[held, 1:] // total[held, :1]).astype(np.int64)
    return result


def cluster_vectors(
    rows: DataFrame, folder: str, key: str, vector: str, length: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3,
) -> DataFrame:
    """Assign each usable vector to one of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Returns vec_id, cluster, squared ``distance``, its sum over the cluster
    (``cluster_inertia``) and over all (``inertia``), and a digest of the
    centroid. Repeated rows each count; rows without a key are clustered but
    never start a cluster, and without any start there are no rows.
    """
    vectors = written(whole_vectors(rows, key, vector, length), folder, "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    lists = SortedCentroids(centroids) if len(centroids) else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and lists:
                cluster, distance = lists.nearest(components(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), folder, "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    about = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
             for c, row in enumerate(centroids.tolist())]
    about = rows.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"), new_folder(spark, "centroids"), "vec_id", "embedding")
