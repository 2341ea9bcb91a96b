"""Cluster vectors around centroids, with a threshold search for the nearest centroid.

In every dimension the centroids lie in a sorted list.  The search starts at a vector's own
value in each list and walks outward, so it meets the centroids in the order of their distance
in that dimension, and compares each one it meets for the first time.  Centroids it has not met
lie at least as far out as the last ones met, in all dimensions: once the squares of those
distances add up to more than the best distance found, no other centroid can be nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import own_name
from vaultline.llm.vectors import first_vectors, move_centres, numbers_text, usable, whole_numbers
from vaultline.sources.tables import materialize, read_table

# How many vectors search together.
POINTS = 1_000
_FAR = 2**40  # beyond every component


class SortedLists:
    """Centroids in one sorted list per dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        edge = np.full((1, centroids.shape[1]), _FAR)
        # The ends of each list are beyond every value, so a walk never leaves it.
        self.values = np.concatenate((-edge, np.take_along_axis(centroids, self.order, axis=0), edge))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point its nearest centroid, of equally near ones the first, and the squared distance."""
        found = [self._search(points[at:at + POINTS]) for at in range(0, len(points), POINTS)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, width = self.centroids.shape
        dimension = np.arange(width)
        above = np.stack([np.searchsorted(self.values[:, d], points[:, d]) for d in dimension], axis=1)
        below = above - 1
        best = np.full(len(points), size)
        distance = np.full(len(points), np.iinfo(np.int64).max)
        seen = np.zeros((len(points), size), bool)
        live = np.arange(len(points))
        for _ in range(size):
            down = points[live] - self.values[below[live], dimension]
            up = self.values[above[live], dimension] - points[live]
            nearer = down <= up
            met = self.order[np.where(nearer, below[live], above[live]) - 1, dimension]
            below[live] -= nearer
            above[live] += ~nearer

            fresh = np.zeros((len(live), size), bool)
            fresh[np.arange(len(live))[:, None], met] = True
            row, centroid = np.nonzero(fresh & ~seen[live])
            seen[live[row], centroid] = True
            new = np.full(fresh.shape, np.iinfo(np.int64).max)
            new[row, centroid] = ((points[live[row]] - self.centroids[centroid]) ** 2).sum(axis=1)
            closest = new.argmin(axis=1)
            gap = new[np.arange(len(live)), closest]
            better = (gap < distance[live]) | (gap == distance[live]) & (closest < best[live])
            best[live[better]], distance[live[better]] = closest[better], gap[better]

            frontier = (np.where(nearer, down, up) ** 2).sum(axis=1)
            live = live[frontier <= distance[live]]
            if not len(live):
                break
        return best, distance


def cluster_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", size: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with their ``cluster`` and squared ``distance`` to its centroid, and the centroids.

    Components count as floor(scale * x).  The first centroids are vectors drawn by a hash of
    ``seed`` and their ids; in every round each centroid moves to the mean of its vectors.

    Vectors that have not ``size`` components, or hold a null or non-finite one, are left out.
    Rows that repeat an id each count, and equal vectors share a cluster.  With fewer vectors
    than ``clusters`` there are fewer clusters; without any there is no row.
    """
    kept = vectors.where(usable(vector, size))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)
    start = first_vectors(kept.where(F.col(vec_id).isNotNull()), vector, scale, [drawn, F.col(vector)], clusters)
    centroids = start.reshape(1, -1, size) if len(start) else np.zeros((1, 1, size), np.int64)
    for _ in range(rounds):
        centroids = move_centres(kept, vector, scale, centroids, SortedLists)

    @F.arrow_udf("cluster int, distance long")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lists = SortedLists(centroids[0])
        for batch in batches:
            found = lists.nearest(whole_numbers(batch, scale)) if len(batch) else ([], [])
            yield pa.StructArray.from_arrays(
                [pa.array(found[0], pa.int64()).cast(pa.int32()), pa.array(found[1], pa.int64())], ["cluster", "distance"])

    assigned = own_name(vectors, "_assigned")
    return kept.withColumn(assigned, assign(F.col(vector))).select(
        *[F.col(f"`{c}`") for c in vectors.columns if c not in ("cluster", "distance")],
        f"{assigned}.cluster", f"{assigned}.distance"), centroids[0]


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of the cluster and of all clusters."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    found = materialize(found.select("vec_id", "cluster", "distance"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = spark.createDataFrame(
        [(k, v, sum(inertia.values()), hashlib.sha256(numbers_text(centroids[k]).encode()).hexdigest()) for k, v in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
