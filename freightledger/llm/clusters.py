"""Centroid clustering of whole-number vectors by a tournament of bisectors.

The points nearer to one of two centroids than to the other lie on one side of a
plane. For each pair of centroids that plane's normal and threshold are computed
once; then ``k - 1`` sign tests find the nearest centroid of a vector: neighbours
in the list meet first, then the winners, and a point on the plane goes to the
smaller number. Everything is done in integers, so sums and ties do not depend
on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightledger.session import stored

BLOCK = 1 << 13         # vectors tested together


class Bisectors:
    """The planes between all pairs of centroids, first the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid; ties go to the smaller number."""
        peak = max(np.abs(points).max(initial=0), np.abs(self.centroids).max())
        # Doubles are faster; they are exact while all sums stay below 2**53.
        kind = np.float64 if 4 * int(peak) ** 2 * points.shape[1] < 1 << 53 else np.int64
        points, normals = points.astype(kind), self.normals.astype(kind)
        left = [np.full(len(points), i) for i in range(len(self.centroids))]
        while len(left) > 1:
            winners = []
            for a, b in zip(left[::2], left[1::2]):
                if a[0] == a[-1] and b[0] == b[-1] and (a == a[0]).all() and (b == b[0]).all():
                    side = points @ normals[a[0], b[0]]  # all vectors meet the same plane
                else:
                    side = np.einsum("ij,ij->i", points, normals[a, b])
                winners.append(np.where(side > self.thresholds[a, b], b, a))
            left = winners + left[len(left) // 2 * 2:]
        return left[0]

    def distances(self, points: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        return ((points - self.centroids[cluster]) ** 2).sum(1)


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _start(points: DataFrame, k: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select("point", order.alias("order")).orderBy(F.col("order").asc_nulls_last(), "point").limit(k).collect()
    return np.array([row["point"] for row in rows], np.int64)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; each task sends one sum per cluster."""
    sent = points.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def add(batches):
        k, size = sent.value.centroids.shape
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = _points(batch.column("point")[at:at + BLOCK])
                cluster = sent.value.nearest(block)
                order = np.argsort(cluster, kind="stable")
                numbers, starts = np.unique(cluster[order], return_index=True)
                sums[numbers] += np.add.reduceat(block[order], starts)
                counts += np.bincount(cluster, minlength=k)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(counts[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    added = (points.select("point").mapInArrow(add, "cluster bigint, n bigint, sums array<bigint>")
             .select("cluster", "n", F.posexplode("sums").alias("place", "part"))
             .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")))
    moved = centroids.copy()
    for row in added.toLocalIterator():  # one row per centroid component
        moved[row["cluster"], row["place"]] = int(row["sum"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, size: int = 64, scale: int = 256,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    A vector is used if it has ``size`` components, none of them null or not
    finite; a component ``x`` counts as ``floor(scale * x)``. Vectors with a
    component so large (2**27 if ``size`` is 64) that their distances may not fit 64
    bits are left out. The first centroids are the ``k`` vectors with the smallest hash of seed and
    id (all, if there are fewer; those without an id come last). Each round assigns
    all vectors and moves every centroid that has any to their mean, rounded down.
    Distances are squared. ``cluster_inertia`` and ``inertia`` are their sums, null if beyond 64
    bits. Repeated rows count as often as they stand there. A table without usable
    vectors gives no rows. Other columns are ignored.
    """
    largest = math.isqrt((1 << 60) // size)
    usable = ((F.size(vector_column) == size)
              & F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) * scale <= largest, F.lit(False))
                         & ~F.isnan(x)))
    # Stored once, since every round reads them again.
    points = stored(vectors.where(usable).select(
        F.col(id_column).alias("vec_id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")), "points")
    centroids = _start(points, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids)
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast(Bisectors(centroids) if len(centroids) else None)

    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                block = _points(part.column("point"))
                cluster = sent.value.nearest(block)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(sent.value.distances(block, cluster))],
                    names=["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), "assigned")
    hashes = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    total = sums.agg(F.sum("sum").alias("total")).first()["total"]
    sums = sums.join(hashes, "cluster").select(
        "cluster", F.expr("try_cast(sum AS bigint)").alias("cluster_inertia"),
        F.expr(f"try_cast({total or 0}BD AS bigint)").alias("inertia"), "centroid_sha256")
    return assigned.join(F.broadcast(sums), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
