"""Clusters of embedding vectors around centroids, with exact whole-number arithmetic.

A few vectors serve as *pivots*. Every vector's distances to them are computed once
and kept. For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

gives a distance that c can't fall below. A centroid is compared in full only where
that bound, rounded down, doesn't exceed the nearest distance found so far, so the
result is that of comparing every vector with every centroid.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

PIVOTS = 6
# Vectors among which the pivots are chosen.
PIVOT_CANDIDATES = 64
# Relative error that the bounds allow for; double arithmetic stays well below it.
SLACK = 1e-13
# Scaled components are cut to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def choose_pivots(candidates: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Distinct candidates, each the furthest from those chosen before it."""
    chosen = [0] if len(candidates) else []
    nearest = squared_distances(candidates, candidates[0]) if chosen else np.zeros(0)
    while len(chosen) < count and nearest.any():
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(candidates, candidates[chosen[-1]]))
    return candidates[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One column per pivot."""
    return np.sqrt(np.array([squared_distances(points, p) for p in pivots], np.float64).reshape(len(pivots), -1).T)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances that no centroid (column) can be nearer than."""
    centres, between = pivot_distances(centroids, pivots), pivot_distances(pivots, pivots)
    least = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, other = to_pivots[:, p, None] * centres[:, q], to_pivots[:, q, None] * centres[:, p]
        np.maximum(least, (np.abs(one - other) - SLACK * (one + other)) / between[p, q], out=least)
    return least**2 * (1 - SLACK)


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equals) and squared distance to it."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = squared_distances(points, centroids[cluster])
    for k, centre in enumerate(centroids):
        left = np.flatnonzero((bounds[:, k] <= distance) & (cluster != k))
        found = squared_distances(points[left], centre)
        nearer = (found < distance[left]) | ((found == distance[left]) & (k < cluster[left]))
        cluster[left[nearer]], distance[left[nearer]] = k, found[nearer]
    return cluster, distance


def _is_complete(vector: Column, dimensions: int) -> Column:
    """True for arrays of ``dimensions`` finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def _measured(vectors: DataFrame, pivots: np.ndarray, scale: int, dimensions: int) -> DataFrame:
    """``vec_id``, ``point`` (32-bit whole numbers) and ``to_pivots`` (doubles)."""
    def rows(batches):
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            points = whole_numbers(flat.reshape(-1, dimensions), scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([p.tobytes() for p in points.astype(np.int32)], pa.binary()),
                 pa.array([d.tobytes() for d in pivot_distances(points, pivots)], pa.binary())],
                ["vec_id", "point", "to_pivots"])
    return vectors.mapInArrow(rows, "vec_id long, point binary, to_pivots binary")


def _unpacked(batch: pa.RecordBatch, dimensions: int, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(b"".join(batch.column("point").to_pylist()), np.int32).astype(np.int64)
    to_pivots = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), np.float64)
    return points.reshape(-1, dimensions), to_pivots.reshape(batch.num_rows, pivots)


def _moved(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of the vectors nearest to it; empty ones stay.

    A task returns one sum per centroid and component; Spark adds them up, so the
    driver receives one number for each of these.
    """
    dimensions = centroids.shape[1]

    def rows(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            points, to_pivots = _unpacked(batch, dimensions, len(pivots))
            cluster, _ = nearest_centroids(points, to_pivots, centroids, pivots)
            count += np.bincount(cluster, minlength=len(centroids))
            for k in np.unique(cluster):
                total[k] += points[cluster == k].sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            ["cluster", "n", "total"])

    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    sums = (measured.mapInArrow(rows, "cluster long, n long, total array<long>")
            .select("cluster", "n", F.posexplode("total").alias("at", "total"))
            .groupBy("cluster", "at").agg(exact("total").alias("total"), exact("n").alias("n")).collect())
    moved = centroids.copy()
    for r in sums:
        moved[r["cluster"], r["at"]] = int(r["total"]) // int(r["n"])
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, steps: int = 3, scale: int = 64, dimensions: int = 64,
                    seed: int = 1) -> DataFrame:
    """One row per usable row of ``vectors`` (``vec_id``, ``embedding``) with its cluster.

    Components become whole numbers, floor(``scale`` * x). Centroids start as the
    vectors whose ids hash lowest with ``seed``; ``steps`` times, all vectors go to
    the nearest centroid, and each centroid moves to their mean. Returns ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sums
    over the cluster and over all) and ``centroid_sha256`` of the final centroid.

    Vectors that are null, of another length, or that hold a null or a number that
    isn't finite are left out. Rows that repeat count each time. With fewer vectors
    than ``clusters`` each is a centroid; an empty table gives an empty result. Scaled
    components beyond 2**26 count as 2**26; a sum beyond 64 bits is null. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(
        _is_complete(F.col("embedding"), dimensions))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r[0] for r in usable.orderBy(draw.asc_nulls_last(), "vector").select("vector")
             .limit(clusters + PIVOT_CANDIDATES).collect()]
    first = whole_numbers(np.array(first, np.float64).reshape(-1, dimensions), scale)
    centroids, pivots = first[:clusters], choose_pivots(first[::-1])
    measured = materialize(_measured(usable, pivots, scale, dimensions))
    if len(centroids):
        for _ in range(steps):
            centroids = _moved(measured, centroids, pivots)

    def rows(batches):
        for batch in batches:
            found = nearest_centroids(*_unpacked(batch, dimensions, len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *(pa.array(f.astype(np.int64)) for f in found)],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(measured.mapInArrow(rows, "vec_id long, cluster long, distance long"))
    names = spark.createDataFrame(
        [(k, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for k, c in enumerate(centroids)],
        "cluster long, centroid_sha256 string")
    # One row per centroid.
    about = (assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
             .withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
             .join(names, "cluster"))
    return (assigned.join(F.broadcast(about), "cluster")
            .select("vec_id", F.col("cluster").cast("int"), "distance", "cluster_inertia", "inertia", "centroid_sha256"))
