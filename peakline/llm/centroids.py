"""Clusters of vectors around centroids, with exact integer arithmetic.

The nearest centroid is found with sorted lists, one for each dimension. A vector enters each list at
its own value and walks outward; every centroid met is compared with it in full. Centroids not met yet are
at least as far away as the list entries that come next. Once these distances add up to more than the best one
found, no other centroid can be as near.

Tasks send one row for each centroid to a round's sums, and the driver holds nothing but the centroids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.llm.rows import checkpointed

#: Vectors that a task compares at once.
BLOCK = 512


def component_limit(dims: int) -> int:
    """Largest component with which squared distances in ``dims`` dimensions fit in 64 bits."""
    return math.isqrt(2**62 // dims) // 2 - 1


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of equals, and their squared distance."""
    count, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # A value beyond all others at both ends of each list.
    far = 2 * component_limit(dims) + 1
    lists = np.pad(np.take_along_axis(centroids, order, 0), ((1, 1), (0, 0)))
    column = np.arange(dims)
    up = np.stack([np.searchsorted(lists[1:-1, d], vectors[:, d]) for d in column], axis=1) + 1
    down = up - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    which = np.full(len(vectors), count)
    seen = np.zeros((len(vectors), count), bool)
    walking = np.arange(len(vectors))
    while len(walking):
        x, low, high = vectors[walking], down[walking], up[walking]
        below = np.where(low > 0, x - lists[low, column], far)
        above = np.where(high <= count, lists[high, column] - x, far)
        frontier = np.minimum(below, above)
        open_ = ((frontier * frontier).sum(1) <= best[walking]) & ~seen[walking].all(1)
        walking, low, high = walking[open_], low[open_], high[open_]
        lower = (below <= above)[open_]
        met = order[np.where(lower, low, high) - 1, column]
        down[walking], up[walking] = low - lower, high + ~lower
        new = np.zeros((len(walking), count), bool)
        new[np.arange(len(walking))[:, None], met] = True
        row, centroid = np.nonzero(new & ~seen[walking])
        seen[walking] |= new
        apart = vectors[walking[row]] - centroids[centroid]
        distances = np.full(new.shape, np.iinfo(np.int64).max)
        distances[row, centroid] = np.einsum("ij,ij->i", apart, apart)
        nearest = distances.argmin(1)
        distance = distances[np.arange(len(walking)), nearest]
        held = best[walking]
        better = (distance < held) | ((distance == held) & (nearest < which[walking]))
        best[walking[better]], which[walking[better]] = distance[better], nearest[better]
    return which, best


def _blocks(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    limit = component_limit(dims)
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            values = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield rows, np.clip(np.floor(values * scale), -limit, limit).astype(np.int64).reshape(-1, dims)


def _sums(centroids: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors in _blocks(batches, centroids.shape[1], scale):
            cluster, _ = nearest_centroids(vectors, centroids)
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"],
        )

    return run


def _assign(centroids: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _blocks(batches, centroids.shape[1], scale):
            cluster, distance = nearest_centroids(vectors, centroids)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    return run


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dims: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the centroids.

    Vectors with another number of components than ``dims``, or with a null or non-finite one, are left
    out. A component x counts as floor(scale * x), held within ``component_limit``. The first centroids are
    the vectors with the smallest SHA-256 of ``seed:id``; with fewer vectors than ``clusters`` there are
    fewer. Each round moves every centroid to the rounded-down mean of its vectors; one without any stays.
    Repeated rows count each, null ids come last in the choice, and an empty table gives no rows.
    """
    vector = F.col(f"`{vector_col}`")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter((F.size(vector) == dims) & whole).select(F.col(f"`{id_col}`").alias("vec_id"), vector.alias("vector"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = usable.orderBy(name.asc_nulls_last(), "vector").limit(clusters).select("vec_id", "vector").toArrow()
    first = [block for _, block in _blocks(chosen.combine_chunks().to_batches(), dims, scale)]
    centroids = np.concatenate([np.zeros((0, dims), np.int64), *first])
    for _ in range(rounds if len(centroids) else 0):
        sums = usable.mapInArrow(_sums(centroids, scale), "cluster long, n long, sums array<long>")
        each = sums.select("cluster", "n", F.posexplode("sums").alias("dim", "total"))
        means = each.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect()
        centroids = centroids.copy()
        for cluster, dim, total, n in means:
            centroids[cluster, dim] = int(total) // n
    id_type = usable.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(_assign(centroids, scale), f"vec_id {id_type}, cluster int, distance long"), centroids


def centroid_clusters(vectors: DataFrame) -> DataFrame:
    """Each vector's cluster and squared distance, how compact the clusters are, and a hash of its centroid.

    ``cluster_inertia`` and ``inertia`` add up the distances of a cluster and of all; they are null
    where that exceeds 64 bits.
    """
    assigned, centroids = cluster_vectors(vectors)
    assigned = checkpointed(assigned)
    spark = vectors.sparkSession
    names = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    hashes = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    totals = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    # One row for each centroid.
    inertia = F.try_sum("cluster_inertia").over(Window.partitionBy())
    each = hashes.join(totals, "cluster").withColumn("inertia", inertia)
    return assigned.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
