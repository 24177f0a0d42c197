"""Cluster vectors around centroids, in exact integers.

Every vector keeps its dot product with each centroid in a stored table. When
centroids move, only the components in which they moved are multiplied and
added; the nearest centroid then follows from the products and the centroids'
norms. Integers make the result the same in every run and on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.stored import stored
from tradelake.sources.scratch import Scratch

# Up to here, all sums over one vector stay within 64 bits for 64 components.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Clusters:
    """``assigned``: vec_id, cluster, distance (squared). ``centroids``: cluster, centroid, size, inertia."""

    assigned: DataFrame
    centroids: DataFrame


def grid_points(vectors: DataFrame, vec_id: Column, vector: Column, dims: int, scale: int) -> DataFrame:
    """(vec_id, x): each component times ``scale``, rounded down."""
    usable = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) <= LARGEST / scale, F.lit(False)))
    kept = vectors.where((F.size(vector) == dims) & usable)
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    return kept.select(vec_id.alias("vec_id"), x.alias("x"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` points whose keys have the smallest hashes, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(drawn.asc_nulls_last(), "x").limit(k).select("x").collect()
    return np.array([r.x for r in rows], np.int64)


def assign(state: DataFrame, moved: np.ndarray, centroids: np.ndarray, keep_products: bool) -> DataFrame:
    """Add each centroid's movement to the stored products and find the nearest centroid, ties to the first."""
    norms = (centroids * centroids).sum(1)
    k, dims = centroids.shape
    columns = "vec_id bigint, cluster int, distance bigint" + (", x array<int>, products array<bigint>" if keep_products else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x = b.column("x").flatten().to_numpy().reshape(-1, dims).T.astype(np.int64)
            products = b.column("products").flatten().to_numpy().reshape(-1, k).T.copy()
            for c in range(k):
                changed = np.flatnonzero(moved[c])
                if len(changed):
                    products[c] += moved[c, changed] @ x[changed]
            away = norms[:, None] - 2 * products
            cluster = away.argmin(0)
            distance = away[cluster, np.arange(len(cluster))] + (x * x).sum(0)
            out = {"vec_id": b.column("vec_id"), "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)}
            if keep_products:
                edges = pa.array(np.arange(0, products.size + 1, k, dtype=np.int32))
                out |= {"x": b.column("x"), "products": pa.ListArray.from_arrays(edges, pa.array(products.T.ravel()))}
            yield pa.RecordBatch.from_pydict(out)

    return state.select("vec_id", "x", "products").mapInArrow(run, columns)


def mean_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty cluster keeps its centroid."""
    sums = [F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    new = centroids.copy()
    for cluster, size, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():  # one row a cluster
        new[cluster] = [t // size for t in total]
    return new


def cluster(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", *, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2
) -> Clusters:
    """Cluster all vectors of ``dims`` components by squared Euclidean distance.

    Vectors that are NULL, of another length, or hold a NULL, a non-finite
    component or one beyond ``LARGEST / scale`` take no part. Repeated rows
    each count. With fewer than ``k`` vectors, each starts a cluster. Rows
    without key can only start one where keys run out. An inertia beyond 64
    bits is NULL.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "centroids")
    points = grid_points(vectors, F.col(vec_id).cast("bigint"), F.col(vector), dims, scale)
    centroids = first_centroids(points, k, seed).reshape(-1, dims)
    state, moved = points.withColumn("products", F.array_repeat(F.lit(0).cast("bigint"), len(centroids))), centroids
    for i in range(rounds):
        state = scratch.store(assign(state, moved, centroids, keep_products=True), f"round-{i}")
        if i:
            scratch.drop(f"round-{i - 1}")
        new = mean_centroids(state, centroids)
        centroids, moved = new, new - centroids
    assigned = stored(assign(state, moved, centroids, keep_products=False), "clusters")
    scratch.drop()
    sizes = {r.cluster: r for r in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.try_sum("distance").alias("d")).collect()}
    rows = [(c, x.tolist(), sizes[c].n if c in sizes else 0, sizes[c].d if c in sizes else 0) for c, x in enumerate(centroids)]
    return Clusters(assigned, spark.createDataFrame(rows, "cluster int, centroid array<bigint>, size bigint, inertia bigint"))
