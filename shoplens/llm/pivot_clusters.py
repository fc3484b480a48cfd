"""Centroid clustering of vectors, with most distances ruled out by Ptolemy's inequality.

Among four points the products of opposite distances obey Ptolemy's inequality,
so a vector ``v`` and a centroid ``c`` are at least

    |d(v, p) d(c, q) - d(v, q) d(c, p)| / d(p, q)

apart for any two pivots ``p`` and ``q``.  The pivots are the first centroids,
each paired with the next.  They are fixed: each vector's distances to them are
computed once and kept with it through all rounds, while the few centroids get
theirs anew each round.  The nearer a centroid stays to a pivot, the sharper its
bound.  A vector is compared with the
centroid of the least bound, and then only with those whose bound is not above
that distance.  Bounds are rounded down by more than the arithmetic can err, and
distances are exact integers, so the clusters are those of comparing everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.lineage import saved
from shoplens.sources.tables import read_table

#: Components are whole multiples of one part in so many.
SCALE = 64
#: Largest component after scaling for which squared distances fit a long.
LARGEST = 1 << 26
#: Vectors compared at once.
ROWS = 8192


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id, v``: the vectors of exactly ``size`` finite components, scaled and rounded down to integers.

    Left out are vectors that are null, of another length, or with a component
    that is null, not finite or beyond :data:`LARGEST` after scaling.
    """
    x = F.transform("embedding", lambda c: F.floor(F.lit(float(SCALE)) * c.cast("double")))
    fits = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST // SCALE, F.lit(False)) & ~F.isnan(c))
    rows = vectors.where((F.size("embedding") == size) & fits)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<int>").alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the least hashes of seed and id, in that order; repeated ids in order of their components.

    Vectors without an id come last.
    """
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(chance.asc_nulls_last(), "v").limit(k).collect()
    return np.array([r["v"] for r in rows], dtype=np.int64)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of equal shape, or of one and a single row."""
    return np.square(a - b).sum(axis=-1)


class Bounds:
    """Lower bounds on distances to centroids from distances to fixed pivots."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        apart = np.sqrt(_squares(pivots, np.roll(pivots, -1, axis=0)).astype(float))
        self.p = np.flatnonzero(apart)  # equal pivots tell nothing
        self.q, self.apart = (self.p + 1) % len(pivots), apart[self.p]
        self.centroids = np.sqrt(_squares(centroids[:, None], pivots[None]).astype(float))

    def squared(self, distances: np.ndarray) -> np.ndarray:
        """For each row of distances to the pivots: no more than the squared distance to each centroid."""
        best = np.zeros((len(distances), len(self.centroids)))
        for p, q, apart in zip(self.p, self.q, self.apart):
            one, other = np.outer(distances[:, p], self.centroids[:, q]), np.outer(distances[:, q], self.centroids[:, p])
            np.maximum(best, (np.abs(one - other) - 1e-12 * (one + other)) / apart, out=best)
        return np.square(best * (1 - 1e-12))


def nearest(vectors: np.ndarray, distances: np.ndarray, centroids: np.ndarray, bounds: Bounds) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, the smaller number of equals, its squared distance, and how many distances were computed."""
    least = bounds.squared(distances)
    cluster = least.argmin(axis=1)
    best = _squares(vectors, centroids[cluster])
    computed = len(vectors)
    for c in range(len(centroids)):
        rows = np.flatnonzero((least[:, c] <= best) & (cluster != c))
        found = _squares(vectors[rows], centroids[c])
        computed += len(rows)
        closer = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = c, found[closer]
    return cluster, best, computed


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches):
            v = _matrix(part.column("v"), np.int64)
            d = np.sqrt(np.stack([_squares(v, p) for p in pivots], axis=1).astype(float))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1, dtype=np.int32) * len(pivots)), pa.array(d.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("v"), lists], names=["vec_id", "v", "d"])

    return vectors.mapInArrow(run, "vec_id long, v array<int>, d array<double>")


def _assigned(vectors: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(pivots, centroids)
        for part in _blocks(batches):
            cluster, distance, _ = nearest(_matrix(part.column("v"), np.int64), _matrix(part.column("d"), float), centroids, bounds)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def _means(vectors: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: sums are combined in each task, then over all, as exact integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(pivots, centroids)
        for part in _blocks(batches):
            v = _matrix(part.column("v"), np.int64)
            cluster = nearest(v, _matrix(part.column("d"), float), centroids, bounds)[0]
            for c in np.unique(cluster):
                mine = v[cluster == c]
                yield pa.RecordBatch.from_pydict({"cluster": pa.array([c], pa.int32()), "n": [len(mine)], "sums": [mine.sum(axis=0)]})

    sums = [F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in vectors.mapInArrow(run, "cluster int, n long, sums array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *sums).collect():
        moved[row["cluster"]] = [int(x) // row["n"] for x in row[2:]]  # one row a cluster
    return moved


@dataclass
class Clusters:
    """``vec_id, cluster, distance`` (squared) per vector, and the centroids' components in order of their numbers."""

    assigned: DataFrame
    centroids: np.ndarray


def clusters(vectors: DataFrame, k: int, rounds: int, size: int, seed: int = 1) -> Clusters:
    """Cluster ``vectors`` (``vec_id, embedding``) around ``k`` centroids in ``rounds`` rounds.

    Vectors that :func:`whole_vectors` leaves out are in no cluster.  With fewer
    than ``k`` vectors, each is a centroid; a centroid without vectors stays
    where it is.  Rows of equal ``vec_id`` are vectors of their own.
    """
    vectors = whole_vectors(vectors, size)
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return Clusters(vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids.reshape(0, size))
    pivots = centroids
    kept = saved(_with_pivot_distances(vectors, pivots))
    for _ in range(rounds):
        centroids = _means(kept, pivots, centroids)
    return Clusters(_assigned(kept, pivots, centroids), centroids)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of all vectors of 64 components after three rounds, with each cluster's and the whole inertia."""
    found = clusters(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3, size=64)
    inertia = {r[0]: r[1] for r in found.assigned.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row a cluster
    facts = [(c, n, sum(inertia.values()), ",".join(map(str, found.centroids[c].tolist()))) for c, n in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, components string")
    return found.assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
