"""Clustering of embeddings around centroids, with Orchard's search for the nearest one.

Components are scaled and rounded down to integers, so distances, sums and means
are exact and a rerun gives the same clusters whatever the partitioning.

Every centroid has a list of all centroids sorted by their distance from it.  To find a
vector's nearest centroid, the list of the best one so far is read from its
start.  A closer centroid takes over with its own list, and those
compared before are skipped.  By the triangle inequality nothing closer can
follow in a list once its centroids lie beyond twice the vector's present distance.

Vectors of another length, or with null, non-finite or very large components (from
2^15 on, whose distances would not fit a long), are left out.  Null keys are
kept and come last when the first centroids are drawn.  Equal vectors go to the same cluster.  With
fewer vectors than clusters, each vector starts one; an empty table gives an
empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.llm.scratch import materialise
from kinoflow.sources.tables import read_table

LENGTH = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024
# Vectors compared at once.
BLOCK = 4096


def integer_vectors(df: DataFrame, key: str, vector: str, length: int = LENGTH) -> DataFrame:
    """Usable vectors as (``key``, ``point``), with integer components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < 2 ** 15))  # false for NaN, which sorts last
    return df.filter((F.size(vector) == length) & usable).select(
        F.col(key).alias("key"),
        F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE).cast("int")).alias("point"))


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (of equally near ones the first) and squared distance."""
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, lists, axis=1)
    at = np.zeros(len(points), dtype=np.int64)
    best = ((points - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(centroids)), dtype=bool)
    visited[:, 0] = True
    place = np.zeros(len(points), dtype=np.int64)
    going = np.arange(len(points))
    while True:
        going = going[place[going] < len(centroids)]
        # squares: strictly beyond twice the distance is more than four times its square
        going = going[between[at[going], place[going]] <= 4 * best[going]]
        if not len(going):
            return at, best
        other = lists[at[going], place[going]]
        place[going] += 1
        new = ~visited[going, other]
        fresh, other = going[new], other[new]
        visited[fresh, other] = True
        distance = ((points[fresh] - centroids[other]) ** 2).sum(axis=1)
        better = (distance < best[fresh]) | ((distance == best[fresh]) & (other < at[fresh]))
        moved = fresh[better]
        at[moved], best[moved], place[moved] = other[better], distance[better], 0


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            yield rows["key"], rows["point"].flatten().to_numpy().reshape(-1, length).astype(np.int64)


def _next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The means of the centroids' vectors, rounded down; a centroid without any stays."""
    length = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, rows in _blocks(batches, length):
            at, _ = nearest_centroids(rows, centroids)
            np.add.at(sums, at, rows)
            counts += np.bincount(at, minlength=len(centroids))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": counts, "sums": list(sums)})

    parts = points.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
        *(F.sum(F.get("sums", F.lit(i))) for i in range(length))).alias("sums"))
    moved = centroids.copy()
    for row in totals.filter("n > 0").collect():  # one row a centroid
        moved[row.cluster] = np.array(row.sums) // row.n
    return moved


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """Vectors drawn by a hash of their key."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    return np.array([r.point for r in points.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()], dtype=np.int64)


def cluster_vectors(points: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(``key``, ``cluster``, ``distance``) of every vector of ``integer_vectors``, its
    distance squared, and the final centroids."""
    for _ in range(rounds):
        centroids = _next_centroids(points, centroids)
    length = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in _blocks(batches, length):
            at, distance = nearest_centroids(rows, centroids)
            yield pa.RecordBatch.from_arrays([keys, pa.array(at.astype(np.int32)), pa.array(distance)],
                                             names=["key", "cluster", "distance"])

    key = points.schema["key"].dataType.simpleString()
    return points.mapInArrow(assign, f"key {key}, cluster int, distance long"), centroids


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and squared distance, with the cluster's and the total inertia
    and a digest of its centroid."""
    points = materialise(integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), "integer-vectors")
    start = first_centroids(points)
    found, centroids = cluster_vectors(points, start) if len(start) else (
        points.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), start)
    found = materialise(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = spark.createDataFrame([(c, n, sum(inertia.values())) for c, n in inertia.items()],
                                 "cluster int, cluster_inertia long, inertia long")
    # one row a cluster
    return found.join(F.broadcast(sums.join(named, "cluster")), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
