"""Centroid clustering of whole-number vectors with a vantage-point tree.

Each round builds a vantage-point tree over the centroids and broadcasts it: an
inner node names a centroid and, for the two halves of the others, how near to
it and how far from it they lie; a leaf names a few centroids.  A vector visits
the nodes best first and leaves out those that the triangle inequality puts
beyond its best distance so far.  All vectors of a batch walk along together.

Distances to centroids are exact whole numbers, and a node whose bound equals
the best distance is still visited, so ties always go to the smaller number.
Tasks add up their vectors per cluster; only those sums are shuffled, and one
row per cluster reaches Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.session import ship_package

CLUSTERS = 40
ROUNDS = 5
DIMS = 64
SCALE = 256
SEED = 2
LEAF_SIZE = 4
BATCH = 4096
# Squared distances of vectors within this size fit 64-bit numbers.
LARGEST = 2**27


@dataclass
class Node:
    """``members`` are compared on a visit; each part is (node, nearest, farthest) seen from the first member."""

    members: np.ndarray
    parts: list[tuple[int, float, float]]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid, all whole numbers."""
    away = vectors[:, None, :] - centroids[None, :, :]
    return np.einsum("ncd,ncd->nc", away, away)


class VantageTree:
    """A search tree over the rows of ``centroids``."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = np.asarray(centroids, np.int64)
        self.nodes: list[Node] = []
        self._grow(np.arange(len(self.centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF_SIZE:
            self.nodes.append(Node(members, []))
            return number
        vantage, others = members[:1], members[1:]
        away = np.sqrt(squared_distances(self.centroids[others], self.centroids[vantage])[:, 0])
        order = np.argsort(away, kind="stable")
        node = Node(vantage, [])
        self.nodes.append(node)
        for half in np.array_split(order, 2):
            node.parts.append((self._grow(others[half]), away[half].min(), away[half].max()))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the smaller number on ties."""
        n = len(vectors)
        best, cluster = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.centroids))
        bounds = np.full((n, len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        live = np.arange(n)
        while len(live):
            node = bounds[live].argmin(axis=1)
            # Roots are rounded, so a bound may exceed the true distance by a hair.
            near = bounds[live, node] <= np.sqrt(best[live]) * (1 + 1e-12)
            live, node = live[near], node[near]
            for number in np.unique(node):
                own = live[node == number]
                self._visit(number, vectors, own, best, cluster, bounds)
        return cluster, best

    def _visit(self, number: int, vectors: np.ndarray, own: np.ndarray, best: np.ndarray,
               cluster: np.ndarray, bounds: np.ndarray) -> None:
        node, reached = self.nodes[number], bounds[own, number]
        bounds[own, number] = np.inf
        found = squared_distances(vectors[own], self.centroids[node.members])
        for distance, member in zip(found.T, node.members):
            closer = (distance < best[own]) | ((distance == best[own]) & (member < cluster[own]))
            best[own[closer]], cluster[own[closer]] = distance[closer], member
        away = np.sqrt(found[:, 0])
        for part, nearest, farthest in node.parts:
            gap = np.maximum(nearest - away, away - farthest) - 1e-9 * (away + farthest)
            bounds[own, part] = np.maximum(reached, np.maximum(gap, 0))


def whole_vectors(df: DataFrame, vector: str = "embedding", dims: int = DIMS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and whole-number vector ``v``, the floor of ``scale`` times each component.

    Only vectors of exactly ``dims`` components are kept, none of them null, not
    finite or beyond ``LARGEST`` after scaling.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST)
    rows = df.select("vec_id", F.col(vector).cast("array<double>").alias("x"))
    return rows.where((F.size("x") == dims) & F.forall("x", sound)).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded id has the smallest hash; a null id counts as an empty one."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in vectors.orderBy(mark, "v").limit(k).select("v").collect()], np.int64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for i in range(0, whole.num_rows, BATCH):
            part = whole.slice(i, BATCH)
            yield part, part["v"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a centroid without vectors stays where it is."""
    k, dims = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, own in _batches(batches):
            cluster, _ = tree.value.nearest(own)
            count += np.bincount(cluster, minlength=k)
            np.add.at(total, cluster, own)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(count[held]), pa.array(total[held].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "total"])

    parts = vectors.select("v").mapInArrow(add_up, "cluster long, n long, total array<bigint>")
    sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.col("total")[i]) for i in range(dims)]).alias("total")).collect()
    moved = centroids.copy()
    for row in sums:
        moved[row["cluster"]] = [x // row["n"] for x in row["total"]]
    tree.unpersist()
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in _batches(batches):
            cluster, distance = tree.value.nearest(own)
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return vectors.select(F.col("vec_id").cast("long"), "v").mapInArrow(place, "vec_id long, cluster int, distance long")


def centroid_clusters(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS,
                      seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Assign the rows of ``whole_vectors`` to ``k`` centroids that move ``rounds`` times.

    Returns ``vec_id``, ``cluster`` and ``distance`` of each vector, and the
    centroids.  Fewer vectors than ``k`` give as many centroids; repeated rows
    count as often as they occur; an empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    vectors = tables.saved(vectors, "vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return tables.saved(assigned(vectors, centroids), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances and the centroid's digest."""
    found, centroids = centroid_clusters(whole_vectors(tables.read(spark, data_dir, "embeddings")))
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = spark.createDataFrame(
        [(i, own, sum(sums.values()), digest(centroids[i])) for i, own in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
