"""Cluster embeddings around centroids, with exact whole-number arithmetic.

In each round the driver arranges the centroids (few, and the only thing it holds) in a
vantage-point tree, which every task gets.  A vector visits the tree's nodes from the most
promising on and stops when no open node can hold a centroid as near as the best one found.
Nodes that could only tie are visited too, so a tie always goes to the centroid with the
smaller number.  Tasks send back sums per cluster, not vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.llm.tables import write_step
from sitecover.llm.vectors import LARGEST, STEPS, vector_slices

LEAF_CENTROIDS = 4
SLACK = 1e-9  # relative; covers the rounding of square roots, which only choose what to visit


@dataclass
class Node:
    """Centroids measured on a visit, and the children with their range of distances to the first of them."""
    centroids: np.ndarray
    children: list[tuple[int, float, float]] = field(default_factory=list)


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """Nodes of a vantage-point tree over the rows of ``centroids``; the root comes first."""
    nodes: list[Node] = []
    waiting = [(np.arange(len(centroids)), None, 0.0, 0.0)]
    while waiting:
        own, parent, low, high = waiting.pop()
        if parent is not None:
            parent.children.append((len(nodes), low, high))
        if len(own) <= LEAF_CENTROIDS:
            nodes.append(Node(own))
            continue
        node = Node(own[:1])
        nodes.append(node)
        away = np.sqrt(squared_distances(centroids[own[1:]], centroids[own[:1]])[:, 0])
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            waiting.append((own[1:][half], node, away[half[0]], away[half[-1]]))
    return nodes


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    return np.stack([np.square(vectors - centroid).sum(axis=1) for centroid in centroids], axis=1)


def nearest(tree: list[Node], centroids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller of equally near ones) and its squared distance."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(centroids))
    # Least distance at which an open node may hold a centroid; closed nodes are infinitely far.
    bound = np.full((len(vectors), len(tree)), np.inf)
    bound[:, 0] = 0
    left = np.arange(len(vectors))
    while len(left):
        choice = bound[left].argmin(axis=1)
        go_on = bound[left, choice] <= np.sqrt(best[left]) * (1 + SLACK)
        left, choice = left[go_on], choice[go_on]
        bound[left, choice] = np.inf
        for index in np.unique(choice):
            rows, node = left[choice == index], tree[index]
            away = squared_distances(vectors[rows], centroids[node.centroids])
            for distance, name in zip(away.T, node.centroids):
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (name < number[rows]))
                best[rows[nearer]], number[rows[nearer]] = distance[nearer], name
            if node.children:
                at = np.sqrt(away[:, 0])
                for child, low, high in node.children:
                    bound[rows, child] = np.maximum(np.maximum(low - at, at - high) - SLACK * (at + high), 0)
    return number, best


def first_centroids(vectors: DataFrame, count: int, length: int, seed: int) -> np.ndarray:
    """The usable vectors whose ``seed:vec_id`` has the smallest SHA-256, in that order.

    Rows that share an id are ordered by their components; a null id comes last.
    """
    # NaN counts as larger than any number.
    fits = lambda x: F.coalesce((x.cast("double") * STEPS).between(-LARGEST, LARGEST), F.lit(False))
    lowest = (vectors.where((F.size("embedding") == length) & F.forall("embedding", fits))
              .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(),
                       "embedding")
              .select("embedding").limit(count).collect())
    return np.floor(np.array([row[0] for row in lowest], np.float64).reshape(-1, length) * STEPS).astype(np.int64)


def _cluster_sums(length: int, state):
    """Per task: number and component sums of the vectors nearest to each centroid."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, centroids = state.value
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros((len(centroids), length), np.int64)
        for _, vectors in vector_slices(batches, length):
            number, _ = nearest(tree, centroids, vectors)
            count += np.bincount(number, minlength=len(centroids))
            for name in np.unique(number):
                total[name] += vectors[number == name].sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, length)), pa.array(np.tile(np.arange(length), len(used))),
             pa.array(total[used].ravel()), pa.array(np.repeat(count[used], length))],
            names=["cluster", "place", "total", "vectors"])
    return sums


def _assign(length: int, state):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, centroids = state.value
        for ids, vectors in vector_slices(batches, length):
            number, distance = nearest(tree, centroids, vectors)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    return assign


def fit_centroids(vectors: DataFrame, count: int, rounds: int, length: int, seed: int) -> np.ndarray:
    """Centroids after ``rounds`` of assigning all vectors and moving each centroid to its vectors' mean.

    A mean is rounded down per component.  Centroids without vectors stay where they are.
    """
    centroids = first_centroids(vectors, count, length, seed)
    context = vectors.sparkSession.sparkContext
    for _ in range(rounds if len(centroids) else 0):
        state = context.broadcast((vantage_tree(centroids), centroids))
        sums = (vectors.mapInArrow(_cluster_sums(length, state), "cluster long, place long, total long, vectors long")
                .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                 F.sum("vectors").alias("vectors")).collect())
        centroids = centroids.copy()
        for cluster, place, total, size in sums:  # one row per centroid and component
            centroids[cluster, place] = int(total) // size
        state.unpersist()
    return centroids


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)``: the nearest centroid of every usable vector.

    Distances are squared, in steps of 1/64.  Rows that share an id have a row each.
    Vectors that are null, of another length, or with null, infinite or huge components have none.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    if not len(centroids):
        return rows.limit(0).selectExpr("vec_id", "cast(null as int) cluster", "cast(null as long) distance")
    state = vectors.sparkSession.sparkContext.broadcast((vantage_tree(centroids), centroids))
    return rows.mapInArrow(_assign(centroids.shape[1], state), "vec_id long, cluster int, distance long")


def centroid_clusters(spark: SparkSession, data_dir: str, count: int = 16, rounds: int = 3, length: int = 64,
                      seed: int = 1) -> DataFrame:
    """Clusters of ``embeddings``, with each cluster's and the whole clustering's sum of squared distances."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    centroids = fit_centroids(vectors, count, rounds, length, seed)
    found = write_step(cluster_vectors(vectors, centroids), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    per_cluster = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(per_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
