"""Clustering of embedding vectors around centroids, with exact integer arithmetic.

Components become whole numbers (``scale`` times the value, rounded down), so distances, sums and ties are exact
and the same for any partitioning.  In every round the centroids form a vantage-point tree that travels to all
tasks: each node is a centroid, and the centroids below it are divided by their distance to it.  A vector visits
the nodes nearest first, by the least distance that the triangle inequality allows, until no node left
can hold a centroid that is as near as the best one.  Nodes at exactly that distance are still visited, so that
of equally near centroids the one with the least number wins.

Tasks send back one sum for each centroid, so the driver sees only numbers of centroids.

Vectors with another number of components, or with a component that is null, not finite or at least ``LARGEST`` when
scaled (squared distances would no longer fit 64 bits), are left out.  Repeated rows count as often as they occur;
with fewer vectors than centroids, every vector starts as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.tables import staged

LARGEST = 1 << 27
SLACK = 1e-9  # relative; bounds come from rounded square roots
BATCH = 4096


class Node(NamedTuple):
    """A centroid, and its children with the least and greatest distance of their centroids to it."""

    centroid: int
    children: list[tuple[int, float, float]]


def centroid_tree(centroids: np.ndarray) -> list[Node]:
    """A vantage-point tree over all centroids; the first node is its root."""
    nodes: list[Node] = []

    def add(members: np.ndarray) -> int:
        number, vantage = len(nodes), int(members[0])
        nodes.append(Node(vantage, []))
        apart = np.sqrt(((centroids[members[1:]] - centroids[vantage]) ** 2).sum(axis=1))
        order = np.argsort(apart, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                nodes[number].children.append((add(members[1:][half]), float(apart[half[0]]), float(apart[half[-1]])))
        return number

    if len(centroids):
        add(np.arange(len(centroids)))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the least number on ties, and the squared distance to it."""
    rows = np.arange(len(vectors))
    best, distance = np.full(len(rows), len(centroids)), np.full(len(rows), np.iinfo(np.int64).max)
    bounds = np.full((len(rows), len(tree)), np.inf)
    bounds[:, 0] = 0
    while len(rows):
        node = bounds[rows].argmin(axis=1)
        bound = bounds[rows, node]
        open_ = bound * (1 - SLACK) <= np.sqrt(distance[rows])
        rows, node, bound = rows[open_], node[open_], bound[open_]
        bounds[rows, node] = np.inf
        for number in np.unique(node):
            here = node == number
            at, centroid = rows[here], tree[number].centroid
            squared = ((vectors[at] - centroids[centroid]) ** 2).sum(axis=1)
            better = (squared < distance[at]) | ((squared == distance[at]) & (centroid < best[at]))
            best[at[better]], distance[at[better]] = centroid, squared[better]
            apart = np.sqrt(squared)
            for child, low, high in tree[number].children:
                bounds[at, child] = np.maximum(bound[here], np.maximum(low - apart, apart - high) - SLACK * (high + apart))
        rows = rows[np.isfinite(bounds[rows]).any(axis=1)]
    return best, distance


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    tree = centroid_tree(centroids)
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            vectors = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
            yield part, vectors, *nearest(vectors, centroids, tree)


def _adder(centroids: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(counts))
        columns = {"cluster": np.arange(len(counts)), "vectors": counts, "sums": pa.array(list(sums), pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_pydict(columns)

    return add


def _assigner(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids):
            yield pa.record_batch([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def whole_vectors(vectors: DataFrame, column: str, dimensions: int, scale: int) -> DataFrame:
    """vec_id and vector, in whole numbers; vectors that cannot be written so are left out."""
    scaled = lambda x: x.cast("double") * scale
    usable: Column = F.forall(column, lambda x: F.coalesce(F.abs(scaled(x)) < LARGEST, F.lit(False)))
    return vectors.where((F.size(column) == dimensions) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(column, lambda x: F.floor(scaled(x))).alias("vector")
    )


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    sums = points.mapInArrow(_adder(centroids), "cluster long, vectors long, sums array<long>")
    totals = (
        sums.select("cluster", "vectors", F.posexplode("sums").alias("place", "sum"))
        .groupBy("cluster", "place")
        .agg(F.sum("vectors").alias("vectors"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
        .where("vectors > 0")
    )
    centroids = centroids.copy()
    for row in totals.collect():  # centroids times dimensions
        centroids[row["cluster"], row["place"]] = int(row["sum"]) // row["vectors"]
    return centroids


def cluster_vectors(
    vectors: DataFrame, column: str = "embedding", clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's vec_id, cluster and squared distance to its centroid; and the centroids.

    The first centroids are the vectors whose ``seed:vec_id`` has the least SHA-256.
    """
    points = staged(whole_vectors(vectors, column, dimensions, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if first else 0):
        centroids = moved(points, centroids)
    return points.mapInArrow(_assigner(centroids), "vec_id long, cluster int, distance long"), centroids
