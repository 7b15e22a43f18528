"""Clustering around centroids that are found by a vantage-point tree.

Vectors are integers, so distances, sums and ties are exact and every run gives the same
clusters.  In each round the centroids form a vantage-point tree, which goes to all
tasks: an inner node holds one centroid and parts the others into near and far
ones, with the range of their distances.  A vector visits nodes in the order of the least
distance that any of their centroids can have, and stops when none can be nearer than,
or as near as, the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored

LEAF = 4  # centroids in a leaf
LARGEST = 2 ** 27  # components are cut to this size, which keeps squared distances within 64 bits
SLACK = 1e-9  # relative error allowed to distances as floating-point numbers


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have exactly ``size`` finite components, and floor(scale * x) of theirs."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False).copy()
    x = column.filter(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(x).all(axis=1)
    fits[fits] = finite
    with np.errstate(over="ignore"):
        return fits, np.clip(np.floor(scale * x[finite]), -LARGEST, LARGEST).astype(np.int64)


def squared(x: np.ndarray, center: np.ndarray) -> np.ndarray:
    d = x - center
    return np.einsum("ij,ij->i", d, d)


@dataclass
class Node:
    """``tried`` are the centroids compared at this node; ``parts`` are (node, least and
    greatest distance of its centroids from the vantage point)."""

    tried: list[int]
    parts: list[tuple[int, float, float]] = field(default_factory=list)


def vantage_tree(centers: np.ndarray) -> list[Node]:
    """The nodes, root first."""
    nodes: list[Node] = []

    def grow(rows: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(Node(rows.tolist()))
        if len(rows) > LEAF:
            nodes[at].tried = [int(rows[0])]
            away = np.sqrt(squared(centers[rows[1:]], centers[rows[0]]).astype(float))
            order, half = np.argsort(away, kind="stable"), len(away) // 2
            for part in (order[:half], order[half:]):
                nodes[at].parts.append((grow(rows[1:][part]), float(away[part].min()), float(away[part].max())))
        return at

    grow(np.arange(len(centers)))
    return nodes


def nearest(nodes: list[Node], centers: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of every vector's nearest centroid, the smaller number of
    equally near ones.  All vectors of ``x`` search at once, each in its own order."""
    best, who = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), len(centers))
    least = np.full((len(x), len(nodes)), np.inf)  # of the nodes still to be visited
    least[:, 0] = 0
    rows = np.arange(len(x))
    while True:
        node = least[rows].argmin(axis=1)
        bound = least[rows, node]
        go = (bound <= np.sqrt(best[rows].astype(float)) * (1 + SLACK)) & np.isfinite(bound)
        rows, node, bound = rows[go], node[go], bound[go]
        if not len(rows):
            return who, best
        least[rows, node] = np.inf
        for k in np.unique(node):
            here = rows[node == k]
            for c in nodes[k].tried:
                d = squared(x[here], centers[c])
                nearer = (d < best[here]) | ((d == best[here]) & (c < who[here]))
                best[here[nearer]], who[here[nearer]] = d[nearer], c
            if nodes[k].parts:
                away = np.sqrt(d.astype(float))
                for part, low, high in nodes[k].parts:
                    reach = np.maximum(low - away, away - high) - SLACK * (away + high)
                    least[here, part] = np.maximum(bound[node == k], reach)


@dataclass
class Clusters:
    """``members`` has one row per kept vector: its id, cluster and squared distance."""

    members: DataFrame
    centroids: list[list[int]]


def first_centroids(vectors: DataFrame, id_col: str, vector_col: str, clusters: int, size: int, scale: int) -> list[list[int]]:
    """The kept vectors whose ids hash to the smallest values, which is a random but repeatable choice."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fits, x = whole_vectors(b.column(1), size, scale)
            yield pa.RecordBatch.from_arrays([b.column(0).filter(pa.array(fits)), pa.FixedSizeListArray.from_arrays(
                x.ravel(), size).cast(pa.list_(pa.int64()))], names=["id", "x"])

    kept = vectors.select(F.col(id_col).cast("bigint"), vector_col).mapInArrow(keep, "id bigint, x array<bigint>")
    chosen = kept.orderBy(F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), "x").limit(clusters)
    return [r.x for r in chosen.collect()]


def moved(vectors: DataFrame, vector_col: str, centroids: list[list[int]], scale: int) -> list[list[int]]:
    """The centroids after one round.  Every task adds up its vectors by cluster, so only
    sums are shuffled and one small row per cluster reaches the driver."""
    size, k = len(centroids[0]), len(centroids)
    shared = vectors.sparkSession.sparkContext.broadcast((vantage_tree(np.array(centroids)), np.array(centroids)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, centers = shared.value
        n, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for b in batches:
            _, x = whole_vectors(b.column(0), size, scale)
            who, _ = nearest(nodes, centers, x)
            n += np.bincount(who, minlength=k)
            np.add.at(sums, who, x)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k, dtype=np.int32), "n": n, "sums": sums.tolist()})

    parts = vectors.select(vector_col).mapInArrow(add, "cluster int, n bigint, sums array<bigint>").where("n > 0")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        exact("part").alias("total"), exact("n").alias("n"))
    out = [list(c) for c in centroids]
    for r in totals.collect():
        out[r.cluster][r.place] = int(r.total) // int(r.n)
    return out


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 16,
                    rounds: int = 3, size: int = 64, scale: int = 64) -> Clusters:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds.

    Components x count as floor(scale * x).  Vectors that are null, have another number of
    components than ``size``, or a null or non-finite one, are left out.  Rows that repeat an
    id are vectors of their own.  Of equally near centroids the smaller number wins,
    and a centroid without vectors stays where it is.  With fewer vectors than
    ``clusters``, each starts a cluster; with none, the result is empty.
    """
    centroids = first_centroids(vectors, id_col, vector_col, clusters, size, scale)
    schema = f"{id_col} bigint, cluster int, distance bigint"
    if not centroids:
        return Clusters(vectors.sparkSession.createDataFrame([], schema), [])
    for _ in range(rounds):
        centroids = moved(vectors, vector_col, centroids, scale)
    shared = vectors.sparkSession.sparkContext.broadcast((vantage_tree(np.array(centroids)), np.array(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fits, x = whole_vectors(b.column(1), size, scale)
            who, distance = nearest(*shared.value, x)
            yield pa.RecordBatch.from_arrays([b.column(0).filter(pa.array(fits)), pa.array(who, pa.int32()), pa.array(distance)],
                                             names=[id_col, "cluster", "distance"])

    members = vectors.select(F.col(id_col).cast("bigint"), vector_col).mapInArrow(assign, schema)
    return Clusters(stored(members, "clustered-vectors"), centroids)


def with_inertia(found: Clusters) -> DataFrame:
    """``found.members`` with the summed distances of each vector's cluster and of all
    vectors, and a digest of the cluster's centroid."""
    spark, members = found.members.sparkSession, found.members
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    within = {r.cluster: int(r.d) for r in members.groupBy("cluster").agg(total.alias("d")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    rows = [(k, d, sum(within.values()), digest[k]) for k, d in within.items()]
    told = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(told), "cluster").select(*members.columns, *told.columns[1:])
