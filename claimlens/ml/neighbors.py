"""Exact k-nearest-neighbour search in any number of dimensions.

Identical points are collapsed first, so a large group of copies (say, many one-claim
providers with the same profile) is one point with its smallest ids.  A bounded sample
is cut at medians, always across the widest dimension, until the pieces would hold a
few thousand points each; that adapts to dense regions, where a grid would fill single
cells.  Every point then goes to its leaf.

A query is answered within its own leaf first.  The distance of its k-th neighbour there
bounds the search: only leaves whose bounding box reaches into that radius are looked at too.
Ties in distance are broken by id, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import checkpoint_root

LEAF_ROWS = 4096  # distinct points in a leaf
MOST_LEAVES = 20_000  # with more points, leaves grow instead
SAMPLE_ROWS = 100_000  # points that the cuts are chosen from
QUERY_ROWS = 20_000  # queries answered by one task at a time
DISTANCES = 2_000_000  # distances held at once


@dataclass
class Node:
    """An inner node sends points with x[dim] <= cut to ``parts[0]``; a leaf has no parts.
    ``low`` and ``high`` bound the points below the node."""

    dim: int = 0
    cut: float = 0.0
    parts: tuple[int, int] | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def median_cuts(sample: np.ndarray, leaves: int) -> list[Node]:
    """Nodes of a tree with about ``leaves`` leaves, root first and parts behind their node."""
    nodes: list[Node] = []

    def grow(x: np.ndarray, leaves: int) -> int:
        at = len(nodes)
        nodes.append(Node())
        spread = np.ptp(x, axis=0) if len(x) else np.zeros(x.shape[1])
        if leaves > 1 and spread.max(initial=0) > 0:
            dim = int(spread.argmax())
            cut = float(np.median(x[:, dim]))
            if cut == x[:, dim].max():  # most values are the greatest: cut below it
                cut = float(x[x[:, dim] < cut, dim].max())
            near = x[:, dim] <= cut
            nodes[at] = Node(dim, cut, (grow(x[near], leaves // 2), grow(x[~near], leaves - leaves // 2)))
        return at

    grow(sample, leaves)
    return nodes


def leaf_of(nodes: list[Node], x: np.ndarray) -> np.ndarray:
    at = np.zeros(len(x), np.int32)
    for k, node in enumerate(nodes):
        if node.parts:
            here = np.flatnonzero(at == k)
            at[here] = np.where(x[here, node.dim] <= node.cut, *node.parts)
    return at


def leaves_within(nodes: list[Node], x: np.ndarray, radius: np.ndarray) -> list[list[int]]:
    """For every query the leaves, other than its own, whose box is no farther than ``radius``."""
    out: list[list[int]] = [[] for _ in x]
    own, todo = leaf_of(nodes, x), [(0, np.arange(len(x)))]
    while todo:
        k, rows = todo.pop()
        if nodes[k].low is None:
            continue
        away = np.maximum(np.maximum(nodes[k].low - x[rows], x[rows] - nodes[k].high), 0)
        rows = rows[np.sqrt((away ** 2).sum(axis=1)) <= radius[rows] * (1 + 1e-12)]
        if nodes[k].parts:
            todo += [(p, rows) for p in nodes[k].parts] if len(rows) else []
        else:
            for r in rows[own[rows] != k].tolist():
                out[r].append(k)
    return out


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _with(column: str, kind: str, work: Callable[[np.ndarray, np.ndarray], pa.Array], rows: DataFrame) -> DataFrame:
    """``rows`` with ``work(x, radius)`` as a new column."""

    @F.arrow_udf(kind)
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for x, radius in batches:
            yield work(_matrix(x), radius.to_numpy(zero_copy_only=False))

    return rows.withColumn(column, apply("x", "radius"))


def _search(queries: DataFrame, points: DataFrame, need: int) -> DataFrame:
    """(id, x, radius, near) with the ``need`` nearest points of each query's leaf.  Leaves
    with many queries are dealt to several tasks, each of which gets the leaf's points."""
    parts = queries.groupBy("leaf").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts"))
    dealt = queries.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    sent = points.join(F.broadcast(parts), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    schema = "id string, x array<double>, radius double, near array<struct<distance:double,neighbor:string>>"

    def compare(asked: pa.Table, known: pa.Table) -> pa.Table:
        q, p = _matrix(asked.column("x")), _matrix(known.column("x"))
        names = known.column("ids").to_pylist()
        copies = np.array([len(n) for n in names], np.int64)
        near, radius = [], []
        step = max(1, DISTANCES // max(1, len(p)))
        for a in range(0, len(q) if len(p) else 0, step):
            far = np.zeros((len(q[a:a + step]), len(p)))
            for d in range(p.shape[1]):
                far += (q[a:a + step, d, None] - p[None, :, d]) ** 2
            far = np.sqrt(far)
            few = min(need, len(p)) - 1
            for row in far:
                limit = np.partition(row, few)[few]
                order = np.flatnonzero(row <= limit)
                order = order[np.argsort(row[order], kind="stable")]
                enough = np.searchsorted(np.cumsum(copies[order]), need)  # copies count, so fewer points may do
                order = order[row[order] <= row[order[min(enough, len(order) - 1)]]]
                found = sorted((float(row[k]), n) for k in order.tolist() for n in names[k])[:need]
                near.append([{"distance": x, "neighbor": n} for x, n in found])
                radius.append(found[-1][0] if len(found) == need else float("inf"))
        if not len(p):
            near, radius = [[]] * len(q), [float("inf")] * len(q)
        kind = pa.list_(pa.struct([("distance", pa.float64()), ("neighbor", pa.string())]))
        return pa.table({"id": asked.column("id").cast(pa.string()), "x": asked.column("x").cast(pa.list_(pa.float64())),
                         "radius": pa.array(radius, pa.float64()), "near": pa.array(near, kind)})

    return dealt.select("leaf", "part", "id", "x").groupBy("leaf", "part").cogroup(
        sent.select("leaf", "part", "x", "ids").groupBy("leaf", "part")).applyInArrow(compare, schema)


def knn(ref: DataFrame, queries: DataFrame, id_col: str, features: Sequence[str], k: int,
        exclude_self: bool = True, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """For every query row: its ``k`` nearest ``ref`` rows by Euclidean distance over
    ``features`` (ties by id), as (query id, rank, neighbor, distance).  With
    ``exclude_self`` a row is not its own neighbour (ids are compared).  Rows with a null
    feature are left out."""
    spark = ref.sparkSession
    checkpoint_root(spark)
    need = k + 1 if exclude_self else k
    x = F.array(*[F.col(f).cast("double") + F.lit(0.0) for f in features]).alias("x")  # -0.0 becomes 0.0
    known = lambda df: df.select(F.col(id_col).cast("string").alias("id"), x).where(F.forall("x", lambda v: v.isNotNull()))
    smallest = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    points = known(ref).withColumn("_n", smallest).where(F.col("_n") <= need).groupBy("x").agg(
        F.collect_list("id").alias("ids")).checkpoint(eager=True)
    n = points.count()
    out = f"{id_col} string, rank int, neighbor string, distance double"
    if not n:
        return spark.createDataFrame([], out)

    leaves = min(-(-n // leaf_rows), MOST_LEAVES)
    asked = known(queries).withColumn("radius", F.lit(0.0))
    if leaves == 1:
        first = _search(asked.withColumn("leaf", F.lit(0)), points.withColumn("leaf", F.lit(0)), need)
        answers = first.select("id", "near")
    else:
        sample = points.select("x").sample(min(1.0, SAMPLE_ROWS / n), seed=7).limit(2 * SAMPLE_ROWS).collect()
        nodes = median_cuts(np.array([r.x for r in sample]).reshape(-1, len(features)), leaves)
        place = lambda rows: _with("leaf", "int", lambda x, _: pa.array(leaf_of(nodes, x), pa.int32()), rows)
        points = place(points.withColumn("radius", F.lit(0.0))).drop("radius").checkpoint(eager=True)
        box = points.select("leaf", F.posexplode("x").alias("dim", "v")).groupBy("leaf", "dim").agg(
            F.min("v").alias("low"), F.max("v").alias("high"))
        boxes = box.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("dim", "low", "high"))).alias("b"))
        for r in boxes.toLocalIterator():
            nodes[r.leaf].low, nodes[r.leaf].high = np.array([b.low for b in r.b]), np.array([b.high for b in r.b])
        for node in reversed(nodes):
            below = [nodes[p] for p in node.parts or () if nodes[p].low is not None]
            if below:
                node.low, node.high = np.min([b.low for b in below], axis=0), np.max([b.high for b in below], axis=0)
        first = _search(place(asked), points, need).checkpoint(eager=True)
        others = _with("leaves", "array<int>", lambda x, r: pa.array(leaves_within(nodes, x, r), pa.list_(pa.int32())), first)
        second = _search(others.select("id", "x", F.explode("leaves").alias("leaf")), points, need)
        answers = first.select("id", "near").unionByName(second.select("id", "near"))
    pairs = answers.select("id", F.explode("near").alias("n")).select("id", "n.*")
    if exclude_self:
        pairs = pairs.where(F.col("id") != F.col("neighbor"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbor"))
    return pairs.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        F.col("id").alias(id_col), "rank", "neighbor", "distance")
