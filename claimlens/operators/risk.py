"""Risk that spreads through a graph from labelled to unlabelled nodes.

An unlabelled node's risk is the mean risk of its neighbours, for all nodes at once:
the chance that a random walk meets a risky label before a safe one.  That is a sparse
linear system with one row per unlabelled node.  It is solved by conjugate gradients: each
step sends one number along every edge, which is a join and a grouped sum, and only
three totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.graph import directed
from claimlens.session import new_work_dir

MOST_STEPS = 2_000


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = f"{new_work_dir(rows.sparkSession, 'network-risk')}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _received(edges: DataFrame, nodes: DataFrame, *values) -> DataFrame:
    """``nodes`` with ``values`` (aggregates over the neighbours' columns, prefixed n_)."""
    sent = nodes.select(*[F.col(c).alias("neighbor" if c == "Provider" else f"n_{c}") for c in nodes.columns])
    return nodes.join(edges.join(sent, "neighbor").groupBy("Provider").agg(*values), "Provider", "left")


def _labels_in_reach(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` with ``any`` and ``risky``: whether a walk can end at a label, and at a risky one."""
    now = _written(nodes.withColumns({"any": F.col("labelled") > 0, "risky": F.col("hits") > 0}), "reach")
    count = lambda df: tuple(df.agg(F.count_if("any"), F.count_if("risky")).first())
    before, seen = None, count(now)
    while seen != before:
        wider = _received(edges, now, F.bool_or("n_any").alias("a"), F.bool_or("n_risky").alias("r"))
        now = _written(wider.select(*nodes.columns, (F.col("any") | F.coalesce("a", F.lit(False))).alias("any"),
                                    (F.col("risky") | F.coalesce("r", F.lit(False))).alias("risky")), "reach")
        before, seen = seen, count(now)
    return now


def spread_risk(edges: DataFrame, labels: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """(Provider, NetworkDegree, fraud_risk) for every node of ``edges`` (src, dst) that is not in
    ``labels`` (Provider, PotentialFraud 0 or 1).

    fraud_risk is null where no path leads to a label, and exactly 0 where all paths end at a 0.
    Solving ends when no equation is off by more than ``tolerance``; the error is at most that
    times the mean length of a walk."""
    both = directed(edges)
    ends = labels.select(F.col("Provider").alias("neighbor"), F.col("PotentialFraud").cast("double").alias("risk"))
    open_edges = _written(both.join(labels, "Provider", "left_anti").join(ends, "neighbor", "left"), "edges")
    nodes = open_edges.groupBy("Provider").agg(F.count("*").alias("degree"), F.count("risk").alias("labelled"),
                                               F.coalesce(F.sum("risk"), F.lit(0.0)).alias("hits"))
    inner = open_edges.where("risk is null").select("Provider", "neighbor")
    reach = _labels_in_reach(_written(nodes, "nodes"), inner)
    # Unknown x, residual r and direction p, scaled by the degree.
    now = reach.where("risky").select("Provider", "degree", F.lit(0.0).alias("x"), F.col("hits").alias("r"),
                                      (F.col("hits") / F.col("degree")).alias("p"))
    size = now.agg(F.sum(F.col("r") * F.col("p"))).first()[0]
    for _ in range(MOST_STEPS if size else 0):
        sent = _received(inner, now, F.sum("n_p").alias("got"))
        moved = _written(sent.withColumn("q", F.col("degree") * F.col("p") - F.coalesce("got", F.lit(0.0))).drop("got"), "step")
        step = size / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        after = moved.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")})
        left, worst = after.agg(F.sum(F.col("r") ** 2 / F.col("degree")), F.max(F.abs("r") / F.col("degree"))).first()
        now = after.select("Provider", "degree", "x", "r", (F.col("r") / F.col("degree") + left / size * F.col("p")).alias("p"))
        size = left
        if worst <= tolerance:
            break
    solved = now.select("Provider", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("x"))).alias("x"))
    risk = F.when(F.col("any"), F.coalesce("x", F.lit(0.0)))
    return reach.join(solved, "Provider", "left").select("Provider", F.col("degree").alias("NetworkDegree"), risk.alias("fraud_risk"))
