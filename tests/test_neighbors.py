"""The neighbour search equals a brute-force search, copies included."""

import math
import random

import numpy as np

from claimlens.ml.neighbors import knn, leaf_of, leaves_within, median_cuts


def brute(points, k):
    out = {}
    for pid, x in points:
        cands = sorted((math.dist(x, y), qid) for qid, y in points if qid != pid)
        out[pid] = [(q, round(dd, 9)) for dd, q in cands[:k]]
    return out


def test_knn_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    for i in range(300):
        if i < 60:
            x = (1.0, 1.0)  # a large group of identical points
        elif i < 90:
            x = (rnd.choice([0.0, 5.0]), 2.0)
        else:
            x = (rnd.gauss(0, 3), rnd.expovariate(0.5))
        pts.append((f"P{i:04d}", x))
    df = spark.createDataFrame([(p, x[0], x[1]) for p, x in pts], "id string, a double, b double")
    got = knn(df, df, "id", ["a", "b"], 5).collect()
    res = {}
    for r in got:
        res.setdefault(r["id"], []).append((r["rank"], r["neighbor"], round(r["distance"], 9)))
    exp = brute(pts, 5)
    assert set(res) == set(exp)
    for pid, lst in res.items():
        assert [(n, dd) for _, n, dd in sorted(lst)] == exp[pid]


def test_knn_three_dims_far_points(spark):
    rnd = random.Random(3)
    pts = [(f"Q{i:03d}", (rnd.random(), rnd.random(), rnd.random() * 100)) for i in range(120)]
    pts.append(("Z999", (50.0, 50.0, 5000.0)))  # an isolated outlier
    df = spark.createDataFrame([(p, *x) for p, x in pts], "id string, a double, b double, c double")
    got = knn(df, df, "id", ["a", "b", "c"], 10).collect()
    exp = brute(pts, 10)
    res = {}
    for r in got:
        res.setdefault(r["id"], []).append((r["rank"], r["neighbor"], round(r["distance"], 9)))
    for pid, lst in res.items():
        assert [(n, dd) for _, n, dd in sorted(lst)] == exp[pid]
    assert len(res) == len(pts)


def test_fifty_dimensions_over_many_leaves(spark):
    rnd = random.Random(5)
    pts = []
    for i in range(600):
        centre = i % 6 * 10.0  # dense regions far apart
        pts.append((f"P{i:04d}", tuple(centre + rnd.gauss(0, 1) if i % 5 else centre for _ in range(50))))
    names = [f"f{d}" for d in range(50)]
    df = spark.createDataFrame([(p, *x) for p, x in pts], ", ".join(["id string", *[f"{n} double" for n in names]]))
    got = knn(df, df, "id", names, 7, leaf_rows=40).collect()
    res = {}
    for r in got:
        res.setdefault(r["id"], []).append((r["rank"], r["neighbor"], round(r["distance"], 9)))
    assert {p: [(n, d) for _, n, d in sorted(v)] for p, v in res.items()} == brute(pts, 7)


def test_queries_look_only_at_leaves_within_reach():
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(4000, 2)) * np.array([1, 5])
    nodes = median_cuts(x, 64)
    leaf = leaf_of(nodes, x)
    assert len(set(leaf.tolist())) == 64 and np.bincount(leaf).max() < 100
    for k in set(leaf.tolist()):
        nodes[k].low, nodes[k].high = x[leaf == k].min(axis=0), x[leaf == k].max(axis=0)
    for node in reversed(nodes):
        if node.parts:
            node.low = np.min([nodes[p].low for p in node.parts], axis=0)
            node.high = np.max([nodes[p].high for p in node.parts], axis=0)
    reached = leaves_within(nodes, x, np.full(len(x), 0.2))
    assert np.mean([len(r) for r in reached]) < 6
