"""Splits, folds and resamplers keep their stated properties, whatever the partitioning."""

import math

from pyspark.sql import functions as F

from claimlens.ml.experiment import smote
from claimlens.ml.sampling import random_oversample, stratified_folds, stratified_split


def labelled(spark, n0=203, n1=21):
    rows = [(f"P{i:04d}", 1 if i < n1 else 0, float(i % 17), float((i * 7) % 11)) for i in range(n0 + n1)]
    return spark.createDataFrame(rows, "Provider string, label int, x1 double, x2 double")


def test_split_quota_and_partition_independence(spark):
    df = labelled(spark)
    a = {r["Provider"]: r["holdout"] for r in stratified_split(df).collect()}
    b = {r["Provider"]: r["holdout"] for r in stratified_split(df.repartition(7)).collect()}
    assert a == b
    held = stratified_split(df).where("holdout").groupBy("label").count().collect()
    got = {r["label"]: r["count"] for r in held}
    assert got == {0: math.floor(0.2 * 203 + 0.5), 1: math.floor(0.2 * 21 + 0.5)}


def test_folds_balanced_and_cover(spark):
    f = stratified_folds(labelled(spark))
    counts = f.groupBy("label", "fold").count().collect()
    for r in counts:
        n = 203 if r["label"] == 0 else 21
        assert r["count"] in (n // 5, -(-n // 5))
    assert f.count() == 224 and f.select("Provider").distinct().count() == 224


def test_random_oversample_balances_with_minority_copies(spark):
    o = random_oversample(labelled(spark))
    per = {r["label"]: r["count"] for r in o.groupBy("label").count().collect()}
    assert per[0] == per[1] == 203
    extra = o.where("copy > 0")
    assert extra.where("label <> 1").count() == 0
    assert extra.count() == 203 - 21


def test_smote_points_lie_on_minority_segments(spark):
    df = labelled(spark)
    out = smote(df, ["x1", "x2"], ["x1", "x2"], 5, 42)
    per = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert per[0] == per[1]
    mino = [(r["x1"], r["x2"]) for r in df.where("label = 1").collect()]
    for r in out.where("synthetic").collect():
        p = (r["x1"], r["x2"])
        assert any(
            abs(math.dist(a, p) + math.dist(p, b) - math.dist(a, b)) < 1e-6 for a in mino for b in mino
        )
