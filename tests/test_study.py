"""The model study finishes, tunes what it says it tunes and keeps the splits apart."""

import os

import pytest
from pyspark.sql import functions as F

from claimlens.ml.diagnostics import correlation_long
from claimlens.ml.experiment import Prepared, holdout_predictions, search, tune
from claimlens.ml.neighbors import knn
from claimlens.ml.prepare import model_frame
from claimlens.plans import models

SMALL = {"lda": {}, "logistic": {"penalty": ["l1", "l2"], "C": [1.0]}}


@pytest.fixture(scope="module")
def prep(spark, sf001):
    return Prepared(spark, sf001)


def test_search_finds_an_optimum_inside_the_ranges_with_few_fits():
    fits = []

    def score(candidates, folds):
        fits.extend((str(c), f) for c in candidates for f in folds)
        return [[-(c["C"] - 13) ** 2 - 3 * (c["depth"] - 22) ** 2 - 50 * (c["kind"] == "b") for _ in folds] for c in candidates]

    grid = {"C": list(range(20)), "kind": ["a", "b"], "depth": list(range(30))}
    best, tried = search(grid, score)
    assert best == {"C": 13, "kind": "a", "depth": 22}
    assert len(fits) == len(set(fits)) < 150 and max(n for _, _, n in tried) == 5
    assert search({}, lambda c, folds: [[1.0 for _ in folds] for _ in c]) == ({}, [({}, 1.0, 5)])


def test_tuning_on_a_metric_of_ones_own(spark, sf001, prep):
    def few_flags(total):
        """Minus the claims of flagged providers: the fewer are flagged, the better."""
        return -total(F.col("predicted") * F.col("Claim_Count"))

    def many_flags(total):
        return total(F.col("predicted"))

    grid = {"reg": [0.01, 0.9]}
    few, many = (tune(prep, "qda", grid, m) for m in (few_flags, many_flags))
    assert few[1] == max(s for _, s, _ in few[2]) <= 0 <= many[1] == max(s for _, s, _ in many[2])


def test_neighbour_votes_cover_the_holdout(spark, sf001, prep):
    best, _, scores = tune(prep, "knn")
    assert [c["k"] for c, _, _ in scores] == list(range(70, 80)) and best["k"] in range(70, 80)
    pred = holdout_predictions(spark, sf001, "knn", prep=prep, params=best)
    assert pred.count() == pred.select("Provider").distinct().count() == prep.test.count()


def test_test_claims_change_no_training_feature(spark, sf0001, tmp_path):
    for name in ("inpatient_claims", "outpatient_claims", "beneficiaries", "provider_labels"):
        source = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        rows = source.where("split = 'train'") if name.endswith("claims") else source
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    both, alone = (model_frame(spark, d).orderBy("Provider").collect() for d in (sf0001, str(tmp_path)))
    assert both == alone


def test_far_queries_and_outliers_get_neighbours(spark):
    points = spark.createDataFrame([(f"p{i}", float(i % 17), float(i % 13)) for i in range(300)] + [("huge", 1e7, 1e7)],
                                   "id string, x double, y double")
    queries = spark.createDataFrame([("far", -5e6, 3.0), ("near", 2.2, 2.1)], "id string, x double, y double")
    got = knn(points, queries, "id", ["x", "y"], 4, exclude_self=False)
    assert {r["id"]: r["n"] for r in got.groupBy("id").agg(F.count("*").alias("n")).collect()} == {"far": 4, "near": 4}
    want = sorted((((x - 2.2) ** 2 + (y - 2.1) ** 2) ** 0.5, i) for i, x, y in points.collect())[:4]
    assert [r.neighbor for r in got.where("id = 'near'").orderBy("rank").collect()] == [i for _, i in want]


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(0.1, float(i), float(-i)) for i in range(7)], "a double, b double, c double")
    got = {(a, b): r for a, b, r in correlation_long(df, ["a", "b", "c"])}
    assert got["a", "b"] is None and got["a", "a"] is None and got["b", "c"] == pytest.approx(1.0)


def test_elbow_curve_falls(spark, sf0001):
    inertia = [r.inertia for r in models.elbow_curve(spark, sf0001).orderBy("k").collect()]
    assert len(inertia) == 9 and inertia[0] > inertia[3] > inertia[8] >= 0
