"""Scaling, presets, collinearity, reports and clusters against values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from claimlens.ml.diagnostics import variance_inflation
from claimlens.ml.prepare import NUMERIC, PRESETS, apply_preset, robust_scale, robust_stats
from claimlens.operators.metrics import classification_report
from claimlens.plans import models
from claimlens.plans.timeseries import month_pivot


def test_robust_scale_centres_on_the_median(spark):
    rows = spark.createDataFrame([(float(x), 7.0, "kept") for x in (100, 4, 1, 3, 2)], "x double, same double, other string")
    stats = robust_stats(rows, ["x", "same"])
    assert stats == {"x": (3.0, 2.0), "same": (7.0, 1.0)}
    got = sorted(map(tuple, robust_scale(rows, stats).collect()))
    assert got == [(x, 0.0, "kept") for x in (-1.0, -0.5, 0.0, 0.5, 48.5)]


@pytest.mark.parametrize("preset,columns,share", [
    ("final", 57, True), ("final_tree", 55, True), ("tree", 60, True), ("full", 61, False), ("reduced", 54, False), ("reduced_gain", 57, False)])
def test_presets(spark, preset, columns, share):
    values = {c: 3.0 for c in [*NUMERIC, "Service_Code", "Norm_FraudNeighbors"]} | {"Patient_Count": 4.0}
    frame = spark.createDataFrame([("P1", 1, False)], "Provider string, label int, holdout boolean").withColumns(
        {c: F.lit(v) for c, v in values.items()})
    got = apply_preset(frame, preset).first().asDict()
    assert not set(got) & set(PRESETS[preset]["drop"]) and len(got) == 3 + columns
    assert got["Gender1"] == got["ChronicCond_Diabetes_2"] == (0.75 if share else 3.0) and got["Avg_Cost"] == 3.0
    assert ("Norm_FraudNeighbors" in got) == share and ("Service_Code" in got) == ("tree" in preset)


def test_variance_inflation(spark):
    rows = spark.createDataFrame([(1.0, 0.0, 1.0), (0.0, 1.0, 1.0), (1.0, 1.0, 2.0)], "a double, b double, c double")
    assert variance_inflation(rows, ["a", "b"]) == [("a", 1.333), ("b", 1.333)]
    assert variance_inflation(rows, ["a", "b", "c"]) == [(c, math.inf) for c in "abc"]


def test_classification_report(spark):
    pairs = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] + [(0, 0)] * 4
    got = {r[0]: tuple(r)[1:] for r in classification_report(spark.createDataFrame(pairs, "label int, predicted int")).collect()}
    assert got == {"0": pytest.approx((0.8, 0.8, 0.8, 5)), "1": pytest.approx((2 / 3, 2 / 3, 2 / 3, 3)),
                   "macro avg": pytest.approx((11 / 15, 11 / 15, 11 / 15, 8)), "weighted avg": pytest.approx((0.75, 0.75, 0.75, 8))}


def test_every_month_is_counted(spark):
    days = [dt.date(2009, 2, 1), dt.date(2010, 2, 3), dt.date(2009, 12, 31)]
    got = month_pivot(spark.createDataFrame([("P", d) for d in days], "Provider string, ClaimStartDt date")).first()
    assert tuple(got) == ("P", 0, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1)


def test_clusters_are_numbered_by_size(spark, sf0001):
    sizes = {r.KM_Class: r["count"] for r in models.cluster_providers(spark, sf0001).groupBy("KM_Class").count().collect()}
    assert set(sizes) == {0, 1} and sizes[0] >= sizes[1]
