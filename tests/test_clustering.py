"""Clusterings of several sizes, found in shared passes."""

import numpy as np
import pytest

from claimlens.ml.clustering import best_clusterings
from claimlens.plans import models


def test_separate_groups_are_found_for_every_k(spark):
    rows = [(f"p{g}{i}", 100.0 * g, float(i)) for g in range(3) for i in range(4)]
    data = spark.createDataFrame(rows, "Provider string, x double, y double").repartition(3)
    found = best_clusterings(data, "Provider", ["x", "y"], [2, 3])
    # Four points 0..3 lie 5 from their mean in sum of squares; two joined groups add 8 * 50^2.
    assert found[3][1] == pytest.approx(15.0)
    assert found[2][1] == pytest.approx(15.0 + 8 * 2500.0)
    assert np.sort(found[3][0][:, 0]).tolist() == pytest.approx([0.0, 100.0, 200.0])


def test_equal_rows_leave_no_distance(spark):
    data = spark.createDataFrame([(f"p{i}", 2.0) for i in range(5)], "Provider string, x double")
    assert best_clusterings(data, "Provider", ["x"], [2, 4])[4][1] == 0.0


def test_profiles_are_rolled_up_once(spark, sf0001):
    plan = models._profiles(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
