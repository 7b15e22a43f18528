"""Risk in the provider graph against a direct solve, and a history that later receipts leave alone."""

import datetime
import os
import random

import numpy as np

from claimlens.operators.risk import spread_risk
from claimlens.plans.features import extend_feature_history


def test_risk_equals_a_direct_solve(spark):
    dice = random.Random(4)
    edges = {tuple(sorted(dice.sample(range(60), 2))) for _ in range(110)}
    edges |= {(k, k + 1) for k in range(100, 140)}  # a long chain between two labels
    edges |= {(200, 201), (201, 202), (300, 301), (301, 302), (302, 303)}  # without a label; with safe ones only
    known = {k: k % 2 for k in range(0, 60, 7)} | {100: 1, 140: 0, 300: 0, 303: 0}
    table = spark.createDataFrame([(f"{a:03}", f"{b:03}") for a, b in edges], "src string, dst string")
    labels = spark.createDataFrame([(f"{k:03}", v) for k, v in known.items()], "Provider string, PotentialFraud int")
    got = {int(r.Provider): (r.NetworkDegree, r.fraud_risk) for r in spread_risk(table, labels).collect()}
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    assert {k: v[0] for k, v in got.items()} == {k: len(n) for k, n in near.items() if k not in known}
    assert got[200][1] is got[201][1] is None and got[301][1] == got[302][1] == 0
    free = [k for k, v in got.items() if v[1] is not None]
    place = {k: i for i, k in enumerate(free)}
    a, b = np.eye(len(free)), np.zeros(len(free))
    for k in free:
        for n in near[k]:
            if n in known:
                b[place[k]] += known[n] / len(near[k])
            else:
                a[place[k], place[n]] -= 1 / len(near[k])
    assert np.abs(np.linalg.solve(a, b) - [got[k][1] for k in free]).max() < 1e-4


def test_later_receipts_change_no_earlier_month(spark, sf0001, tmp_path):
    until = datetime.datetime(2009, 9, 1)
    for name in ("inpatient_claims", "outpatient_claims"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        rows.write.parquet(str(tmp_path / "all" / f"{name}.parquet"))
        rows.where(rows.received_at < until).write.parquet(str(tmp_path / "early" / f"{name}.parquet"))
    grown, whole = str(tmp_path / "grown"), str(tmp_path / "whole")
    extend_feature_history(spark, str(tmp_path / "early"), grown)
    early = spark.read.parquet(grown).collect()
    assert early
    extend_feature_history(spark, str(tmp_path / "all"), grown)
    extend_feature_history(spark, str(tmp_path / "all"), whole)
    assert sorted(spark.read.parquet(grown).collect()) == sorted(spark.read.parquet(whole).collect())
    assert sorted(early) == sorted(r for r in spark.read.parquet(grown).collect() if r.month < until.date())
