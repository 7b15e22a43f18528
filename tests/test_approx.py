"""Approximate jobs stay within their stated error of the exact answer."""

import duckdb

from claimlens.plans import approx
from claimlens.operators.sketches import approx_distinct


def test_patient_counts_close_to_exact(spark, sf001):
    got = {r["Provider"]: r for r in approx.approx_provider_patient_counts(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.sql(f"""
        SELECT Provider, count(DISTINCT BeneID) p, count(DISTINCT AttendingPhysician) d, count(*) n FROM (
          SELECT Provider, BeneID, AttendingPhysician FROM '{sf001}/inpatient_claims.parquet'
          UNION ALL SELECT Provider, BeneID, AttendingPhysician FROM '{sf001}/outpatient_claims.parquet')
        GROUP BY Provider""").fetchall()
    assert len(got) == len(exact)
    for prov, p, d, n in exact:
        r = got[prov]
        assert r["claims"] == n
        for est, true in ((r["patients"], p), (r["physicians"], d)):
            if true <= 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_distinct_estimate_of_a_large_group(spark):
    df = spark.range(200_000).selectExpr("0 AS g", "CAST(id AS STRING) AS v")
    est = df.groupBy("g").agg(approx_distinct("v")).first()[1]
    assert abs(est - 200_000) <= 0.05 * 200_000


def test_amount_quantiles_are_actual_values_near_rank(spark, sf001):
    got = approx.approx_amount_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    rows = con.sql(f"""
        SELECT Provider, list(InscClaimAmtReimbursed ORDER BY InscClaimAmtReimbursed) xs FROM (
          SELECT * FROM '{sf001}/outpatient_claims.parquet'
          QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
        WHERE InscClaimAmtReimbursed IS NOT NULL GROUP BY Provider""").fetchall()
    xs = dict(rows)
    assert len(got) == len(xs)
    for r in got:
        vals = xs[r["Provider"]]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in vals
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n
