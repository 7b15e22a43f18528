"""Seeded sampling: size, distinctness, faithfulness and partition independence."""

import duckdb

from claimlens.plans.ranking import sample_claims, seeded_sample


def test_sample_claims_is_a_faithful_distinct_sample(spark, sf001):
    rows = sample_claims(spark, sf001).collect()
    assert len(rows) == 1000
    assert len({r["ClaimID"] for r in rows}) == 1000
    cur = dict((r[0], r[1:]) for r in duckdb.sql(f"""
        SELECT ClaimID, Provider, BeneID, InscClaimAmtReimbursed FROM '{sf001}/outpatient_claims.parquet'
        QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1""").fetchall())
    for r in rows:
        assert cur[r["ClaimID"]] == (r["Provider"], r["BeneID"], r["InscClaimAmtReimbursed"])


def test_seeded_sample_ignores_partitioning(spark):
    df = spark.range(5000).selectExpr("CAST(id AS STRING) AS k")
    a = sorted(r["k"] for r in seeded_sample(df, "k", 50, 42).collect())
    b = sorted(r["k"] for r in seeded_sample(df.repartition(13), "k", 50, 42).collect())
    assert a == b and len(a) == 50
    assert seeded_sample(df.limit(10), "k", 50, 42).count() == 10
