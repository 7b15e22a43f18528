"""Ingest quarantines and the restartable version merge."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from claimlens.operators.claims import all_claim_versions
from claimlens.operators.ingest import validate_claims
from claimlens.operators.merge import committed_days, merge_claim_versions, read_current
from claimlens.plans.ingest import MERGE_COLUMNS, ingest_claims
from claimlens.schemas import INPATIENT, INPATIENT_SCHEMA


def _row(**kw):
    base = {f.name: None for f in INPATIENT_SCHEMA.fields}
    base.update(kw)
    return tuple(base[f.name] for f in INPATIENT_SCHEMA.fields)


def test_quarantine_reasons(spark):
    d = dt.date(2009, 1, 5)
    ts = dt.datetime(2009, 2, 1)
    # Made-up claims: one valid, four invalid in different ways.
    rows = [
        _row(ClaimID="C1", InscClaimAmtReimbursed=10.0, ClaimStartDt=d, ClaimEndDt=d, ClmDiagnosisCode_1=" 4280 ",
             split="train", received_at=ts),
        _row(ClaimID="C2", InscClaimAmtReimbursed=None, ClaimStartDt=d, ClaimEndDt=d, split="train", received_at=ts),
        _row(ClaimID="C3", InscClaimAmtReimbursed=-1.0, ClaimStartDt=d, ClaimEndDt=d, split="train", received_at=ts),
        _row(ClaimID="C4", InscClaimAmtReimbursed=1.0, ClaimStartDt=d, ClaimEndDt=d - dt.timedelta(days=1),
             split="train", received_at=ts),
        _row(ClaimID="C5", InscClaimAmtReimbursed=1.0, ClaimStartDt=d, ClaimEndDt=d, ClmAdmitDiagnosisCode="x" * 300,
             split="train", received_at=ts),
    ]
    raw = spark.createDataFrame(rows, INPATIENT_SCHEMA)
    acc, rej = validate_claims(raw, INPATIENT)
    a = acc.collect()
    assert [r["ClaimID"] for r in a] == ["C1"]
    assert a[0]["ClmDiagnosisCode_1"] == "4280" and a[0]["DeductibleAmtPaid"] == 0.0
    reasons = {r["ClaimID"]: r["reason"] for r in rej.collect()}
    assert reasons == {"C2": "missing_amount", "C3": "negative_amount", "C4": "end_before_start",
                       "C5": "bad_code:ClmAdmitDiagnosisCode"}


def test_merge_resumes_and_replay_changes_nothing(spark, sf0001):
    versions = all_claim_versions(spark, sf0001, MERGE_COLUMNS[:-2])
    state = tempfile.mkdtemp(prefix="merge-")
    lo, hi = versions.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    mid = lo + (hi - lo) / 2
    assert merge_claim_versions(spark, versions, state, through=mid) <= mid
    first = committed_days(spark, state)
    # A replay of days already merged finds nothing new.
    assert merge_claim_versions(spark, versions, state, through=mid) == first[-1]
    assert committed_days(spark, state) == first
    merge_claim_versions(spark, versions, state)
    stepwise = read_current(spark, state)
    once_dir = tempfile.mkdtemp(prefix="merge-")
    merge_claim_versions(spark, versions, once_dir)
    once = read_current(spark, once_dir)
    cols = stepwise.columns
    assert stepwise.select(cols).exceptAll(once.select(cols)).count() == 0
    assert once.select(cols).exceptAll(stepwise.select(cols)).count() == 0
    assert once.count() == versions.select("PatientType", "ClaimID").distinct().count()


def test_merge_survives_a_half_written_snapshot(spark, sf0001):
    versions = all_claim_versions(spark, sf0001, MERGE_COLUMNS[:-2])
    state = tempfile.mkdtemp(prefix="merge-")
    day = merge_claim_versions(spark, versions, state)
    crashed = tempfile.mkdtemp(prefix="merge-")
    # What a job leaves that died while it wrote its snapshot.
    os.makedirs(os.path.join(crashed, f"day={day}-0", "_temporary"))
    assert committed_days(spark, crashed) == []
    assert merge_claim_versions(spark, versions, crashed) == day
    assert read_current(spark, crashed).exceptAll(read_current(spark, state)).count() == 0


def test_extra_columns_pass_through(spark, sf0001, tmp_path):
    for name in ("inpatient_claims", "outpatient_claims"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).withColumn("Plan", F.lit("gold")).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    accepted = ingest_claims(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert accepted.where("Plan = 'gold'").count() == accepted.count() > 0
    assert "Plan" in spark.read.parquet(str(tmp_path / "out" / "quarantine")).columns
