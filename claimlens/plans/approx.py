"""Approximate per-provider statistics for very large claim volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.claims import all_claim_versions
from claimlens.operators.sketches import approx_distinct, approx_quantiles
from claimlens.plans.common import claims
from claimlens.schemas import OUTPATIENT


def approx_provider_patient_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider over every received row: estimated distinct patients and
    physicians and the exact row count, in one pass."""
    rows = all_claim_versions(spark, source_dir, ["Provider", "BeneID", "AttendingPhysician"])
    return rows.groupBy("Provider").agg(approx_distinct("BeneID").alias("patients"),
                                        approx_distinct("AttendingPhysician").alias("physicians"),
                                        F.count(F.lit(1)).alias("claims"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider: approximate quartiles of current outpatient reimbursed amounts."""
    c = claims(spark, source_dir, ["Provider", "InscClaimAmtReimbursed"], kinds=[OUTPATIENT])
    q = approx_quantiles(c, ["Provider"], "InscClaimAmtReimbursed", [0.25, 0.5, 0.75])
    return q.select("Provider", "n", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"))
