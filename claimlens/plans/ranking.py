"""Sorted pages, top-k reports and seeded samples.

Every one of these is a bounded top-k: Spark keeps at most k rows per task
before a single small merge, so no job sorts whole tables in one task.  Ties
are always broken by the id, ascending, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.plans.common import claims
from claimlens.schemas import INPATIENT, OUTPATIENT


def ranked_top(df: DataFrame, order: list, k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + k`` of ``df`` in ``order``, with their 1-based
    position in the whole order as ``rank``."""
    top = df.orderBy(*order).limit(offset + k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") > offset)


def largest_claims_page(spark: SparkSession, source_dir: str, n: int = 20, offset: int = 10) -> DataFrame:
    """Current inpatient claims ordered by reimbursed amount (largest first, nulls
    last, then ClaimID): the page after ``offset`` rows, ``n`` rows long."""
    c = claims(spark, source_dir, ["ClaimID", "Provider", "InscClaimAmtReimbursed"], kinds=[INPATIENT])
    order = [F.col("InscClaimAmtReimbursed").desc_nulls_last(), F.col("ClaimID").asc()]
    return ranked_top(c, order, n, offset).select("rank", "ClaimID", "Provider", "InscClaimAmtReimbursed")


def top_values(df: DataFrame, column: str, k: int, entity: str) -> DataFrame:
    """The ``k`` values of ``column`` with most rows, ties to the smaller value."""
    freq = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
        F.count(F.lit(1)).alias("claims"))
    r = ranked_top(freq, [F.desc("claims"), F.asc("id")], k)
    return r.select(F.lit(entity).alias("entity"), F.col("rank").cast("int"), "id", "claims")


def top_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 attending physicians and patients, and top 10 providers, by current
    train outpatient claims."""
    c = claims(spark, source_dir, ["AttendingPhysician", "BeneID", "Provider"], kinds=[OUTPATIENT], split="train")
    return (top_values(c, "AttendingPhysician", 20, "physician")
            .unionByName(top_values(c, "BeneID", 20, "patient"))
            .unionByName(top_values(c, "Provider", 10, "provider")))


def top_admit_diagnoses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top admit diagnosis codes per claim kind as a share of all claims of that kind
    (claims without an admit code count in the denominator)."""
    c = claims(spark, source_dir, ["PatientType", "ClmAdmitDiagnosisCode"])
    freq = c.groupBy("PatientType", F.col("ClmAdmitDiagnosisCode").alias("code")).agg(
        F.count(F.lit(1)).alias("claims"))
    # One row per (kind, code): the window below sorts distinct codes, not claims.
    w = Window.partitionBy("PatientType")
    freq = freq.withColumn("total", F.sum("claims").over(w)).where(F.col("code").isNotNull())
    ranked = freq.withColumn("rank", F.row_number().over(w.orderBy(F.desc("claims"), F.asc("code"))))
    return ranked.where(F.col("rank") <= k).select(
        "PatientType", F.col("rank").cast("int"), "code", F.col("claims").cast("bigint"),
        (F.col("claims") / F.col("total")).alias("share"))


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` distinct rows drawn uniformly without replacement.

    Each row gets a pseudo-random priority from a seeded hash of its key; the
    ``n`` smallest priorities form the sample.  The hash depends only on seed
    and key, so the sample is the same however the data are partitioned, and
    the selection is a bounded top-n.
    """
    prio = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_prio", prio).orderBy("_prio", key).limit(n).drop("_prio")


def sample_claims(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of current outpatient claims."""
    c = claims(spark, source_dir, ["ClaimID", "Provider", "BeneID", "InscClaimAmtReimbursed"], kinds=[OUTPATIENT])
    return seeded_sample(c.select("ClaimID", "Provider", "BeneID", "InscClaimAmtReimbursed"), "ClaimID", n, seed)
