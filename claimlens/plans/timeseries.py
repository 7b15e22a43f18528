"""Claim counts over time: calendar months, running weeks from a fixed Monday,
weekdays, admit-code trends and label time profiles.  Empty buckets are absent."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import week_index, weekday_index
from claimlens.operators.labels import labelled_providers
from claimlens.plans.common import claims, labels
from claimlens.schemas import INPATIENT


def monthly_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per start year and month."""
    c = claims(spark, source_dir, ["ClaimStartDt"])
    return c.groupBy(F.year("ClaimStartDt").alias("year"), F.month("ClaimStartDt").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"))


def weekly_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per claim kind and running week index (week 0 starts 2008-11-24)."""
    c = claims(spark, source_dir, ["PatientType", "ClaimStartDt"])
    return c.groupBy("PatientType", week_index("ClaimStartDt").alias("week")).agg(F.count(F.lit(1)).alias("claims"))


def weekday_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per claim kind and start weekday (Monday 0)."""
    c = claims(spark, source_dir, ["PatientType", "ClaimStartDt"])
    return c.groupBy("PatientType", weekday_index("ClaimStartDt").alias("weekday")).agg(
        F.count(F.lit(1)).alias("claims"))


def top_codes(c: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` (ties to the smaller
    value), as (code, claims).  The sort is a bounded top-k."""
    freq = c.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("code")).agg(
        F.count(F.lit(1)).alias("claims"))
    return freq.orderBy(F.desc("claims"), "code").limit(k)


def diagnosis_trend(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Weekly and monthly inpatient claims for the ``k`` most common admit codes."""
    c = claims(spark, source_dir, ["ClmAdmitDiagnosisCode", "ClaimStartDt"], kinds=[INPATIENT])
    top = top_codes(c, "ClmAdmitDiagnosisCode", k).select("code")
    per = c.groupBy(F.col("ClmAdmitDiagnosisCode").alias("code"), "ClaimStartDt").agg(F.count(F.lit(1)).alias("n"))
    # The top-k side holds at most k rows.
    j = per.join(F.broadcast(top), on="code", how="inner")
    buckets = F.explode(F.array(
        F.struct(F.lit("week").alias("grain"), week_index("ClaimStartDt").alias("bucket")),
        F.struct(F.lit("month").alias("grain"),
                 (F.year("ClaimStartDt") * 100 + F.month("ClaimStartDt")).cast("int").alias("bucket")),
    )).alias("b")
    return (j.select("code", buckets, "n").groupBy("code", "b.grain", "b.bucket")
            .agg(F.sum("n").cast("bigint").alias("claims")))


def month_pivot(claims: DataFrame, months: Iterable[int] = range(1, 13)) -> DataFrame:
    """Provider by calendar month claim counts (years pooled, zeros filled), by default of all months.

    Conditional counts in one aggregate give the pivot without a second pass to
    discover the month values."""
    m = F.month("ClaimStartDt")
    return claims.groupBy("Provider").agg(*[F.count_if(m == i).cast("bigint").alias(f"m{i:02d}") for i in months])


def provider_month_pivot(spark: SparkSession, source_dir: str, months: Iterable[int] = (1, 6, 12)) -> DataFrame:
    """Claims per provider in January, June and December, or in the ``months`` named."""
    return month_pivot(claims(spark, source_dir, ["Provider", "ClaimStartDt"]), months)


def monthly_activity_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month: claims of fraudulent providers and distinct non-fraudulent
    providers with a claim."""
    c = claims(spark, source_dir, ["Provider", "ClaimStartDt"], split="train")
    per = c.groupBy("Provider", F.month("ClaimStartDt").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    j = per.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    return j.groupBy("month").agg(
        F.sum(F.when(F.col("PotentialFraud") == 1, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("fraud_claims"),
        F.count_if(F.col("PotentialFraud") == 0).cast("bigint").alias("clean_providers"))


def label_time_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct claims per label by week index, weekday and day of month, of the
    start and of the end date."""
    c = claims(spark, source_dir, ["Provider", "ClaimStartDt", "ClaimEndDt"], split="train")
    # Current claims are unique per (kind, ClaimID), so counting rows counts distinct claims.
    per = c.groupBy("Provider", "ClaimStartDt", "ClaimEndDt").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    entries = []
    for name, col in (("start", "ClaimStartDt"), ("end", "ClaimEndDt")):
        for grain, expr in (("week", week_index(col)), ("weekday", weekday_index(col)),
                            ("day", F.dayofmonth(col).cast("int"))):
            entries.append(F.struct(F.lit(name).alias("date_col"), F.lit(grain).alias("grain"), expr.alias("bucket")))
    x = j.select("PotentialFraud", "n", F.explode(F.array(*entries)).alias("e"))
    return (x.groupBy("e.date_col", "e.grain", "e.bucket", "PotentialFraud")
            .agg(F.sum("n").cast("bigint").alias("claims")))
