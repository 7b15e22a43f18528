"""Distribution tables over current, labelled train claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import total_charge
from claimlens.operators import distributions as dist
from claimlens.operators.labels import labelled_providers
from claimlens.plans.common import claims, labels
from claimlens.schemas import INPATIENT


def _labelled_counts(spark: SparkSession, source_dir: str, c: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per (Provider, keys...) joined to the provider label."""
    per = c.groupBy("Provider", *keys).agg(F.count(F.lit(1)).alias("n"))
    return per.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")


def amount_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    """Reimbursed-amount histogram per claim kind and label: 30 equal bins between
    each group's minimum and maximum."""
    c = claims(spark, source_dir, ["PatientType", "Provider", "InscClaimAmtReimbursed"], split="train")
    c = c.where(F.col("InscClaimAmtReimbursed").isNotNull()).withColumnRenamed("InscClaimAmtReimbursed", "value")
    j = _labelled_counts(spark, source_dir, c, ["PatientType", "value"])
    counts = j.groupBy("PatientType", "PotentialFraud", "value").agg(F.sum("n").alias("n"))
    return dist.histogram(counts, ["PatientType", "PotentialFraud"], bins)


def _inpatient_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    c = claims(spark, source_dir, ["Provider", "InscClaimAmtReimbursed", "DeductibleAmtPaid"], kinds=[INPATIENT],
               split="train")
    c = c.select("Provider", total_charge().alias("x")).where(F.col("x").isNotNull())
    lab = labelled_providers(labels(spark, source_dir))
    return c.join(lab, on="Provider", how="inner")


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of inpatient total charge per label."""
    return dist.box_stats(_inpatient_totals(spark, source_dir).select("PotentialFraud", "x"), ["PotentialFraud"])


def amount_density(spark: SparkSession, source_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of inpatient claim duration per label, 200 grid points."""
    c = claims(spark, source_dir, ["Provider", "ClaimStartDt", "ClaimEndDt"], kinds=[INPATIENT], split="train")
    c = c.select("Provider", F.datediff("ClaimEndDt", "ClaimStartDt").cast("double").alias("value"))
    j = _labelled_counts(spark, source_dir, c, ["value"])
    counts = j.groupBy("PotentialFraud", "value").agg(F.sum("n").alias("n"))
    return dist.kernel_density(counts, "PotentialFraud", points)


def scatter_bins(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Two-way binned counts of hospital stay (days) against total charge per label."""
    c = claims(spark, source_dir, ["Provider", "AdmissionDt", "DischargeDt", "InscClaimAmtReimbursed",
                                   "DeductibleAmtPaid"], kinds=[INPATIENT], split="train")
    c = c.select("Provider", F.datediff("DischargeDt", "AdmissionDt").cast("double").alias("x"),
                 total_charge().alias("y")).where(F.col("y").isNotNull())
    j = _labelled_counts(spark, source_dir, c, ["x", "y"])
    r = j.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return spark.createDataFrame([], "PotentialFraud int, x_bin int, y_bin int, count bigint")
    xb = dist.equal_bin(F.col("x"), F.lit(r[0]), F.lit(r[1]), F.lit(bins))
    yb = dist.equal_bin(F.col("y"), F.lit(r[2]), F.lit(r[3]), F.lit(bins))
    return j.groupBy("PotentialFraud", xb.alias("x_bin"), yb.alias("y_bin")).agg(
        F.sum("n").cast("bigint").alias("count"))


LONGEST_STAY = 36


def inpatient_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histograms of inpatient amounts, with bins chosen from the data, and of stays and claim
    durations, one bin a day."""
    c = claims(spark, source_dir, ["InscClaimAmtReimbursed", "DeductibleAmtPaid", "AdmissionDt", "DischargeDt", "ClaimStartDt", "ClaimEndDt"],
               kinds=[INPATIENT])
    amounts = {"reimbursed": F.col("InscClaimAmtReimbursed"), "deductible": F.when(F.col("DeductibleAmtPaid") > 0, F.col("DeductibleAmtPaid"))}
    days = {"hospital_days": F.date_diff("DischargeDt", "AdmissionDt"), "claim_days": F.date_diff("ClaimEndDt", "ClaimStartDt")}
    measures = F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("value")) for k, v in (amounts | days).items()])
    values = c.select(F.inline(measures)).where(F.col("value").isNotNull())
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n"))
    fixed = spark.createDataFrame([(d, 0.0, float(LONGEST_STAY), LONGEST_STAY) for d in days], "measure string, lo double, hi double, bins int")
    edges = dist.automatic_edges(values.where(F.col("measure").isin(*amounts)), ["measure"]).unionByName(fixed)
    return dist.binned(counts, ["measure"], edges).withColumn("bin", F.col("bin").cast("bigint"))
