"""Duplicate-claim jobs: per-claim flags, repeat rates, per-provider counts and
the overlap between duplicate filing and fraud labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators import duplicates as dup
from claimlens.operators.labels import labelled_providers
from claimlens.operators.metrics import Metric, cutoff_scores
from claimlens.plans.common import DUP_COLUMNS, claims, labels


def flag_duplicate_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current claim (both kinds and splits) with its two duplicate flags."""
    c = claims(spark, source_dir, DUP_COLUMNS)
    return dup.flag_duplicates(c).select(
        "PatientType", "ClaimID", "Provider", "BeneID", "dup_with_provider", "dup_any_provider")


def flag_repeat_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current claim with ``is_repeat``: true unless it is the first (smallest
    ClaimID) of its patient-and-codes group within its claim kind."""
    c = claims(spark, source_dir, DUP_COLUMNS)
    return dup.flag_repeats(c).select("PatientType", "ClaimID", "is_repeat")


def duplicate_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per claim kind over current train claims: repeats, claims and their percentage."""
    return dup.repeat_rate(claims(spark, source_dir, DUP_COLUMNS, split="train"))


def duplicates_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers ranked by duplicate claims, with and without provider in the key."""
    return dup.duplicates_by_provider(claims(spark, source_dir, DUP_COLUMNS, split="train"))


def duplicate_fraud_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud share among labelled providers with duplicate claims, beside the base rate."""
    lab = labelled_providers(labels(spark, source_dir))
    flagged = dup.providers_with_duplicates(claims(spark, source_dir, DUP_COLUMNS, split="train"))
    with_dups = lab.join(flagged, on="Provider", how="left_semi").withColumn("group", F.lit("with_duplicates"))
    both = with_dups.unionByName(lab.withColumn("group", F.lit("all")))
    out = both.groupBy("group").agg(
        F.count(F.lit(1)).alias("providers"),
        F.count_if(F.col("PotentialFraud") == 1).alias("fraudulent"),
    )
    # Both groups are reported even when one is empty.
    groups = spark.createDataFrame([("with_duplicates",), ("all",)], "group string")
    out = groups.join(out, on="group", how="left").na.fill(0, ["providers", "fraudulent"])
    return out.select("group", F.col("providers").cast("bigint"), F.col("fraudulent").cast("bigint"),
                      F.try_divide(F.col("fraudulent").cast("double"), F.col("providers").cast("double"))
                      .alias("fraud_fraction"))


def provider_duplicate_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per labelled train provider with claims: DuplicateClaims and their rounded share."""
    per = dup.provider_duplicate_features(claims(spark, source_dir, DUP_COLUMNS, split="train"))
    return per.join(labelled_providers(labels(spark, source_dir)).select("Provider"), on="Provider", how="left_semi")


AUDIT_COST = 160


def money_recovered(total) -> Column:
    """What audits bring in: the duplicates of fraudulent providers, less the cost of every audit."""
    caught = (F.col("predicted") == 1) & (F.col("label") == 1)
    return total(F.when(caught, F.col("amount")).otherwise(0.0)) - AUDIT_COST * total(F.col("predicted"))


def tune_audit_cutoff(spark: SparkSession, source_dir: str, metric: Metric = money_recovered) -> DataFrame:
    """Every number of duplicate claims as the cutoff from which providers are audited, scored by
    ``metric`` over label, predicted and amount (the reimbursed sum of a provider's duplicates)."""
    c = claims(spark, source_dir, [*DUP_COLUMNS, "InscClaimAmtReimbursed"], split="train")
    groups = dup.with_code_key(c).groupBy("BeneID", "Provider", dup.KEY).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("InscClaimAmtReimbursed"), F.lit(0.0)).alias("paid"))
    repeated = lambda v: F.sum(F.when(F.col("n") > 1, F.col(v)).otherwise(0))
    rows = groups.groupBy("Provider").agg(repeated("n").alias("duplicates"), repeated("paid").alias("amount")).join(
        labelled_providers(labels(spark, source_dir)).withColumnRenamed("PotentialFraud", "label"), "Provider")
    counts = {"flagged": lambda total: total(F.col("predicted")), "caught": lambda total: total(F.col("predicted") * F.col("label"))}
    scored = cutoff_scores(rows, "duplicates", {**counts, "net_recovery": metric})
    best = F.row_number().over(Window.orderBy(F.desc("net_recovery"), F.desc("cutoff"))) == 1
    return scored.select(*[F.col(c).cast("bigint").alias(c) for c in ("cutoff", "flagged", "caught")],
                         F.col("net_recovery").cast("double").alias("net_recovery"), best.alias("best"))
