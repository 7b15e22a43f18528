"""Exploratory reports: profiles, cardinalities, label and patient breakdowns,
cost cohorts and incomplete claims.

Claims are aggregated to a key that includes the provider (or the patient)
before any label or patient join, so joins run at aggregate grain and a provider
with a large share of claims never forms one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import condition_count, rounded_ratio, safe_ratio, total_charge, whole_age
from claimlens.operators import profiles
from claimlens.operators.claims import all_claim_versions
from claimlens.operators.features import patient_rollup, provider_claim_stats
from claimlens.operators.labels import labelled_providers
from claimlens.plans.common import claims, labels, patients
from claimlens.schemas import CONDITION_COLUMNS, CONDITIONS, INPATIENT, OUTPATIENT
from claimlens.sources.tables import read_claims, read_labels


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count and percentage per column of the raw outpatient table."""
    return profiles.null_profile(read_claims(spark, source_dir, OUTPATIENT))


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the inpatient amounts."""
    return profiles.numeric_profile(read_claims(spark, source_dir, INPATIENT),
                                    ["InscClaimAmtReimbursed", "DeductibleAmtPaid"])


def categorical_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, distinct values, top value and its frequency per inpatient text column."""
    raw = read_claims(spark, source_dir, INPATIENT)
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return profiles.categorical_profile(raw, text)


def label_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers per split and label value (null its own group) and their share of the split."""
    g = read_labels(spark, source_dir).groupBy("split", "PotentialFraud").agg(F.count(F.lit(1)).alias("providers"))
    share = F.col("providers") / F.sum("providers").over(Window.partitionBy("split"))
    return g.select("split", "PotentialFraud", F.col("providers").cast("bigint"), share.alias("share"))


def entity_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct physicians (with and without a missing one), patients and providers,
    per claim kind and overall, over current train claims."""
    c = claims(spark, source_dir, ["PatientType", "AttendingPhysician", "BeneID", "Provider"], split="train")
    scoped = c.select(F.explode(F.array(F.col("PatientType"), F.lit("All"))).alias("scope"),
                      "AttendingPhysician", "BeneID", "Provider")

    def distinct_count(col, name, with_missing=False):
        d = scoped.select("scope", col).distinct().groupBy("scope").agg(
            F.count(col).alias(name), F.max(F.col(col).isNull().cast("int")).alias(f"{name}_null"))
        return d if with_missing else d.drop(f"{name}_null")

    out = (distinct_count("AttendingPhysician", "physicians", True)
           .join(distinct_count("BeneID", "patients"), "scope", "full")
           .join(distinct_count("Provider", "providers"), "scope", "full"))
    return out.select(
        "scope", F.col("physicians").cast("bigint"),
        (F.col("physicians") + F.col("physicians_null")).cast("bigint").alias("physicians_with_missing"),
        F.col("patients").cast("bigint"), F.col("providers").cast("bigint"))


def _entity_provider_counts(c: DataFrame) -> DataFrame:
    """(entity, value, providers) for physicians (non-null) and patients."""
    phys = (c.where(F.col("AttendingPhysician").isNotNull())
            .select(F.lit("physician").alias("entity"), F.col("AttendingPhysician").alias("value"), "Provider"))
    pat = c.select(F.lit("patient").alias("entity"), F.col("BeneID").alias("value"), "Provider")
    pairs = phys.unionByName(pat).distinct()
    return pairs.groupBy("entity", "value").agg(F.count(F.lit(1)).alias("providers"))


def multi_provider_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outpatient physicians and patients seen at two or more providers, and their share."""
    c = claims(spark, source_dir, ["AttendingPhysician", "BeneID", "Provider"], kinds=[OUTPATIENT], split="train")
    per = _entity_provider_counts(c).groupBy("entity").agg(
        F.count(F.lit(1)).alias("entities"), F.count_if(F.col("providers") >= 2).alias("multi"))
    return per.select("entity", F.col("entities").cast("bigint"), F.col("multi").cast("bigint"),
                      (F.col("multi") / F.col("entities")).alias("multi_share"))


def provider_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many physicians and patients are linked to exactly 1, 2, 3, ... providers."""
    c = claims(spark, source_dir, ["AttendingPhysician", "BeneID", "Provider"], split="train")
    per = _entity_provider_counts(c).groupBy("entity", "providers").agg(F.count(F.lit(1)).alias("entities"))
    return per.select("entity", F.col("providers").cast("bigint"), F.col("entities").cast("bigint"))


def patient_providers_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct providers per patient and provider label."""
    c = claims(spark, source_dir, ["BeneID", "Provider"], split="train").distinct()
    j = c.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    return j.groupBy("BeneID", "PotentialFraud").agg(F.count(F.lit(1)).alias("providers"))


def service_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled providers per service type ('Inpatient', 'Outpatient', 'Both') and label."""
    c = claims(spark, source_dir, ["PatientType", "Provider"], split="train")
    per = c.groupBy("Provider").agg(F.count_if(F.col("PatientType") == INPATIENT).alias("i"),
                                    F.count_if(F.col("PatientType") == OUTPATIENT).alias("o"))
    svc = F.when(F.col("o") == 0, F.lit(INPATIENT)).when(F.col("i") == 0, F.lit(OUTPATIENT)).otherwise(F.lit("Both"))
    j = per.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    return j.groupBy(svc.alias("Service_Type"), "PotentialFraud").agg(F.count(F.lit(1)).alias("providers"))


def provider_size_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients and claims per label, claim kind and provider."""
    c = claims(spark, source_dir, ["PatientType", "Provider", "BeneID"], split="train")
    pp = c.groupBy("PatientType", "Provider", "BeneID").agg(F.count(F.lit(1)).alias("n"))
    per = pp.groupBy("PatientType", "Provider").agg(F.count(F.lit(1)).alias("patients"), F.sum("n").alias("claims"))
    j = per.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    return j.select("PotentialFraud", "PatientType", "Provider", F.col("patients").cast("bigint"),
                    F.col("claims").cast("bigint"))


def _train_patient_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    pat = patients(spark, source_dir)
    return pat.where(F.col("split") == "train").drop("split")


def claims_by_condition_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per number of chronic conditions of the patient (null without a patient row)."""
    c = claims(spark, source_dir, ["BeneID"], split="train")
    per = c.groupBy("BeneID").agg(F.count(F.lit(1)).alias("n"))
    pat = _train_patient_rows(spark, source_dir).select("BeneID", condition_count().alias("Cond_Count"))
    j = per.join(pat, on="BeneID", how="left")
    return j.groupBy("Cond_Count").agg(F.sum("n").cast("bigint").alias("claims"))


def provider_condition_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider: mean of its distinct patient condition counts, mean claims per
    condition count, and its label (null when unlabelled)."""
    c = claims(spark, source_dir, ["Provider", "BeneID"], split="train")
    per = c.groupBy("Provider", "BeneID").agg(F.count(F.lit(1)).alias("n"))
    pat = _train_patient_rows(spark, source_dir).select("BeneID", condition_count().alias("Cond_Count"))
    lvl = per.join(pat, on="BeneID", how="inner").groupBy("Provider", "Cond_Count").agg(F.sum("n").alias("claims"))
    prov = lvl.groupBy("Provider").agg(F.avg("Cond_Count").alias("Avg_Cond"), F.avg("claims").alias("Avg_Claims"))
    return prov.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="left")


def _age_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Provider, Age, Cond_Count, n) for labelled train claims with a known age."""
    c = claims(spark, source_dir, ["Provider", "BeneID", "ClaimStartDt"], split="train")
    per = c.groupBy("Provider", "BeneID", "ClaimStartDt").agg(F.count(F.lit(1)).alias("n"))
    pat = _train_patient_rows(spark, source_dir).select("BeneID", "DOB", condition_count().alias("Cond_Count"))
    j = per.join(pat, on="BeneID", how="inner").where(F.col("DOB").isNotNull())
    return j.select("Provider", whole_age("ClaimStartDt", "DOB").alias("Age"), "Cond_Count", "n")


def claims_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per provider label and patient age in whole years."""
    rows = _age_rows(spark, source_dir).groupBy("Provider", "Age").agg(F.sum("n").alias("n"))
    j = rows.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    return j.groupBy("PotentialFraud", "Age").agg(F.sum("n").cast("bigint").alias("claims"))


def conditions_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean chronic-condition count per age and label with a 95% normal band."""
    rows = _age_rows(spark, source_dir).groupBy("Provider", "Age", "Cond_Count").agg(F.sum("n").alias("n"))
    j = rows.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    g = j.groupBy("PotentialFraud", "Age").agg(
        F.sum("n").alias("claims"), F.sum(F.col("n") * F.col("Cond_Count")).alias("s1"),
        F.sum(F.col("n") * F.col("Cond_Count") * F.col("Cond_Count")).alias("s2"))
    n = F.col("claims").cast("double")
    mean = F.col("s1") / n
    var = (F.col("s2") - F.col("s1") * F.col("s1") / n) / (n - F.lit(1.0))
    half = F.lit(1.96) * F.sqrt(F.greatest(var, F.lit(0.0))) / F.sqrt(n)
    return g.select("PotentialFraud", "Age", F.col("claims").cast("bigint"), mean.alias("mean_cond"),
                    F.when(n >= 2, mean - half).alias("band_low"), F.when(n >= 2, mean + half).alias("band_high"))


def condition_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per claim kind and condition: sum of raw 1/2 codes and claims whose patient has it."""
    c = claims(spark, source_dir, ["PatientType", "BeneID"], split="train")
    per = c.groupBy("PatientType", "BeneID").agg(F.count(F.lit(1)).alias("n"))
    pat = _train_patient_rows(spark, source_dir).select("BeneID", *CONDITION_COLUMNS)
    j = per.join(pat, on="BeneID", how="inner")
    aggs = []
    for name, col in zip(CONDITIONS, CONDITION_COLUMNS):
        aggs += [F.sum(F.col("n") * F.col(col)).alias(f"s_{name}"),
                 F.sum(F.when(F.col(col) == 1, F.col("n")).otherwise(F.lit(0))).alias(f"c_{name}")]
    g = j.groupBy("PatientType").agg(*aggs)
    long = g.select("PatientType", F.explode(F.array(*[
        F.struct(F.lit(name).alias("condition"), F.col(f"s_{name}").cast("bigint").alias("code_sum"),
                 F.col(f"c_{name}").cast("bigint").alias("claims_with_condition")) for name in CONDITIONS
    ])).alias("s"))
    return long.select("PatientType", "s.condition", "s.code_sum", "s.claims_with_condition")


def claim_cost_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per claim kind and label in cost cohorts: partial coverage, totals over
    40,000, daily charge over 10,000 and a positive deductible."""
    c = claims(spark, source_dir, ["PatientType", "Provider", "ClaimStartDt", "ClaimEndDt",
                                   "InscClaimAmtReimbursed", "DeductibleAmtPaid"], split="train")
    total = total_charge()
    coverage = F.when(total != 0, safe_ratio("InscClaimAmtReimbursed", total))
    days = F.datediff("ClaimEndDt", "ClaimStartDt")
    daily = F.when((total != 0) & (days != 0), safe_ratio(total, days))
    per = c.groupBy("PatientType", "Provider").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(coverage < 1).alias("partial_coverage"),
        F.count_if(total > 40000).alias("large_total"),
        F.count_if(daily > 10000).alias("high_daily"),
        F.count_if(F.col("DeductibleAmtPaid").isNotNull() & (F.col("DeductibleAmtPaid") != 0))
        .alias("positive_deductible"))
    j = per.join(labelled_providers(labels(spark, source_dir)), on="Provider", how="inner")
    sums = ["claims", "partial_coverage", "large_total", "high_daily", "positive_deductible"]
    return j.groupBy("PatientType", "PotentialFraud").agg(*[F.sum(s).cast("bigint").alias(s) for s in sums])


def incomplete_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw inpatient rows lacking an attending physician, deductible or first
    diagnosis code, with the missing column names."""
    raw = read_claims(spark, source_dir, INPATIENT)
    checks = ["AttendingPhysician", "DeductibleAmtPaid", "ClmDiagnosisCode_1"]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in checks])
    cond = F.col(checks[0]).isNull() | F.col(checks[1]).isNull() | F.col(checks[2]).isNull()
    return raw.where(cond).select("ClaimID", "received_at", "Provider", missing.alias("missing"))
