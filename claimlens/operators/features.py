"""Per-provider features.

Plan: one aggregation chain instead of one group-by per feature.

1. Claims are aggregated to (Provider, BeneID, code key): claim counts, sums of
   durations, charges, start days and filled code slots.  Partial aggregation
   runs before the shuffle, so a provider with a large share of all claims
   ships a few rows per map task.
2. Those rows roll up to (Provider, BeneID); duplicate claims are the claims of
   groups with more than one member.
3. Patient attributes join at (Provider, BeneID) grain - one row per patient
   visit pattern, not per claim.
4. Everything rolls up to Provider in one aggregate with plain sums and conditional counts, so no
   ``count(distinct)`` (and no ``Expand``) is needed for the distinct-patient
   counts: each (Provider, BeneID) row is already one distinct patient.

Distinct physicians per provider come from the distinct (physician, provider)
pairs that the provider graph needs as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import (
    exact_key,
    rounded_ratio,
    safe_ratio,
    total_charge,
)
from claimlens.operators.graph import physician_provider_pairs
from claimlens.schemas import (
    CODE_KEY,
    DAYS_PER_YEAR,
    DIAGNOSIS_SLOTS,
    FEATURE_CONDITIONS,
    GENDERS,
    INPATIENT,
    OUTPATIENT,
    PROCEDURE_SLOTS,
    RACES,
)

# Slots counted by the feature table: procedure slots 1-5 and diagnosis slots 1-9.
FEATURE_PROCEDURE_SLOTS = PROCEDURE_SLOTS[:5]
FEATURE_DIAGNOSIS_SLOTS = DIAGNOSIS_SLOTS[:9]

CLAIM_FEATURE_COLUMNS = [
    "PatientType", "ClaimID", "BeneID", "Provider", "ClaimStartDt", "ClaimEndDt",
    "InscClaimAmtReimbursed", "DeductibleAmtPaid", "AttendingPhysician", *CODE_KEY,
]


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _sum(c: str) -> Column:
    return F.sum(c).alias(c)


def patient_rollup(claims: DataFrame) -> DataFrame:
    """(Provider, BeneID) rows carrying claim counts and sums for every claim-level feature."""
    g = claims.withColumn("_ck", exact_key(CODE_KEY)).groupBy("Provider", "BeneID", "_ck").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("PatientType") == F.lit(INPATIENT)).alias("n_in"),
        F.sum(F.datediff("ClaimEndDt", "ClaimStartDt")).alias("dur_sum"),
        F.sum(total_charge()).alias("cost_sum"),
        F.count(total_charge()).alias("cost_n"),
        F.sum(F.datediff("ClaimStartDt", _epoch()).cast("long")).alias("start_sum"),
        F.count_if(F.col("AttendingPhysician").isNull()).alias("nophys"),
        *[F.count(c).alias(f"p{i}") for i, c in enumerate(FEATURE_PROCEDURE_SLOTS, 1)],
        *[F.count(c).alias(f"d{i}") for i, c in enumerate(FEATURE_DIAGNOSIS_SLOTS, 1)],
    )
    sums = ["n", "n_in", "dur_sum", "cost_sum", "cost_n", "start_sum", "nophys"]
    sums += [f"p{i}" for i in range(1, 6)] + [f"d{i}" for i in range(1, 10)]
    return g.groupBy("Provider", "BeneID").agg(
        *[_sum(c) for c in sums],
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("dups"),
    )


def _claim_sums() -> list[Column]:
    """Aggregates of ``patient_rollup`` rows that ``_claim_columns`` reads."""
    return [
        F.count(F.lit(1)).alias("Patient_Count"),
        F.sum("n").alias("Claim_Count"),
        F.sum("n_in").alias("Inpatient_Count"),
        F.sum("dur_sum").alias("_dur"),
        F.sum("cost_sum").alias("_cost"),
        F.sum("cost_n").alias("_cost_n"),
        F.sum("dups").alias("DuplicateClaims"),
        F.sum("nophys").alias("NoPhysicianCount"),
        *[F.sum(f"p{i}").alias(f"Procedure_{i}_Count") for i in range(1, 6)],
        *[F.sum(f"d{i}").alias(f"Diagnosis_{i}_Count") for i in range(1, 10)],
    ]


def _claim_columns() -> list[Column]:
    svc = (F.when(F.col("Inpatient_Count") == F.col("Claim_Count"), F.lit(INPATIENT))
           .when(F.col("Inpatient_Count") == 0, F.lit(OUTPATIENT))
           .otherwise(F.lit("Both_Service")))
    return [
        F.col("Patient_Count").cast("bigint").alias("Patient_Count"),
        F.col("Claim_Count").cast("bigint").alias("Claim_Count"),
        svc.alias("Service_Type"),
        F.col("Inpatient_Count").cast("bigint").alias("Inpatient_Count"),
        (F.col("Claim_Count") - F.col("Inpatient_Count")).cast("bigint").alias("Outpatient_Count"),
        rounded_ratio("Inpatient_Count", "Claim_Count").alias("Norm_Inpatient_Count"),
        rounded_ratio(F.col("Claim_Count") - F.col("Inpatient_Count"), "Claim_Count").alias("Norm_Outpatient_Count"),
        F.col("DuplicateClaims").cast("bigint").alias("DuplicateClaims"),
        rounded_ratio("DuplicateClaims", "Claim_Count").alias("Duplicate_Claims_Percent"),
        (F.col("_dur") / F.col("Claim_Count")).alias("AvgClaimDuration"),
        safe_ratio("_cost", "_cost_n").alias("Avg_Cost"),
        F.col("NoPhysicianCount").cast("bigint").alias("NoPhysicianCount"),
        *[F.col(f"Procedure_{i}_Count").cast("bigint") for i in range(1, 6)],
        *[F.col(f"Diagnosis_{i}_Count").cast("bigint") for i in range(1, 10)],
    ]


def provider_claim_stats(pp: DataFrame) -> DataFrame:
    """Provider-grain claim features from ``patient_rollup`` rows."""
    return pp.groupBy("Provider").agg(*_claim_sums()).select("Provider", *_claim_columns())


def service_dummies() -> list[Column]:
    """0/1 dummies of Service_Type; exactly one is 1."""
    return [
        (F.col("Service_Type") == F.lit("Both_Service")).cast("int").alias("Both_Service"),
        (F.col("Service_Type") == F.lit(INPATIENT)).cast("int").alias("Inpatient"),
        (F.col("Service_Type") == F.lit(OUTPATIENT)).cast("int").alias("Outpatient"),
    ]


def physician_counts(claims: DataFrame) -> DataFrame:
    """Provider, Phys_Count: distinct non-null attending physicians."""
    return physician_provider_pairs(claims).groupBy("Provider").agg(
        F.count(F.lit(1)).cast("bigint").alias("Phys_Count"))


def _with_patients(pp: DataFrame, patients: DataFrame, split: str) -> DataFrame:
    """``pp`` rows with the attributes of their patient in ``split`` and the age at the mean claim start."""
    cond_cols = [f"ChronicCond_{c}" for c in FEATURE_CONDITIONS]
    pat = patients.where(F.col("split") == F.lit(split)).select("BeneID", "DOB", "Gender", "Race", *cond_cols)
    mean_start = F.col("start_sum") / F.col("n")
    age = (mean_start - F.datediff("DOB", _epoch())) / F.lit(DAYS_PER_YEAR)
    return pp.join(pat, on="BeneID", how="left").withColumn("_age", F.when(F.col("DOB").isNotNull(), age))


def _patient_counts() -> list[Column]:
    """Each (Provider, BeneID) row is one distinct patient, so the counts are sums."""
    aggs = [F.count_if(F.col("Gender") == g).alias(f"Gender{g}") for g in GENDERS]
    aggs += [F.count_if(F.col("Race") == r).alias(f"Race{r}") for r in RACES]
    return aggs + [F.count_if(F.col(f"ChronicCond_{c}") == v).alias(f"ChronicCond_{c}_{v}")
                   for c in FEATURE_CONDITIONS for v in (1, 2)]


PATIENT_COUNTS = [f"Gender{g}" for g in GENDERS] + [f"Race{r}" for r in RACES]
PATIENT_COUNTS += [f"ChronicCond_{c}_{v}" for c in FEATURE_CONDITIONS for v in (1, 2)]


def provider_patient_stats(pp: DataFrame, patients: DataFrame, split: str) -> DataFrame:
    """Provider-grain patient features: Avg_Age, gender, race and condition patient counts.

    ``patients`` are the cleaned rows; only those of ``split`` are joined."""
    j = _with_patients(pp.select("Provider", "BeneID", "n", "start_sum"), patients, split)
    return j.groupBy("Provider").agg(F.avg("_age").cast("int").alias("Avg_Age"), *_patient_counts())


# Column order of the provider feature table.
BASE_FEATURE_ORDER = [
    "Provider", "Phys_Count", "Patient_Count", "Norm_Patient_Count", "Claim_Count", "Norm_Claim_Count",
    "Service_Type", "Both_Service", "Inpatient", "Outpatient",
    "Inpatient_Count", "Outpatient_Count", "Norm_Inpatient_Count", "Norm_Outpatient_Count",
    "DuplicateClaims", "Duplicate_Claims_Percent", "AvgClaimDuration", "Avg_Cost", "Avg_Age",
    *[f"Gender{g}" for g in GENDERS], *[f"Race{r}" for r in RACES],
    *[f"ChronicCond_{c}_{v}" for c in FEATURE_CONDITIONS for v in (1, 2)],
]
NETWORK_ORDER = ["NetworkDegree", "isFraudConnected", "NoPhysicianCount", "FraudNeighbor_Count"]
SLOT_ORDER = [f"Procedure_{i}_Count" for i in range(1, 6)] + [f"Diagnosis_{i}_Count" for i in range(1, 10)]
FEATURE_ORDER = BASE_FEATURE_ORDER + ["PotentialFraud"] + NETWORK_ORDER + SLOT_ORDER


def base_features(claims: DataFrame, patients: DataFrame, split: str) -> DataFrame:
    """The 45 claim and patient columns per provider with claims in ``claims``.

    Providers keep a row with zero counts even when no patient row matches, and
    the ratios to physicians are null when no physician is known.
    """
    rows = _with_patients(patient_rollup(claims), patients, split)
    stats = rows.groupBy("Provider").agg(*_claim_sums(), F.avg("_age").cast("int").alias("Avg_Age"), *_patient_counts())
    j = stats.select("Provider", *_claim_columns(), "Avg_Age", *PATIENT_COUNTS).join(
        physician_counts(claims), on="Provider", how="left")
    j = j.withColumn("Phys_Count", F.coalesce(F.col("Phys_Count"), F.lit(0)).cast("bigint"))
    j = j.select(
        "*",
        rounded_ratio("Patient_Count", "Phys_Count").alias("Norm_Patient_Count"),
        rounded_ratio("Claim_Count", "Phys_Count").alias("Norm_Claim_Count"),
        *service_dummies(),
    )
    return j.select(*BASE_FEATURE_ORDER, "NoPhysicianCount", *SLOT_ORDER)
