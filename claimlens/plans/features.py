"""Provider feature jobs: the feature blocks, the network features and the full
feature tables for labelled train providers and unlabelled test providers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import features as fe
from claimlens.operators.claims import all_claim_versions
from claimlens.operators.graph import network_features as graph_network_features
from claimlens.operators.history import feature_history
from claimlens.operators.labels import labelled_providers
from claimlens.plans.common import claims, labels, patients
from claimlens.session import new_work_dir


def _train_claims(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return claims(spark, source_dir, columns or fe.CLAIM_FEATURE_COLUMNS, split="train")


def _labelled(spark: SparkSession, source_dir: str, df: DataFrame) -> DataFrame:
    keep = labelled_providers(labels(spark, source_dir)).select("Provider")
    return df.join(keep, on="Provider", how="left_semi")


def _claim_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _labelled(spark, source_dir, fe.provider_claim_stats(fe.patient_rollup(_train_claims(spark, source_dir))))


def provider_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct physicians and patients, claims, and patients and claims per physician."""
    c = _train_claims(spark, source_dir)
    stats = fe.provider_claim_stats(fe.patient_rollup(c)).select("Provider", "Patient_Count", "Claim_Count")
    out = stats.join(fe.physician_counts(c), on="Provider", how="left")
    out = out.withColumn("Phys_Count", F.coalesce(F.col("Phys_Count"), F.lit(0)).cast("bigint"))
    out = _labelled(spark, source_dir, out)
    return out.select(
        "Provider", "Phys_Count", "Patient_Count",
        fe.rounded_ratio("Patient_Count", "Phys_Count").alias("Norm_Patient_Count"),
        "Claim_Count",
        fe.rounded_ratio("Claim_Count", "Phys_Count").alias("Norm_Claim_Count"),
    )


def provider_service_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service type, its dummies, claim counts per kind and their rounded shares."""
    s = _claim_stats(spark, source_dir)
    return s.select("Provider", "Service_Type", *fe.service_dummies(), "Inpatient_Count", "Outpatient_Count",
                    "Norm_Inpatient_Count", "Norm_Outpatient_Count")


def provider_claim_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean claim duration in days and mean total charge."""
    return _claim_stats(spark, source_dir).select("Provider", "AvgClaimDuration", "Avg_Cost")


# Slot-count columns reported by the slot-count job; the feature table carries all fourteen.
REPORTED_SLOT_COUNTS = ["Procedure_1_Count", "Procedure_2_Count", "Diagnosis_1_Count", "Diagnosis_2_Count",
                        "Diagnosis_9_Count"]
# Condition pairs reported by the condition job; the feature table carries all ten.
REPORTED_CONDITIONS = ["Alzheimer", "Diabetes", "stroke"]


def provider_code_slot_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims with a filled procedure slot 1-2 and diagnosis slot 1, 2 and 9 (the
    feature table has every slot up to procedure 5 and diagnosis 9)."""
    return _claim_stats(spark, source_dir).select("Provider", *REPORTED_SLOT_COUNTS)


def _patient_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _train_claims(spark, source_dir)
    pp = fe.patient_rollup(c)
    return _labelled(spark, source_dir, fe.provider_patient_stats(pp, patients(spark, source_dir), "train"))


def provider_average_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average patient age (mean of per-patient means), truncated; providers without
    any known age are absent."""
    return _patient_stats(spark, source_dir).where(F.col("Avg_Age").isNotNull()).select("Provider", "Avg_Age")


def provider_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients per gender and race code."""
    return _patient_stats(spark, source_dir).select("Provider", "Gender1", "Gender2", "Race1", "Race2", "Race3", "Race5")


def provider_condition_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients with (_1) and without (_2) Alzheimer's, diabetes and stroke
    (the feature table has all ten feature conditions)."""
    cols = [f"ChronicCond_{c}_{v}" for c in REPORTED_CONDITIONS for v in (1, 2)]
    return _patient_stats(spark, source_dir).select("Provider", *cols)


def provider_missing_physicians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims without an attending physician per provider, and a grand-total row
    (Provider null), over current claims of both kinds and splits."""
    c = claims(spark, source_dir, ["Provider", "AttendingPhysician"])
    return c.rollup("Provider").agg(
        F.count_if(F.col("AttendingPhysician").isNull()).cast("bigint").alias("NoPhysicianCount"))


def _stored_network(c: DataFrame, spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    path = f"{folder}/network_features"
    graph_network_features(c, labels(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def network_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Degree, fraud-connected flag, claims without physician and fraudulent
    neighbours per provider, over current claims of both splits.  The table is
    written to a folder (by default a new one) and read from there by the feature jobs."""
    c = claims(spark, source_dir, ["Provider", "AttendingPhysician"])
    return _stored_network(c, spark, source_dir, out_dir or new_work_dir(spark, "network_features"))


def provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 64-column feature table: one row per labelled train provider with claims.

    The raw claim tables are read once: their current claims are written with the columns that
    features need, and every part of the table reads its few columns from there."""
    work = new_work_dir(spark, "provider_features")
    claims(spark, source_dir, [*fe.CLAIM_FEATURE_COLUMNS, "split"]).write.parquet(f"{work}/current_claims")
    current = spark.read.parquet(f"{work}/current_claims")
    net = _stored_network(current, spark, source_dir, work)
    base = fe.base_features(current.where("split = 'train'"), patients(spark, source_dir), "train").drop("NoPhysicianCount")
    lab = labelled_providers(labels(spark, source_dir))
    out = base.join(lab, on="Provider", how="inner").join(net, on="Provider", how="left")
    return out.na.fill(0, fe.NETWORK_ORDER).select(*fe.FEATURE_ORDER)


PUBLISHED_COLUMNS = ["Provider", "Service_Type", "Claim_Count", "Patient_Count", "Phys_Count", "Norm_Claim_Count", "Avg_Cost",
                     "PotentialFraud"]


def publish_provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the feature table for the model jobs and return its main columns as read back.
    Every run writes a whole table into a new folder, so none is ever half replaced."""
    path = f"{new_work_dir(spark, 'provider_features')}/provider_features"
    provider_features(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path).select(*PUBLISHED_COLUMNS)


def test_provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 45-column feature table for test-split providers (no label, no network
    or code-slot columns): the input a trained model scores."""
    c = claims(spark, source_dir, fe.CLAIM_FEATURE_COLUMNS, split="test")
    base = fe.base_features(c, patients(spark, source_dir), "test")
    return base.select(*fe.BASE_FEATURE_ORDER)


def normalized_provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud neighbours per degree, and gender, race and condition-absent patient
    counts as shares of the provider's patients."""
    c = _train_claims(spark, source_dir)
    pp = fe.patient_rollup(c)
    pats = fe.provider_patient_stats(pp, patients(spark, source_dir), "train")
    cnt = pp.groupBy("Provider").agg(F.count(F.lit(1)).alias("Patient_Count"))
    net = network_features(spark, source_dir)
    j = _labelled(spark, source_dir, cnt).join(pats, on="Provider", how="left").join(net, on="Provider", how="left")

    def share(c):
        return F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("Patient_Count").cast("double")), F.lit(0.0))

    nfn = F.coalesce(F.try_divide(F.col("FraudNeighbor_Count").cast("double"), F.col("NetworkDegree").cast("double")),
                     F.lit(0.0))
    return j.select("Provider", nfn.alias("Norm_FraudNeighbors"), share("Gender1").alias("Norm_Gender1"),
                    share("Race1").alias("Norm_Race1"), share("Race2").alias("Norm_Race2"),
                    share("Race3").alias("Norm_Race3"), share("ChronicCond_Diabetes_2").alias("Norm_Diabetes_2"))


HISTORY_COLUMNS = ["PatientType", "ClaimID", "received_at", "Provider", "BeneID", "AttendingPhysician", "InscClaimAmtReimbursed", "DeductibleAmtPaid"]


def extend_feature_history(spark: SparkSession, source_dir: str, table: str) -> None:
    """Add the months that the history at ``table`` lacks, as new partitions; earlier months are
    neither read nor written again."""
    history = feature_history(all_claim_versions(spark, source_dir, HISTORY_COLUMNS))
    try:
        last = spark.read.parquet(table).agg(F.max("month")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    new = history if last is None else history.where(F.col("month") > F.lit(last))
    new.write.mode("append").partitionBy("month").parquet(table)


def provider_feature_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's provider features as known at its end, written by month and read back."""
    table = f"{new_work_dir(spark, 'provider_feature_history')}/history"
    extend_feature_history(spark, source_dir, table)
    return spark.read.schema("Provider string, Claim_Count bigint, Patient_Count bigint, Phys_Count bigint, Avg_Cost double, month date").parquet(
        table).select("month", "Provider", "Claim_Count", "Patient_Count", "Phys_Count", "Avg_Cost")
