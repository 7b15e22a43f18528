"""Loading jobs: typed claim and patient tables with quarantines, decoded labels,
the merged current-claim table and the analysis claim table.

Each run writes into a new folder under the session's checkpoint directory
(``spark.checkpoint.dir``), so a rerun after a failure never appends to a
partial earlier output, and returns its table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import days_between
from claimlens.operators.claims import all_claim_versions, current_claims
from claimlens.operators.ingest import validate_claims
from claimlens.operators.joins import join_dimension
from claimlens.operators.labels import decode_labels, labelled_providers
from claimlens.operators.merge import merge_claim_versions as merge_step
from claimlens.operators.merge import read_current
from claimlens.operators.patients import PATIENT_COLUMNS, attach_patients, clean_patients
from claimlens.schemas import CLAIM_TABLES, UNIFIED_CLAIM_COLUMNS
from claimlens.session import new_work_dir
from claimlens.sources.tables import read_beneficiaries, read_claims, read_labels

INGEST_COLUMNS = [
    "ClaimID", "BeneID", "Provider", "PatientType", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt",
    "InscClaimAmtReimbursed", "DeductibleAmtPaid", "AttendingPhysician", "OperatingPhysician", "OtherPhysician",
    "DiagnosisGroupCode", "ClmAdmitDiagnosisCode", *[f"ClmDiagnosisCode_{i}" for i in range(1, 11)],
    *[f"ClmProcedureCode_{i}" for i in range(1, 7)], "split", "received_at", "ClaimDuration", "HospitalDuration",
    "ClaimMonth",
]


def ingest_claims(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate both raw claim tables: accepted rows become one typed claim table
    partitioned by split, rejected rows go to a quarantine with their reasons."""
    out = out_dir or new_work_dir(spark, "ingest_claims")
    accepted, rejected = [], []
    for kind in CLAIM_TABLES:
        a, r = validate_claims(read_claims(spark, source_dir, kind), kind)
        accepted.append(a)
        rejected.append(r)
    acc = accepted[0].unionByName(accepted[1], allowMissingColumns=True)
    rej = rejected[0].unionByName(rejected[1], allowMissingColumns=True)
    rej.write.mode("errorifexists").parquet(f"{out}/quarantine")
    acc.write.mode("errorifexists").partitionBy("split").parquet(f"{out}/claims")
    table = spark.read.parquet(f"{out}/claims")
    return table.select(*INGEST_COLUMNS, *[c for c in table.columns if c not in INGEST_COLUMNS])


BENEFICIARY_OUTPUT = [c for c in PATIENT_COLUMNS]


def ingest_beneficiaries(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the patient file: one row per (BeneID, split), birth dates parsed from
    either format, a 2009 death flag.  Rows whose birth date does not parse are kept
    (with a null DOB) and also recorded in a quarantine."""
    out = out_dir or new_work_dir(spark, "ingest_beneficiaries")
    clean = clean_patients(read_beneficiaries(spark, source_dir))
    bad = clean.where(F.col("DOB").isNull() & F.col("DOB_text").isNotNull())
    bad.select("BeneID", "split", F.col("DOB_text").alias("DOB"), F.lit("unparseable_dob").alias("reason")).write.mode(
        "errorifexists").parquet(f"{out}/quarantine")
    clean.drop("DOB_text").write.mode("errorifexists").partitionBy("split").parquet(f"{out}/patients")
    return spark.read.parquet(f"{out}/patients").select(*BENEFICIARY_OUTPUT)


def ingest_provider_labels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode labels to 1 ('Yes'), 0 ('No') or null and write the label table."""
    out = out_dir or new_work_dir(spark, "ingest_provider_labels")
    decode_labels(read_labels(spark, source_dir)).write.mode("errorifexists").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels").select("Provider", "PotentialFraud", "split")


MERGE_COLUMNS = ["PatientType", *UNIFIED_CLAIM_COLUMNS, "versions", "first_received_at"]


def merge_claim_versions(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         through: dt.date | None = None) -> DataFrame:
    """Bring the current-claim table up to date by merging claim versions in order
    of receipt, then return it.

    With a fresh ``state_dir`` the first half of the receipt days is merged, then
    the rest, the same path a daily schedule takes after a restart.
    """
    state = state_dir or new_work_dir(spark, "merge_claim_versions")
    versions = all_claim_versions(spark, source_dir, MERGE_COLUMNS[:-2])
    if through is None and state_dir is None:
        span = versions.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
        if span[0] is not None:
            mid = span[0] + (span[1] - span[0]) / 2
            merge_step(spark, versions, state, through=mid)
    merge_step(spark, versions, state, through=through)
    return read_current(spark, state).select(*MERGE_COLUMNS)


CLAIM_TABLE_COLUMNS = [
    "ClaimID", "PatientType", "Provider", "BeneID", "split", "ClaimStartDt", "ClaimEndDt", "ClaimDuration",
    "InscClaimAmtReimbursed", "DeductibleAmtPaid", "AttendingPhysician", "ClmAdmitDiagnosisCode",
    "ClmDiagnosisCode_1", "ClmProcedureCode_1", "DOB", "Deceased", "Gender", "Race", "ChronicCond_Diabetes",
    "PotentialFraud",
]


def build_claim_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current claims of both kinds with same-split patient columns and the 0/1
    label of labelled providers (others dropped)."""
    c = current_claims(spark, source_dir)
    c = c.withColumn("DeductibleAmtPaid", F.coalesce(F.col("DeductibleAmtPaid"), F.lit(0.0)))
    c = c.withColumn("ClaimDuration", days_between("ClaimEndDt", "ClaimStartDt"))
    c = attach_patients(c, clean_patients(read_beneficiaries(spark, source_dir)).drop("DOB_text"))
    # Labels are one row per provider; the join broadcasts them when a count shows they are small.
    return join_dimension(c, labelled_providers(read_labels(spark, source_dir)), on="Provider", how="inner")


def claim_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full-width analysis claim table partitioned by split and return its
    main columns."""
    out = out_dir or new_work_dir(spark, "claim_table")
    build_claim_table(spark, source_dir).write.mode("errorifexists").partitionBy("split").parquet(f"{out}/claims")
    return spark.read.parquet(f"{out}/claims").select(*CLAIM_TABLE_COLUMNS)
