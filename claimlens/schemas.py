"""Declared schemas and the fixed vocabularies of the claim data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Claim kinds, named after the source table they come from.
INPATIENT = "Inpatient"
OUTPATIENT = "Outpatient"
CLAIM_TABLES = {INPATIENT: "inpatient_claims", OUTPATIENT: "outpatient_claims"}

DIAGNOSIS_SLOTS = [f"ClmDiagnosisCode_{i}" for i in range(1, 11)]
PROCEDURE_SLOTS = [f"ClmProcedureCode_{i}" for i in range(1, 7)]
ADMIT_CODE = "ClmAdmitDiagnosisCode"
# The duplicate-claim code key: every diagnosis slot, every procedure slot, then the admit code.
CODE_KEY = DIAGNOSIS_SLOTS + PROCEDURE_SLOTS + [ADMIT_CODE]
CODE_COLUMNS = [ADMIT_CODE] + DIAGNOSIS_SLOTS + PROCEDURE_SLOTS + ["DiagnosisGroupCode"]

# Chronic condition columns of the patient file: 1 means present, 2 absent.
CONDITIONS = [
    "Alzheimer", "Heartfailure", "KidneyDisease", "Cancer", "ObstrPulmonary", "Depression",
    "Diabetes", "IschemicHeart", "Osteoporasis", "rheumatoidarthritis", "stroke",
]
CONDITION_COLUMNS = [f"ChronicCond_{c}" for c in CONDITIONS]
# Conditions used by the provider feature table (heart failure is not one of them).
FEATURE_CONDITIONS = [c for c in CONDITIONS if c != "Heartfailure"]
GENDERS = [1, 2]
RACES = [1, 2, 3, 5]
ANNUAL_AMOUNTS = [
    "IPAnnualReimbursementAmt", "IPAnnualDeductibleAmt",
    "OPAnnualReimbursementAmt", "OPAnnualDeductibleAmt",
]

# Day 0 of the running week index: the Monday before the first claims.
WEEK_ANCHOR = "2008-11-24"
# Days per year used for patient ages.
DAYS_PER_YEAR = 365.2425

_S, _D, _F, _I, _TS = T.StringType(), T.DateType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()


def _claim_fields(inpatient: bool) -> list[T.StructField]:
    fields = [
        ("ClaimID", _S), ("BeneID", _S), ("Provider", _S),
        ("ClaimStartDt", _D), ("ClaimEndDt", _D), ("InscClaimAmtReimbursed", _F),
        ("AttendingPhysician", _S), ("OperatingPhysician", _S), ("OtherPhysician", _S),
    ]
    if inpatient:
        fields += [("AdmissionDt", _D), ("DischargeDt", _D), ("DiagnosisGroupCode", _S)]
    fields += [("DeductibleAmtPaid", _F), (ADMIT_CODE, _S)]
    fields += [(c, _S) for c in DIAGNOSIS_SLOTS + PROCEDURE_SLOTS]
    fields += [("split", _S), ("received_at", _TS)]
    return [T.StructField(n, t, True) for n, t in fields]


INPATIENT_SCHEMA = T.StructType(_claim_fields(True))
OUTPATIENT_SCHEMA = T.StructType(_claim_fields(False))
CLAIM_SCHEMAS = {INPATIENT: INPATIENT_SCHEMA, OUTPATIENT: OUTPATIENT_SCHEMA}

# Column order of the unified claim table (both kinds, stay columns null for outpatient).
UNIFIED_CLAIM_COLUMNS = [
    "ClaimID", "BeneID", "Provider", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt",
    "InscClaimAmtReimbursed", "DeductibleAmtPaid", "AttendingPhysician", "OperatingPhysician",
    "OtherPhysician", "DiagnosisGroupCode", ADMIT_CODE, *DIAGNOSIS_SLOTS, *PROCEDURE_SLOTS,
    "split", "received_at",
]

BENEFICIARY_SCHEMA = T.StructType(
    [T.StructField("BeneID", _S), T.StructField("DOB", _S), T.StructField("DOD", _S),
     T.StructField("Gender", _I), T.StructField("Race", _I), T.StructField("RenalDiseaseIndicator", _S)]
    + [T.StructField(c, _I) for c in CONDITION_COLUMNS]
    + [T.StructField(c, _F) for c in ANNUAL_AMOUNTS]
    + [T.StructField("split", _S)]
)

LABEL_SCHEMA = T.StructType(
    [T.StructField("Provider", _S), T.StructField("PotentialFraud", _S), T.StructField("split", _S)]
)
