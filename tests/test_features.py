"""All columns of the provider feature table against values worked out by hand."""

import datetime as dt

from claimlens.operators.features import BASE_FEATURE_ORDER, FEATURE_ORDER
from claimlens.plans.features import normalized_provider_features, provider_features
from claimlens.plans.features import test_provider_features as unlabelled_features
from claimlens.schemas import (
    BENEFICIARY_SCHEMA,
    CONDITION_COLUMNS,
    FEATURE_CONDITIONS,
    INPATIENT_SCHEMA,
    LABEL_SCHEMA,
    OUTPATIENT_SCHEMA,
)


def _write(spark, folder, name, schema, rows):
    values = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(values, schema).write.parquet(str(folder / f"{name}.parquet"))


def _claim(claim, provider, patient, first, last, amount, physician, **more):
    return {"ClaimID": claim, "Provider": provider, "BeneID": patient, "ClaimStartDt": first, "ClaimEndDt": last,
            "InscClaimAmtReimbursed": amount, "AttendingPhysician": physician,
            "received_at": dt.datetime(2009, 3, 1), **more}


def _tables(spark, tmp_path, split):
    """Made-up claims, patients and labels of two providers."""
    day = lambda n: dt.date(2009, 1, n)
    _write(spark, tmp_path, "inpatient_claims", INPATIENT_SCHEMA, [
        _claim("I1", "P1", "B1", day(1), day(5), 100.0, "D1", DeductibleAmtPaid=20.0, ClmDiagnosisCode_1="a",
               ClmProcedureCode_1="x", split=split)])
    repeated = {"ClmDiagnosisCode_1": "b", "ClmDiagnosisCode_2": "c", "split": split}
    _write(spark, tmp_path, "outpatient_claims", OUTPATIENT_SCHEMA, [
        _claim("O1", "P1", "B1", day(3), day(3), 10.0, "D1", **repeated),
        _claim("O2", "P1", "B1", day(3), day(3), 10.0, "D1", **repeated),
        _claim("O3", "P1", "B2", day(10), day(12), 20.0, None, ClmDiagnosisCode_9="z", split=split),
        _claim("O4", "P2", "B2", day(20), day(20), 5.0, "D1", DeductibleAmtPaid=2.0, split=split)])
    _write(spark, tmp_path, "beneficiaries", BENEFICIARY_SCHEMA, [
        {"BeneID": "B1", "DOB": "1949-01-01", "Gender": 1, "Race": 1, "split": split, **dict.fromkeys(CONDITION_COLUMNS, 1)},
        {"BeneID": "B2", "DOB": "1929-01-01", "Gender": 2, "Race": 5, "split": split, **dict.fromkeys(CONDITION_COLUMNS, 2)}])
    _write(spark, tmp_path, "provider_labels", LABEL_SCHEMA, [
        {"Provider": "P1", "PotentialFraud": "Yes" if split == "train" else None, "split": split},
        {"Provider": "P2", "PotentialFraud": "No" if split == "train" else None, "split": split}])


def test_every_feature_of_two_providers(spark, tmp_path):
    _tables(spark, tmp_path, "train")
    got = {r.Provider: r.asDict() for r in provider_features(spark, str(tmp_path)).collect()}
    slots = {c: 0 for c in FEATURE_ORDER if c.startswith(("Procedure_", "Diagnosis_"))}
    assert got["P1"] == {
        "Provider": "P1", "Phys_Count": 1, "Patient_Count": 2, "Norm_Patient_Count": 2.0, "Claim_Count": 4,
        "Norm_Claim_Count": 4.0, "Service_Type": "Both_Service", "Both_Service": 1, "Inpatient": 0, "Outpatient": 0,
        "Inpatient_Count": 1, "Outpatient_Count": 3, "Norm_Inpatient_Count": 0.25, "Norm_Outpatient_Count": 0.75,
        "DuplicateClaims": 2, "Duplicate_Claims_Percent": 0.5, "AvgClaimDuration": 1.5, "Avg_Cost": 40.0, "Avg_Age": 70,
        "Gender1": 1, "Gender2": 1, "Race1": 1, "Race2": 0, "Race3": 0, "Race5": 1,
        **{f"ChronicCond_{c}_{v}": 1 for c in FEATURE_CONDITIONS for v in (1, 2)},
        "PotentialFraud": 1, "NetworkDegree": 1, "isFraudConnected": 0, "NoPhysicianCount": 1, "FraudNeighbor_Count": 0,
        **slots, "Procedure_1_Count": 1, "Diagnosis_1_Count": 3, "Diagnosis_2_Count": 2, "Diagnosis_9_Count": 1}
    assert got["P2"] == {
        "Provider": "P2", "Phys_Count": 1, "Patient_Count": 1, "Norm_Patient_Count": 1.0, "Claim_Count": 1,
        "Norm_Claim_Count": 1.0, "Service_Type": "Outpatient", "Both_Service": 0, "Inpatient": 0, "Outpatient": 1,
        "Inpatient_Count": 0, "Outpatient_Count": 1, "Norm_Inpatient_Count": 0.0, "Norm_Outpatient_Count": 1.0,
        "DuplicateClaims": 0, "Duplicate_Claims_Percent": 0.0, "AvgClaimDuration": 0.0, "Avg_Cost": 7.0, "Avg_Age": 80,
        "Gender1": 0, "Gender2": 1, "Race1": 0, "Race2": 0, "Race3": 0, "Race5": 1,
        **{f"ChronicCond_{c}_{v}": int(v == 2) for c in FEATURE_CONDITIONS for v in (1, 2)},
        "PotentialFraud": 0, "NetworkDegree": 1, "isFraudConnected": 1, "NoPhysicianCount": 0, "FraudNeighbor_Count": 1,
        **slots}
    assert list(got["P1"]) == FEATURE_ORDER and len(FEATURE_ORDER) == 64


def test_unlabelled_providers_have_the_same_features(spark, tmp_path):
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
        _tables(spark, tmp_path / split, split)
    known = provider_features(spark, str(tmp_path / "train")).select(*BASE_FEATURE_ORDER).orderBy("Provider").collect()
    assert unlabelled_features(spark, str(tmp_path / "test")).orderBy("Provider").collect() == known
    assert unlabelled_features(spark, str(tmp_path / "train")).isEmpty() and len(BASE_FEATURE_ORDER) == 45


def test_shares_of_patients_and_neighbours(spark, tmp_path):
    _tables(spark, tmp_path, "train")
    got = {r[0]: tuple(r)[1:] for r in normalized_provider_features(spark, str(tmp_path)).collect()}
    # Fraudulent neighbours, then patients of gender 1, races 1 to 3 and without diabetes.
    assert got == {"P1": (0.0, 0.5, 0.5, 0.0, 0.0, 0.5), "P2": (1.0, 0.0, 0.0, 0.0, 0.0, 1.0)}
