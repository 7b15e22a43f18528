WITH u AS (
    SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
    UNION ALL BY NAME SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims),
v AS (SELECT *, count(DISTINCT received_at) OVER (PARTITION BY PatientType, ClaimID) AS versions,
             min(received_at) OVER (PARTITION BY PatientType, ClaimID) AS first_received_at FROM u
      QUALIFY row_number() OVER (PARTITION BY PatientType, ClaimID ORDER BY received_at DESC) = 1)
SELECT PatientType, ClaimID, BeneID, Provider, ClaimStartDt, ClaimEndDt, AdmissionDt, DischargeDt, InscClaimAmtReimbursed, DeductibleAmtPaid, AttendingPhysician, OperatingPhysician, OtherPhysician, DiagnosisGroupCode, ClmAdmitDiagnosisCode, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, split, received_at, versions::INT AS versions, first_received_at FROM v
