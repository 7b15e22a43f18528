WITH u AS (
    SELECT 'Inpatient' AS PatientType, * REPLACE (trim(DiagnosisGroupCode) AS DiagnosisGroupCode) FROM inpatient_claims
    WHERE InscClaimAmtReimbursed >= 0 AND ClaimEndDt >= ClaimStartDt AND (ClmAdmitDiagnosisCode IS NULL OR regexp_full_match(trim(ClmAdmitDiagnosisCode), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_1 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_1), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_2 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_2), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_3 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_3), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_4 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_4), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_5 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_5), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_6 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_6), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_7 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_7), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_8 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_8), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_9 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_9), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_10 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_10), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_1 IS NULL OR regexp_full_match(trim(ClmProcedureCode_1), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_2 IS NULL OR regexp_full_match(trim(ClmProcedureCode_2), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_3 IS NULL OR regexp_full_match(trim(ClmProcedureCode_3), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_4 IS NULL OR regexp_full_match(trim(ClmProcedureCode_4), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_5 IS NULL OR regexp_full_match(trim(ClmProcedureCode_5), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_6 IS NULL OR regexp_full_match(trim(ClmProcedureCode_6), '[A-Z0-9]{0,7}')) AND (DiagnosisGroupCode IS NULL OR regexp_full_match(trim(DiagnosisGroupCode), '[A-Z0-9]{0,7}'))
    UNION ALL BY NAME
    SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
    WHERE InscClaimAmtReimbursed >= 0 AND ClaimEndDt >= ClaimStartDt AND (ClmAdmitDiagnosisCode IS NULL OR regexp_full_match(trim(ClmAdmitDiagnosisCode), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_1 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_1), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_2 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_2), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_3 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_3), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_4 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_4), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_5 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_5), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_6 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_6), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_7 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_7), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_8 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_8), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_9 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_9), '[A-Z0-9]{0,7}')) AND (ClmDiagnosisCode_10 IS NULL OR regexp_full_match(trim(ClmDiagnosisCode_10), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_1 IS NULL OR regexp_full_match(trim(ClmProcedureCode_1), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_2 IS NULL OR regexp_full_match(trim(ClmProcedureCode_2), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_3 IS NULL OR regexp_full_match(trim(ClmProcedureCode_3), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_4 IS NULL OR regexp_full_match(trim(ClmProcedureCode_4), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_5 IS NULL OR regexp_full_match(trim(ClmProcedureCode_5), '[A-Z0-9]{0,7}')) AND (ClmProcedureCode_6 IS NULL OR regexp_full_match(trim(ClmProcedureCode_6), '[A-Z0-9]{0,7}')))
SELECT ClaimID, BeneID, Provider, PatientType, ClaimStartDt, ClaimEndDt, AdmissionDt, DischargeDt, InscClaimAmtReimbursed,
       coalesce(DeductibleAmtPaid, 0) AS DeductibleAmtPaid, AttendingPhysician, OperatingPhysician, OtherPhysician,
       DiagnosisGroupCode, trim(ClmAdmitDiagnosisCode) AS ClmAdmitDiagnosisCode, trim(ClmDiagnosisCode_1) AS ClmDiagnosisCode_1, trim(ClmDiagnosisCode_2) AS ClmDiagnosisCode_2, trim(ClmDiagnosisCode_3) AS ClmDiagnosisCode_3, trim(ClmDiagnosisCode_4) AS ClmDiagnosisCode_4, trim(ClmDiagnosisCode_5) AS ClmDiagnosisCode_5, trim(ClmDiagnosisCode_6) AS ClmDiagnosisCode_6, trim(ClmDiagnosisCode_7) AS ClmDiagnosisCode_7, trim(ClmDiagnosisCode_8) AS ClmDiagnosisCode_8, trim(ClmDiagnosisCode_9) AS ClmDiagnosisCode_9, trim(ClmDiagnosisCode_10) AS ClmDiagnosisCode_10, trim(ClmProcedureCode_1) AS ClmProcedureCode_1, trim(ClmProcedureCode_2) AS ClmProcedureCode_2, trim(ClmProcedureCode_3) AS ClmProcedureCode_3, trim(ClmProcedureCode_4) AS ClmProcedureCode_4, trim(ClmProcedureCode_5) AS ClmProcedureCode_5, trim(ClmProcedureCode_6) AS ClmProcedureCode_6, split, received_at,
       (ClaimEndDt - ClaimStartDt)::INT AS ClaimDuration, (DischargeDt - AdmissionDt)::INT AS HospitalDuration,
       month(ClaimStartDt)::INT AS ClaimMonth
FROM u
