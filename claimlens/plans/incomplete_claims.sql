SELECT ClaimID, received_at, Provider,
       concat_ws(',', CASE WHEN AttendingPhysician IS NULL THEN 'AttendingPhysician' END,
                      CASE WHEN DeductibleAmtPaid IS NULL THEN 'DeductibleAmtPaid' END,
                      CASE WHEN ClmDiagnosisCode_1 IS NULL THEN 'ClmDiagnosisCode_1' END) AS missing
FROM inpatient_claims WHERE AttendingPhysician IS NULL OR DeductibleAmtPaid IS NULL OR ClmDiagnosisCode_1 IS NULL
