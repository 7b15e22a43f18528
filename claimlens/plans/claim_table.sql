WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), bene AS (
    SELECT DISTINCT ON (BeneID, split) * REPLACE (
        coalesce(try_strptime(DOB, '%Y-%m-%d'), try_strptime(DOB, '%Y/%m/%d'))::DATE AS DOB)
    FROM beneficiaries
)
SELECT c.ClaimID, c.PatientType, c.Provider, c.BeneID, c.split, c.ClaimStartDt, c.ClaimEndDt,
       (c.ClaimEndDt - c.ClaimStartDt)::INT AS ClaimDuration, c.InscClaimAmtReimbursed,
       coalesce(c.DeductibleAmtPaid, 0) AS DeductibleAmtPaid, c.AttendingPhysician, c.ClmAdmitDiagnosisCode,
       c.ClmDiagnosisCode_1, c.ClmProcedureCode_1, b.DOB,
       CASE WHEN b.BeneID IS NULL THEN NULL WHEN year(try_strptime(b.DOD, '%Y-%m-%d')) = 2009 THEN 1 ELSE 0 END::INT AS Deceased,
       b.Gender, b.Race, b.ChronicCond_Diabetes,
       CASE l.PotentialFraud WHEN 'Yes' THEN 1 ELSE 0 END::INT AS PotentialFraud
FROM cur c JOIN provider_labels l ON l.Provider = c.Provider AND l.PotentialFraud IN ('Yes', 'No')
LEFT JOIN bene b ON b.BeneID = c.BeneID AND b.split = c.split
