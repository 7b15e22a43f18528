WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
),
r AS (SELECT row_number() OVER (ORDER BY InscClaimAmtReimbursed DESC NULLS LAST, ClaimID) AS rank, ClaimID, Provider,
             InscClaimAmtReimbursed FROM cur WHERE PatientType = 'Inpatient')
SELECT * FROM r WHERE rank > 10 AND rank <= 30 ORDER BY rank
