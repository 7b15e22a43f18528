WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
), tc AS (SELECT * FROM cur WHERE split = 'train' AND Provider IN (SELECT Provider FROM lab)),
g AS (SELECT Provider, BeneID, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, ClmAdmitDiagnosisCode, count(*) AS n FROM tc GROUP BY ALL)
SELECT Provider, sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS DuplicateClaims,
       round_even(sum(CASE WHEN n > 1 THEN n ELSE 0 END) / sum(n) * 100, 0) / 100 AS Duplicate_Claims_Percent
FROM g GROUP BY Provider
