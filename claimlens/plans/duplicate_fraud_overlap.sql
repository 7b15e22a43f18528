WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
),
g AS (SELECT Provider, BeneID, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, ClmAdmitDiagnosisCode, count(*) AS n FROM cur WHERE split = 'train' GROUP BY ALL),
d AS (SELECT * FROM lab WHERE Provider IN (SELECT Provider FROM g WHERE n > 1))
SELECT 'with_duplicates' AS "group", count(*)::BIGINT AS providers, count(*) FILTER (PotentialFraud = 1)::BIGINT AS fraudulent,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (PotentialFraud = 1) / count(*) END AS fraud_fraction FROM d
UNION ALL
SELECT 'all', count(*), count(*) FILTER (PotentialFraud = 1),
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (PotentialFraud = 1) / count(*) END FROM lab
