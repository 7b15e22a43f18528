WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
),
g AS (SELECT Provider, BeneID, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, ClmAdmitDiagnosisCode, count(*) AS n FROM cur WHERE split = 'train' GROUP BY ALL),
ga AS (SELECT *, sum(n) OVER (PARTITION BY BeneID, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, ClmAdmitDiagnosisCode) AS n_any FROM g),
per AS (SELECT Provider, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS w, sum(CASE WHEN n_any > 1 THEN n ELSE 0 END) AS a
        FROM ga GROUP BY Provider)
SELECT * FROM (
    SELECT 'with_provider' AS mode, Provider, w::BIGINT AS duplicate_claims FROM per WHERE w > 0
    UNION ALL
    SELECT 'any_provider', Provider, a::BIGINT FROM per WHERE a > 0)
ORDER BY mode, duplicate_claims DESC, Provider
