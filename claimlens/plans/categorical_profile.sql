WITH t AS (
    SELECT 'ClaimID' AS column_name, ClaimID AS v FROM inpatient_claims
    UNION ALL SELECT 'BeneID' AS column_name, BeneID AS v FROM inpatient_claims
    UNION ALL SELECT 'Provider' AS column_name, Provider AS v FROM inpatient_claims
    UNION ALL SELECT 'AttendingPhysician' AS column_name, AttendingPhysician AS v FROM inpatient_claims
    UNION ALL SELECT 'OperatingPhysician' AS column_name, OperatingPhysician AS v FROM inpatient_claims
    UNION ALL SELECT 'OtherPhysician' AS column_name, OtherPhysician AS v FROM inpatient_claims
    UNION ALL SELECT 'DiagnosisGroupCode' AS column_name, DiagnosisGroupCode AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmAdmitDiagnosisCode' AS column_name, ClmAdmitDiagnosisCode AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_1' AS column_name, ClmDiagnosisCode_1 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_2' AS column_name, ClmDiagnosisCode_2 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_3' AS column_name, ClmDiagnosisCode_3 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_4' AS column_name, ClmDiagnosisCode_4 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_5' AS column_name, ClmDiagnosisCode_5 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_6' AS column_name, ClmDiagnosisCode_6 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_7' AS column_name, ClmDiagnosisCode_7 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_8' AS column_name, ClmDiagnosisCode_8 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_9' AS column_name, ClmDiagnosisCode_9 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmDiagnosisCode_10' AS column_name, ClmDiagnosisCode_10 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmProcedureCode_1' AS column_name, ClmProcedureCode_1 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmProcedureCode_2' AS column_name, ClmProcedureCode_2 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmProcedureCode_3' AS column_name, ClmProcedureCode_3 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmProcedureCode_4' AS column_name, ClmProcedureCode_4 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmProcedureCode_5' AS column_name, ClmProcedureCode_5 AS v FROM inpatient_claims
    UNION ALL SELECT 'ClmProcedureCode_6' AS column_name, ClmProcedureCode_6 AS v FROM inpatient_claims
    UNION ALL SELECT 'split' AS column_name, split AS v FROM inpatient_claims),
f AS (SELECT column_name, v, count(*) AS c FROM t WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v) AS rk FROM f),
names AS (SELECT DISTINCT column_name FROM t)
SELECT names.column_name, coalesce(sum(r.c), 0)::BIGINT AS n, count(r.v)::BIGINT AS distinct_values,
       max(r.v) FILTER (rk = 1) AS top, max(r.c) FILTER (rk = 1)::BIGINT AS freq
FROM names LEFT JOIN r USING (column_name) GROUP BY names.column_name
