WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), i AS (SELECT * FROM cur WHERE PatientType = 'Inpatient'),
top AS (SELECT ClmAdmitDiagnosisCode AS code FROM i WHERE ClmAdmitDiagnosisCode IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, code LIMIT 10)
SELECT ClmAdmitDiagnosisCode AS code, 'week' AS grain, floor((ClaimStartDt - DATE '2008-11-24') / 7)::INT AS bucket, count(*) AS claims
FROM i WHERE ClmAdmitDiagnosisCode IN (SELECT code FROM top) GROUP BY ALL
UNION ALL
SELECT ClmAdmitDiagnosisCode, 'month', (year(ClaimStartDt) * 100 + month(ClaimStartDt))::INT, count(*)
FROM i WHERE ClmAdmitDiagnosisCode IN (SELECT code FROM top) GROUP BY ALL
