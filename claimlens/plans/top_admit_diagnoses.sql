WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
),
tot AS (SELECT PatientType, count(*) AS total FROM cur GROUP BY 1),
f AS (SELECT PatientType, ClmAdmitDiagnosisCode AS code, count(*) AS claims FROM cur WHERE ClmAdmitDiagnosisCode IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY PatientType ORDER BY claims DESC, code)::INT AS rank FROM f)
SELECT r.PatientType, rank, code, claims, claims / total AS share FROM r JOIN tot USING (PatientType) WHERE rank <= 10
