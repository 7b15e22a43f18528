WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
)
SELECT year(ClaimStartDt)::INT AS year, month(ClaimStartDt)::INT AS month, count(*) AS claims FROM cur GROUP BY ALL
