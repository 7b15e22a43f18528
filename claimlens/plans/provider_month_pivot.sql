WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
)
SELECT Provider, count(*) FILTER (month(ClaimStartDt) = 1) AS m01, count(*) FILTER (month(ClaimStartDt) = 6) AS m06,
       count(*) FILTER (month(ClaimStartDt) = 12) AS m12
FROM cur GROUP BY Provider
