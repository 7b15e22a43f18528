WITH u AS (
    SELECT 'Inpatient' AS PatientType, ClaimID, Provider, ClaimStartDt, ClaimEndDt, received_at FROM inpatient_claims
    UNION ALL
    SELECT 'Outpatient', ClaimID, Provider, ClaimStartDt, ClaimEndDt, received_at FROM outpatient_claims),
f AS (SELECT * FROM u WHERE received_at < CAST(ClaimEndDt + INTERVAL 31 DAY AS TIMESTAMP)
      QUALIFY row_number() OVER (PARTITION BY PatientType, ClaimID ORDER BY received_at) = 1)
SELECT Provider, floor((ClaimStartDt - DATE '2008-11-24') / 7)::INT AS week, count(*) AS claims FROM f GROUP BY ALL
