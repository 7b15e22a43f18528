WITH i AS (
    SELECT * FROM inpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
o AS (SELECT * FROM outpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
p AS (SELECT AttendingPhysician AS Physician, Provider FROM i WHERE AttendingPhysician IS NOT NULL
      UNION SELECT AttendingPhysician, Provider FROM o WHERE AttendingPhysician IS NOT NULL),
s AS (SELECT Physician, count(*) AS providers, count(*) FILTER (PotentialFraud IN ('Yes', 'No')) AS labelled,
             count(*) FILTER (PotentialFraud = 'Yes') AS fraudulent
      FROM p LEFT JOIN provider_labels USING (Provider) GROUP BY Physician),
f AS (SELECT *, CASE WHEN labelled > 0 THEN fraudulent / labelled END AS fraud_share FROM s)
SELECT *, rank() OVER (ORDER BY fraud_share DESC NULLS LAST, fraudulent DESC) AS exposure_rank FROM f
