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
t AS (SELECT c.*, l.PotentialFraud AS lab FROM cur c JOIN lab l USING (Provider) WHERE c.split = 'train'),
u AS (
    SELECT 'start' AS date_col, 'week' AS grain, floor((ClaimStartDt - DATE '2008-11-24') / 7)::INT AS bucket, lab, PatientType, ClaimID FROM t
    UNION ALL SELECT 'start', 'weekday', ((dayofweek(ClaimStartDt) + 6) % 7)::INT, lab, PatientType, ClaimID FROM t
    UNION ALL SELECT 'start', 'day', day(ClaimStartDt)::INT, lab, PatientType, ClaimID FROM t
    UNION ALL SELECT 'end', 'week', floor((ClaimEndDt - DATE '2008-11-24') / 7)::INT, lab, PatientType, ClaimID FROM t
    UNION ALL SELECT 'end', 'weekday', ((dayofweek(ClaimEndDt) + 6) % 7)::INT, lab, PatientType, ClaimID FROM t
    UNION ALL SELECT 'end', 'day', day(ClaimEndDt)::INT, lab, PatientType, ClaimID FROM t)
SELECT date_col, grain, bucket, lab AS PotentialFraud, count(DISTINCT (PatientType, ClaimID)) AS claims FROM u GROUP BY ALL
