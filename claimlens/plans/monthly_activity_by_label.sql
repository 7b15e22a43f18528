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
t AS (SELECT c.*, l.PotentialFraud AS lab FROM cur c JOIN lab l USING (Provider) WHERE c.split = 'train')
SELECT month(ClaimStartDt)::INT AS month, count(*) FILTER (lab = 1) AS fraud_claims,
       count(DISTINCT Provider) FILTER (lab = 0) AS clean_providers
FROM t GROUP BY 1
