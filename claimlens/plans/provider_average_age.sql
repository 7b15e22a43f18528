WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
), tc AS (SELECT * FROM cur WHERE split = 'train' AND Provider IN (SELECT Provider FROM lab)), bene AS (
    SELECT DISTINCT ON (BeneID, split) * REPLACE (
        coalesce(try_strptime(DOB, '%Y-%m-%d'), try_strptime(DOB, '%Y/%m/%d'))::DATE AS DOB)
    FROM beneficiaries
),
pp AS (SELECT c.Provider, c.BeneID, avg((c.ClaimStartDt - b.DOB) / 365.2425) AS age
       FROM tc c JOIN bene b ON b.BeneID = c.BeneID AND b.split = 'train'
       WHERE b.DOB IS NOT NULL GROUP BY ALL)
SELECT Provider, trunc(avg(age))::INT AS Avg_Age FROM pp GROUP BY Provider
