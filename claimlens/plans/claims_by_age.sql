WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
), bene AS (
    SELECT DISTINCT ON (BeneID, split) * REPLACE (
        coalesce(try_strptime(DOB, '%Y-%m-%d'), try_strptime(DOB, '%Y/%m/%d'))::DATE AS DOB)
    FROM beneficiaries
), a AS (SELECT l.PotentialFraud, trunc((c.ClaimStartDt - b.DOB) / 365.2425)::INT AS Age,
              ((b.ChronicCond_Alzheimer = 1)::INT + (b.ChronicCond_Heartfailure = 1)::INT + (b.ChronicCond_KidneyDisease = 1)::INT + (b.ChronicCond_Cancer = 1)::INT + (b.ChronicCond_ObstrPulmonary = 1)::INT + (b.ChronicCond_Depression = 1)::INT + (b.ChronicCond_Diabetes = 1)::INT + (b.ChronicCond_IschemicHeart = 1)::INT + (b.ChronicCond_Osteoporasis = 1)::INT + (b.ChronicCond_rheumatoidarthritis = 1)::INT + (b.ChronicCond_stroke = 1)::INT) AS cc
       FROM cur c JOIN lab l USING (Provider) JOIN bene b ON b.BeneID = c.BeneID AND b.split = c.split
       WHERE c.split = 'train' AND b.DOB IS NOT NULL)
SELECT PotentialFraud, Age, count(*) AS claims FROM a GROUP BY ALL
