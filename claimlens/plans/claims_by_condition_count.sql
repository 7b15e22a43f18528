WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), bene AS (
    SELECT DISTINCT ON (BeneID, split) * REPLACE (
        coalesce(try_strptime(DOB, '%Y-%m-%d'), try_strptime(DOB, '%Y/%m/%d'))::DATE AS DOB)
    FROM beneficiaries
)
SELECT CASE WHEN b.BeneID IS NULL THEN NULL ELSE (b.ChronicCond_Alzheimer = 1)::INT + (b.ChronicCond_Heartfailure = 1)::INT + (b.ChronicCond_KidneyDisease = 1)::INT + (b.ChronicCond_Cancer = 1)::INT + (b.ChronicCond_ObstrPulmonary = 1)::INT + (b.ChronicCond_Depression = 1)::INT + (b.ChronicCond_Diabetes = 1)::INT + (b.ChronicCond_IschemicHeart = 1)::INT + (b.ChronicCond_Osteoporasis = 1)::INT + (b.ChronicCond_rheumatoidarthritis = 1)::INT + (b.ChronicCond_stroke = 1)::INT END::INT AS Cond_Count, count(*) AS claims
FROM cur c LEFT JOIN bene b ON b.BeneID = c.BeneID AND b.split = c.split WHERE c.split = 'train' GROUP BY 1
