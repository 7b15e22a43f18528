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
),
j AS (SELECT c.PatientType, b.* EXCLUDE (BeneID, split) FROM cur c JOIN bene b ON b.BeneID = c.BeneID AND b.split = c.split WHERE c.split = 'train'),
u AS (
    SELECT PatientType, 'Alzheimer' AS condition, ChronicCond_Alzheimer AS v FROM j
    UNION ALL SELECT PatientType, 'Heartfailure' AS condition, ChronicCond_Heartfailure AS v FROM j
    UNION ALL SELECT PatientType, 'KidneyDisease' AS condition, ChronicCond_KidneyDisease AS v FROM j
    UNION ALL SELECT PatientType, 'Cancer' AS condition, ChronicCond_Cancer AS v FROM j
    UNION ALL SELECT PatientType, 'ObstrPulmonary' AS condition, ChronicCond_ObstrPulmonary AS v FROM j
    UNION ALL SELECT PatientType, 'Depression' AS condition, ChronicCond_Depression AS v FROM j
    UNION ALL SELECT PatientType, 'Diabetes' AS condition, ChronicCond_Diabetes AS v FROM j
    UNION ALL SELECT PatientType, 'IschemicHeart' AS condition, ChronicCond_IschemicHeart AS v FROM j
    UNION ALL SELECT PatientType, 'Osteoporasis' AS condition, ChronicCond_Osteoporasis AS v FROM j
    UNION ALL SELECT PatientType, 'rheumatoidarthritis' AS condition, ChronicCond_rheumatoidarthritis AS v FROM j
    UNION ALL SELECT PatientType, 'stroke' AS condition, ChronicCond_stroke AS v FROM j)
SELECT PatientType, condition, sum(v)::BIGINT AS code_sum, count(*) FILTER (v = 1) AS claims_with_condition FROM u GROUP BY ALL
