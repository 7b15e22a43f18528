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
t AS (SELECT c.PatientType, l.PotentialFraud, c.InscClaimAmtReimbursed AS x FROM cur c JOIN lab l USING (Provider)
      WHERE c.split = 'train' AND c.InscClaimAmtReimbursed IS NOT NULL),
g AS (SELECT PatientType, PotentialFraud, min(x) AS lo, max(x) AS hi, count(*) AS size FROM t GROUP BY ALL),
b AS (SELECT t.PatientType, t.PotentialFraud, g.lo, g.hi, g.size,
             CASE WHEN g.hi = g.lo THEN 1 ELSE least(floor(30 * (t.x - g.lo) / (g.hi - g.lo)) + 1, 30) END::INT AS bin
      FROM t JOIN g USING (PatientType, PotentialFraud))
SELECT PatientType, PotentialFraud, bin, any_value(lo) + (bin - 1) * (any_value(hi) - any_value(lo)) / 30 AS bin_low,
       any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 30 AS bin_high, count(*) AS count,
       count(*) / any_value(size) AS probability
FROM b GROUP BY PatientType, PotentialFraud, bin
