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
t AS (SELECT l.PotentialFraud, c.InscClaimAmtReimbursed + coalesce(c.DeductibleAmtPaid, 0) AS x
      FROM cur c JOIN lab l USING (Provider) WHERE c.split = 'train' AND c.PatientType = 'Inpatient'
      AND c.InscClaimAmtReimbursed IS NOT NULL),
q AS (SELECT PotentialFraud, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM t GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.PotentialFraud, f.n, f.q1, f.median, f.q3, min(t.x) FILTER (t.x >= f.lo) AS whisker_low,
       max(t.x) FILTER (t.x <= f.hi) AS whisker_high, count(*) FILTER (t.x < f.lo OR t.x > f.hi) AS outliers
FROM f JOIN t USING (PotentialFraud) GROUP BY f.PotentialFraud, f.n, f.q1, f.median, f.q3
