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
t AS (SELECT l.PotentialFraud, (c.DischargeDt - c.AdmissionDt)::DOUBLE AS x,
             c.InscClaimAmtReimbursed + coalesce(c.DeductibleAmtPaid, 0) AS y
      FROM cur c JOIN lab l USING (Provider) WHERE c.split = 'train' AND c.PatientType = 'Inpatient'
      AND c.InscClaimAmtReimbursed IS NOT NULL),
m AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM t)
SELECT PotentialFraud,
       CASE WHEN xh = xl THEN 1 ELSE least(floor(20 * (x - xl) / (xh - xl)) + 1, 20) END::INT AS x_bin,
       CASE WHEN yh = yl THEN 1 ELSE least(floor(20 * (y - yl) / (yh - yl)) + 1, 20) END::INT AS y_bin,
       count(*) AS count
FROM t, m GROUP BY ALL
