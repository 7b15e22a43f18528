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
t AS (SELECT c.*, l.PotentialFraud AS lab, InscClaimAmtReimbursed + coalesce(DeductibleAmtPaid, 0) AS total,
             (ClaimEndDt - ClaimStartDt) AS days
      FROM cur c JOIN lab l USING (Provider) WHERE c.split = 'train')
SELECT PatientType, lab AS PotentialFraud, count(*) AS claims,
       count(*) FILTER (total <> 0 AND InscClaimAmtReimbursed / total < 1) AS partial_coverage,
       count(*) FILTER (total > 40000) AS large_total,
       count(*) FILTER (total <> 0 AND days <> 0 AND total / days > 10000) AS high_daily,
       count(*) FILTER (DeductibleAmtPaid IS NOT NULL AND DeductibleAmtPaid <> 0) AS positive_deductible
FROM t GROUP BY ALL
