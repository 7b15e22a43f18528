WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
), tc AS (SELECT * FROM cur WHERE split = 'train' AND Provider IN (SELECT Provider FROM lab))
SELECT Provider, avg(ClaimEndDt - ClaimStartDt) AS AvgClaimDuration,
       avg(InscClaimAmtReimbursed + coalesce(DeductibleAmtPaid, 0)) AS Avg_Cost
FROM tc GROUP BY Provider
