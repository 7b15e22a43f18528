WITH t AS (
    SELECT 'InscClaimAmtReimbursed' AS column_name, InscClaimAmtReimbursed AS v FROM inpatient_claims
    UNION ALL SELECT 'DeductibleAmtPaid', DeductibleAmtPaid FROM inpatient_claims)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM t GROUP BY column_name
