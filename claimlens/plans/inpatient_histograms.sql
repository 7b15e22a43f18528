WITH cur AS (
    SELECT * FROM inpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1
), v AS (
    SELECT 'reimbursed' AS measure, InscClaimAmtReimbursed::DOUBLE AS x FROM cur
    UNION ALL SELECT 'deductible', DeductibleAmtPaid FROM cur WHERE DeductibleAmtPaid > 0
    UNION ALL SELECT 'hospital_days', date_diff('day', AdmissionDt, DischargeDt) FROM cur
    UNION ALL SELECT 'claim_days', date_diff('day', ClaimStartDt, ClaimEndDt) FROM cur
), s AS (
    SELECT measure, count(x) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM v WHERE x IS NOT NULL GROUP BY measure
), e AS (
    SELECT measure, CASE WHEN measure LIKE '%days' THEN 0 ELSE lo END AS lo, CASE WHEN measure LIKE '%days' THEN 36 ELSE hi END AS hi,
           CASE WHEN measure LIKE '%days' THEN 36 WHEN iqr > 0 THEN ceil(greatest(log2(n) + 1, (hi - lo) * cbrt(n) / (2 * iqr)))
                ELSE ceil(log2(n) + 1) END AS b
    FROM s
), h AS (
    SELECT measure, lo, hi, b, CASE WHEN hi = lo THEN 1 ELSE least(b, 1 + floor(b * (x - lo) / (hi - lo))) END::BIGINT AS bin, count(*) AS c
    FROM v JOIN e USING (measure) WHERE x BETWEEN lo AND hi GROUP BY ALL
)
SELECT measure, bin, lo + (bin - 1) * (hi - lo) / b AS bin_low, lo + bin * (hi - lo) / b AS bin_high, c AS "count",
       c / sum(c) OVER (PARTITION BY measure) AS probability
FROM h
