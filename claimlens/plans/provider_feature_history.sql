WITH v AS (
    SELECT 'I' AS kind, ClaimID, received_at, Provider, BeneID, AttendingPhysician, InscClaimAmtReimbursed + coalesce(DeductibleAmtPaid, 0) AS cost
    FROM inpatient_claims
    UNION ALL
    SELECT 'O', ClaimID, received_at, Provider, BeneID, AttendingPhysician, InscClaimAmtReimbursed + coalesce(DeductibleAmtPaid, 0) FROM outpatient_claims
), months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month FROM v),
known AS (
    SELECT month, v.* FROM months JOIN v ON v.received_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, kind, ClaimID ORDER BY received_at DESC) = 1
)
SELECT month, Provider, count(*) AS Claim_Count, count(DISTINCT BeneID) AS Patient_Count, count(DISTINCT AttendingPhysician) AS Phys_Count,
       avg(cost) AS Avg_Cost
FROM known GROUP BY month, Provider
