WITH i AS (
    SELECT * FROM inpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
o AS (SELECT * FROM outpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
u AS (SELECT 'Inpatient' AS kind, * FROM i UNION ALL BY NAME SELECT 'Outpatient' AS kind, * FROM o),
p AS (SELECT Provider, CASE WHEN count(DISTINCT kind) = 2 THEN 'Both_Service' ELSE min(kind) END AS Service_Type,
             count(*) AS Claim_Count, count(DISTINCT BeneID) AS Patient_Count, count(DISTINCT AttendingPhysician) AS Phys_Count,
             avg(InscClaimAmtReimbursed + coalesce(DeductibleAmtPaid, 0)) AS Avg_Cost
      FROM u WHERE split = 'train' GROUP BY Provider)
SELECT Provider, Service_Type, Claim_Count, Patient_Count, Phys_Count,
       CASE WHEN Phys_Count > 0 THEN round_even(Claim_Count / Phys_Count, 2) END AS Norm_Claim_Count, Avg_Cost,
       (PotentialFraud = 'Yes')::INT AS PotentialFraud
FROM p JOIN provider_labels USING (Provider) WHERE PotentialFraud IN ('Yes', 'No')
