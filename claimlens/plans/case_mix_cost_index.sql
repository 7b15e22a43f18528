WITH c AS (
    SELECT * FROM inpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
k AS (SELECT Provider, DiagnosisGroupCode, InscClaimAmtReimbursed + coalesce(DeductibleAmtPaid, 0) AS charge
      FROM c WHERE DiagnosisGroupCode IS NOT NULL AND InscClaimAmtReimbursed IS NOT NULL),
e AS (SELECT *, avg(charge) OVER (PARTITION BY DiagnosisGroupCode) AS usual FROM k)
SELECT Provider, count(*) AS claims, sum(charge) AS actual_charge, sum(usual) AS expected_charge,
       CASE WHEN sum(usual) > 0 THEN sum(charge) / sum(usual) END AS cost_index
FROM e GROUP BY Provider
