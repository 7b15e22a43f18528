WITH i AS (
    SELECT * FROM inpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
o AS (SELECT * FROM outpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
u AS (SELECT 'Inpatient' AS kind, * FROM i UNION ALL BY NAME SELECT 'Outpatient' AS kind, * FROM o),
d AS (SELECT Provider, kind, InscClaimAmtReimbursed + coalesce(DeductibleAmtPaid, 0) AS charge,
             count(*) OVER (PARTITION BY BeneID, Provider,
           ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5,
           ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10,
           ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5,
           ClmProcedureCode_6, ClmAdmitDiagnosisCode) AS same
      FROM u),
p AS (SELECT Provider, CASE WHEN count(DISTINCT kind) = 2 THEN 'Both_Service' ELSE min(kind) END AS Service_Type,
             count(*) AS claims, avg(charge) AS avg_cost, avg((same > 1)::INT) AS duplicate_share
      FROM d GROUP BY Provider)
SELECT *,
       CASE WHEN min(claims) OVER t < max(claims) OVER t
            THEN round((claims - avg(claims) OVER t) / stddev_samp(claims) OVER t, 4) END AS claims_z,
       CASE WHEN min(avg_cost) OVER t < max(avg_cost) OVER t
            THEN round((avg_cost - avg(avg_cost) OVER t) / stddev_samp(avg_cost) OVER t, 4) END AS cost_z,
       CASE WHEN min(duplicate_share) OVER t < max(duplicate_share) OVER t
            THEN round((duplicate_share - avg(duplicate_share) OVER t) / stddev_samp(duplicate_share) OVER t, 4) END AS duplicate_z
FROM p WINDOW t AS (PARTITION BY Service_Type)
