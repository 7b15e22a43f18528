WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), g AS (
    SELECT BeneID, Provider, count(*) AS n, sum(coalesce(InscClaimAmtReimbursed, 0)) AS paid FROM cur WHERE split = 'train'
    GROUP BY BeneID, Provider, ClmAdmitDiagnosisCode, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4,
             ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10,
             ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6
), p AS (
    SELECT Provider, PotentialFraud = 'Yes' AS fraud, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS d, sum(CASE WHEN n > 1 THEN paid ELSE 0 END) AS amount
    FROM g JOIN provider_labels USING (Provider) WHERE PotentialFraud IN ('Yes', 'No') GROUP BY ALL
), s AS (
    SELECT c.d::BIGINT AS cutoff, count(*) AS flagged, count(*) FILTER (fraud) AS caught,
           sum(CASE WHEN fraud THEN amount ELSE 0 END) - 160 * count(*) AS net_recovery
    FROM (SELECT DISTINCT d FROM p) c JOIN p ON p.d >= c.d GROUP BY c.d
)
SELECT cutoff, flagged, caught, net_recovery, row_number() OVER (ORDER BY net_recovery DESC, cutoff DESC) = 1 AS best FROM s
