WITH c AS (SELECT BeneID, Provider, concat_ws('|', coalesce(ClmDiagnosisCode_1, ''), coalesce(ClmDiagnosisCode_2, ''), coalesce(ClmDiagnosisCode_3, ''), coalesce(ClmDiagnosisCode_4, ''), coalesce(ClmDiagnosisCode_5, ''), coalesce(ClmDiagnosisCode_6, ''), coalesce(ClmDiagnosisCode_7, ''), coalesce(ClmDiagnosisCode_8, ''), coalesce(ClmDiagnosisCode_9, ''), coalesce(ClmDiagnosisCode_10, ''), coalesce(ClmProcedureCode_1, ''), coalesce(ClmProcedureCode_2, ''), coalesce(ClmProcedureCode_3, ''), coalesce(ClmProcedureCode_4, ''), coalesce(ClmProcedureCode_5, ''), coalesce(ClmProcedureCode_6, ''), coalesce(ClmAdmitDiagnosisCode, '')) AS code_key, ClaimID, min(received_at) AS first_seen
           FROM outpatient_claims GROUP BY ALL)
SELECT BeneID, Provider, code_key, count(*) AS claims, list_sort(list(first_seen))[2] AS first_alert_at
FROM c GROUP BY ALL HAVING count(*) >= 2
