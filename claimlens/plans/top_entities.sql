WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), t AS (SELECT * FROM cur WHERE split = 'train' AND PatientType = 'Outpatient'),
f AS (SELECT 'physician' AS entity, AttendingPhysician AS id, count(*) AS claims FROM t WHERE AttendingPhysician IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'patient', BeneID, count(*) FROM t GROUP BY 2
      UNION ALL SELECT 'provider', Provider, count(*) FROM t GROUP BY 2),
r AS (SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY claims DESC, id)::INT AS rank, id, claims FROM f)
SELECT * FROM r WHERE rank <= CASE WHEN entity = 'provider' THEN 10 ELSE 20 END
