WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), t AS (SELECT * FROM cur WHERE split = 'train' AND PatientType = 'Outpatient'),
e AS (SELECT 'physician' AS entity, AttendingPhysician AS v, count(DISTINCT Provider) AS p FROM t WHERE AttendingPhysician IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'patient', BeneID, count(DISTINCT Provider) FROM t GROUP BY 2)
SELECT entity, count(*) AS entities, count(*) FILTER (p >= 2) AS multi, count(*) FILTER (p >= 2) / count(*) AS multi_share
FROM e GROUP BY entity
