WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), t AS (SELECT * FROM cur WHERE split = 'train'),
s AS (SELECT PatientType AS scope, AttendingPhysician, BeneID, Provider FROM t UNION ALL SELECT 'All', AttendingPhysician, BeneID, Provider FROM t)
SELECT scope, count(DISTINCT AttendingPhysician) AS physicians,
       count(DISTINCT AttendingPhysician) + max((AttendingPhysician IS NULL)::INT) AS physicians_with_missing,
       count(DISTINCT BeneID) AS patients, count(DISTINCT Provider) AS providers
FROM s GROUP BY scope
