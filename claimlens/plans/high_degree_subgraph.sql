WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), pairs AS (SELECT DISTINCT AttendingPhysician AS Physician, Provider FROM cur WHERE AttendingPhysician IS NOT NULL),
edges AS (
    SELECT a.Provider AS src, b.Provider AS dst, count(*) AS shared_physicians
    FROM pairs a JOIN pairs b ON a.Physician = b.Physician AND a.Provider < b.Provider
    GROUP BY ALL
),
dir AS (SELECT src AS Provider, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges),
deg AS (SELECT Provider, count(*) AS degree FROM dir GROUP BY Provider),
hi AS (SELECT * FROM deg WHERE degree > 6)
SELECT 'node' AS kind, hi.Provider AS src, NULL::VARCHAR AS dst, hi.degree::BIGINT AS degree,
       CASE l.PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END::INT AS label
FROM hi LEFT JOIN provider_labels l USING (Provider)
UNION ALL
SELECT 'edge', e.src, e.dst, NULL, NULL FROM edges e
WHERE e.src IN (SELECT Provider FROM hi) AND e.dst IN (SELECT Provider FROM hi)
