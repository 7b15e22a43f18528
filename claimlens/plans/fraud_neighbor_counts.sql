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
fraud AS (SELECT Provider FROM provider_labels WHERE PotentialFraud = 'Yes')
SELECT d.Provider, count(f.Provider) AS FraudNeighbor_Count, (count(f.Provider) > 0)::INT AS isFraudConnected
FROM dir d LEFT JOIN fraud f ON f.Provider = d.neighbor GROUP BY d.Provider
