WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
), pairs AS (SELECT DISTINCT AttendingPhysician AS Physician, Provider FROM cur WHERE AttendingPhysician IS NOT NULL),
edges AS (
    SELECT a.Provider AS src, b.Provider AS dst, count(*) AS shared_physicians
    FROM pairs a JOIN pairs b ON a.Physician = b.Physician AND a.Provider < b.Provider
    GROUP BY ALL
),
dir AS (SELECT src AS Provider, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges),
deg AS (SELECT Provider, count(*) AS degree FROM dir GROUP BY Provider),
t AS (SELECT unnest([0, 1, 5, 10]) AS min_degree),
p AS (SELECT l.PotentialFraud, coalesce(deg.degree, 0) AS degree FROM lab l LEFT JOIN deg USING (Provider))
SELECT t.min_degree::INT AS min_degree, count(p.degree)::BIGINT AS providers,
       count(*) FILTER (p.PotentialFraud = 1)::BIGINT AS fraudulent,
       count(*) FILTER (p.PotentialFraud = 1) / nullif(count(p.degree), 0) AS fraud_fraction
FROM t LEFT JOIN p ON p.degree >= t.min_degree GROUP BY t.min_degree
