WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
), tc AS (SELECT * FROM cur WHERE split = 'train' AND Provider IN (SELECT Provider FROM lab)),
p AS (SELECT Provider, count(*) FILTER (PatientType = 'Inpatient') AS i, count(*) FILTER (PatientType = 'Outpatient') AS o
      FROM tc GROUP BY Provider),
s AS (SELECT *, CASE WHEN o = 0 THEN 'Inpatient' WHEN i = 0 THEN 'Outpatient' ELSE 'Both_Service' END AS Service_Type FROM p)
SELECT Provider, Service_Type, (Service_Type = 'Both_Service')::INT AS Both_Service, (Service_Type = 'Inpatient')::INT AS Inpatient,
       (Service_Type = 'Outpatient')::INT AS Outpatient, i::BIGINT AS Inpatient_Count, o::BIGINT AS Outpatient_Count,
       round_even(i / (i + o) * 100, 0) / 100 AS Norm_Inpatient_Count, round_even(o / (i + o) * 100, 0) / 100 AS Norm_Outpatient_Count
FROM s
