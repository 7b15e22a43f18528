WITH cur AS (
    SELECT * FROM (SELECT 'Inpatient' AS PatientType, * FROM inpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
    UNION ALL BY NAME
    SELECT * FROM (SELECT 'Outpatient' AS PatientType, * FROM outpatient_claims
                   QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
), lab AS (
    SELECT Provider, CASE PotentialFraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS PotentialFraud
    FROM provider_labels WHERE PotentialFraud IN ('Yes', 'No')
),
p AS (SELECT Provider, CASE WHEN count(*) FILTER (PatientType = 'Outpatient') = 0 THEN 'Inpatient'
                            WHEN count(*) FILTER (PatientType = 'Inpatient') = 0 THEN 'Outpatient' ELSE 'Both' END AS Service_Type
      FROM cur WHERE split = 'train' GROUP BY Provider)
SELECT Service_Type, PotentialFraud, count(*) AS providers FROM p JOIN lab USING (Provider) GROUP BY ALL
