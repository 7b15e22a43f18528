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
t AS (SELECT l.PotentialFraud, (c.ClaimEndDt - c.ClaimStartDt)::DOUBLE AS x
      FROM cur c JOIN lab l USING (Provider) WHERE c.split = 'train' AND c.PatientType = 'Inpatient'),
g AS (SELECT PotentialFraud, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM t GROUP BY 1
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
tot AS (SELECT count(*) AS total FROM t),
rng AS (SELECT min(x) - 3 * (SELECT max(h) FROM g) AS lo, max(x) + 3 * (SELECT max(h) FROM g) AS hi FROM t),
grid AS (SELECT p::INT AS point, lo + p * (hi - lo) / 199 AS gx FROM rng, range(200) r(p))
SELECT g.PotentialFraud, grid.point, grid.gx AS x,
       sum(exp(-0.5 * pow((grid.gx - t.x) / g.h, 2)) / sqrt(2 * pi()) / g.h) / (SELECT total FROM tot) AS density
FROM g JOIN t USING (PotentialFraud), grid GROUP BY g.PotentialFraud, grid.point, grid.gx
