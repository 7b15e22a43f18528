WITH i AS (
    SELECT * FROM inpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
o AS (SELECT * FROM outpatient_claims QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1),
c AS (SELECT 'Inpatient' AS PatientType, ClaimID, BeneID, Provider, split, ClaimStartDt, AdmissionDt AS b, DischargeDt AS e FROM i
      UNION ALL
      SELECT 'Outpatient', ClaimID, BeneID, Provider, split, ClaimStartDt, ClaimStartDt, ClaimEndDt FROM o),
n AS (SELECT c.PatientType, c.ClaimID, count(*) AS n
      FROM c JOIN c s ON s.PatientType = 'Inpatient' AND s.BeneID = c.BeneID AND s.Provider <> c.Provider
           AND s.b <= s.e AND c.b <= c.e AND s.b < c.e AND s.e > c.b
      GROUP BY ALL),
d AS (SELECT BeneID, split, min(CASE WHEN regexp_full_match(DOD, '\d{4}-\d{2}-\d{2}') THEN try_cast(DOD AS DATE) END) AS died
      FROM beneficiaries GROUP BY ALL),
r AS (SELECT c.PatientType, c.ClaimID, c.BeneID, c.Provider, coalesce(c.ClaimStartDt > d.died, false) AS after_death,
             coalesce(n.n, 0) AS conflicting_stays
      FROM c LEFT JOIN d USING (BeneID, split) LEFT JOIN n ON n.PatientType = c.PatientType AND n.ClaimID = c.ClaimID)
SELECT * FROM r WHERE after_death OR conflicting_stays > 0
