WITH u AS (
    SELECT Provider, AttendingPhysician, received_at FROM inpatient_claims
    UNION ALL SELECT Provider, AttendingPhysician, received_at FROM outpatient_claims),
p AS (SELECT AttendingPhysician AS Physician, Provider, min(received_at) AS first_seen FROM u
      WHERE AttendingPhysician IS NOT NULL GROUP BY ALL)
SELECT a.Provider AS src, b.Provider AS dst, min(greatest(a.first_seen, b.first_seen)) AS since
FROM p a JOIN p b ON a.Physician = b.Physician AND a.Provider < b.Provider GROUP BY ALL
