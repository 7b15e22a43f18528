WITH t AS (UNPIVOT (SELECT * FROM outpatient_claims) ON COLUMNS(*)::VARCHAR INTO NAME column_name VALUE v),
n AS (SELECT count(*) AS total FROM outpatient_claims),
cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM outpatient_claims))
SELECT c.column_name, (SELECT total FROM n) - count(t.v) AS nulls, 100.0 * ((SELECT total FROM n) - count(t.v)) / (SELECT total FROM n) AS null_percent
FROM cols c LEFT JOIN t USING (column_name) GROUP BY c.column_name HAVING nulls > 0
ORDER BY nulls DESC, column_name
