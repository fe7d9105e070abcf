-- Breaking candidate rows per table and rule, over keys, required columns and value rules.
WITH
-- include: _load_candidates
, kv AS (
-- include: _key_violation_rows
), nn AS (
-- include: _not_null_violation_rows
), ck AS (
-- include: _check_violation_rows
)
SELECT table_name, rule, count(*) AS violations
FROM (SELECT * FROM kv UNION ALL SELECT * FROM nn UNION ALL SELECT * FROM ck)
GROUP BY table_name, rule
