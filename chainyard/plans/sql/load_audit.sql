-- Dry run of the seven loads: rows read, duplicates, orphans, loadable rows and rows breaking a rule.
WITH
-- include: _load_candidates
, nn AS (
-- include: _not_null_violation_rows
), ck AS (
-- include: _check_violation_rows
), fk AS (
-- include: _key_violation_rows
), bad AS (
  SELECT table_name, count(DISTINCT row_key) AS rows_invalid
  FROM (SELECT * FROM nn UNION ALL SELECT * FROM ck UNION ALL SELECT * FROM fk WHERE rule LIKE 'foreign_key:%')
  GROUP BY table_name
), counts AS (
  SELECT 'product' AS table_name, (SELECT count(*) FROM e_product) AS rows_read, (SELECT count(*) FROM c_product) AS kept, 0 AS orphans
  UNION ALL SELECT 'warehouse', (SELECT count(*) FROM e_warehouse), (SELECT count(*) FROM c_warehouse), 0
  UNION ALL SELECT 'vendor', (SELECT count(*) FROM e_vendor), (SELECT count(*) FROM c_vendor), 0
  UNION ALL SELECT 'purchase_order', (SELECT count(*) FROM e_purchase_order), (SELECT count(*) FROM c_purchase_order), 0
  UNION ALL SELECT 'inventory', (SELECT count(*) FROM e_inventory), (SELECT count(*) FROM c_inventory), 0
  UNION ALL SELECT 'shipment', (SELECT count(*) FROM e_shipment), (SELECT count(*) FROM f_shipment),
                   (SELECT count(*) FROM f_shipment) - (SELECT count(*) FROM c_shipment)
  UNION ALL SELECT 'demand', (SELECT count(*) FROM e_demand), (SELECT count(*) FROM c_demand), 0
)
SELECT c.table_name, c.rows_read, c.rows_read - c.kept AS duplicates_dropped, CAST(c.orphans AS BIGINT) AS orphans_dropped,
       c.kept - c.orphans AS rows_loadable, coalesce(b.rows_invalid, 0) AS rows_invalid
FROM counts c LEFT JOIN bad b ON c.table_name = b.table_name
