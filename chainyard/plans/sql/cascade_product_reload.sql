-- Reloading product from its own rows empties every table that depends on products.
WITH
-- include: _quarantine_ctes
,
-- include: _extract_counts
, q AS (
-- include: _quarantine_rows
), names AS (
  SELECT * FROM (VALUES ('products', 'product'), ('warehouses', 'warehouse'), ('vendors', 'vendor'),
                        ('purchase_orders', 'purchase_order'), ('inventory', 'inventory'),
                        ('shipments', 'shipment'), ('demand', 'demand')) AS t(extract, table_name)
), loaded AS (
  SELECT n.table_name, e.n - (SELECT count(*) FROM q WHERE q.table_name = n.table_name) AS row_count
  FROM names n JOIN extract_counts e ON e.extract = n.extract
)
SELECT table_name, CAST(row_count AS BIGINT) AS rows_before,
       CAST(CASE WHEN table_name IN ('purchase_order', 'shipment', 'inventory', 'demand') THEN 0 ELSE row_count END AS BIGINT) AS rows_after
FROM loaded
