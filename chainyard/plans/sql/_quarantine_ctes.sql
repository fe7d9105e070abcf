-- Load candidates, loaded rows per table (l_*), orphans, broken rules and duplicates of a quarantining load.
-- include: _load_candidates
, nn AS (
-- include: _not_null_violation_rows
), ck AS (
-- include: _check_violation_rows
), rules AS (SELECT * FROM nn UNION ALL SELECT * FROM ck),
l_product AS (
  SELECT * FROM c_product WHERE coalesce(sku_id, '') NOT IN (SELECT row_key FROM rules WHERE table_name = 'product')),
l_warehouse AS (
  SELECT * FROM c_warehouse WHERE coalesce(warehouse_id, '') NOT IN (SELECT row_key FROM rules WHERE table_name = 'warehouse')),
l_vendor AS (
  SELECT * FROM c_vendor WHERE coalesce(vendor_id, '') NOT IN (SELECT row_key FROM rules WHERE table_name = 'vendor')),
po_fk AS (
  SELECT 'purchase_order' AS table_name, 'foreign_key:sku_id' AS rule, coalesce(po_id, '') AS row_key FROM c_purchase_order
  WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM l_product WHERE sku_id IS NOT NULL)
  UNION ALL
  SELECT 'purchase_order', 'foreign_key:vendor_id', coalesce(po_id, '') FROM c_purchase_order
  WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM l_vendor WHERE vendor_id IS NOT NULL)),
l_purchase_order AS (
  SELECT * FROM c_purchase_order WHERE coalesce(po_id, '') NOT IN (
    SELECT row_key FROM rules WHERE table_name = 'purchase_order' UNION ALL SELECT row_key FROM po_fk)),
orphans AS (
  SELECT * FROM f_shipment WHERE order_id NOT IN (SELECT po_id FROM l_purchase_order WHERE po_id IS NOT NULL)),
other_fk AS (
  SELECT 'inventory' AS table_name, 'foreign_key:warehouse_id' AS rule,
         coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') AS row_key FROM c_inventory
  WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM l_warehouse WHERE warehouse_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory', 'foreign_key:sku_id', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory
  WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM l_product WHERE sku_id IS NOT NULL)
  UNION ALL
  SELECT 'demand', 'foreign_key:sku_id', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, '') FROM c_demand
  WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM l_product WHERE sku_id IS NOT NULL)),
broken AS (
  SELECT * FROM rules
  WHERE NOT (table_name = 'shipment' AND row_key IN (SELECT coalesce(shipment_id, '') FROM orphans))
  UNION ALL SELECT * FROM po_fk
  UNION ALL SELECT * FROM other_fk),
duplicates AS (
  SELECT 'product' AS table_name, coalesce(sku_id, '') AS row_key FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY o1, o2) AS rn FROM e_product) WHERE rn > 1
  UNION ALL SELECT 'warehouse', coalesce(warehouse_id, '') FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY o1, o2) AS rn FROM e_warehouse) WHERE rn > 1
  UNION ALL SELECT 'vendor', coalesce(vendor_id, '') FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY o1, o2) AS rn FROM e_vendor) WHERE rn > 1
  UNION ALL SELECT 'purchase_order', coalesce(po_id, '') FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY o1, o2) AS rn FROM e_purchase_order) WHERE rn > 1
  UNION ALL SELECT 'inventory', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY o1, o2) AS rn FROM e_inventory) WHERE rn > 1
  UNION ALL SELECT 'shipment', coalesce(shipment_id, '') FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY o1, o2) AS rn FROM e_shipment) WHERE rn > 1
  UNION ALL SELECT 'demand', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, '') FROM (SELECT *, row_number() OVER (PARTITION BY date, sku_id ORDER BY o1, o2) AS rn FROM e_demand) WHERE rn > 1)
