-- Deleting vendor 'V0' from a warehouse of rule-passing rows removes its purchase orders and their shipments.
WITH
-- include: _quarantine_ctes
, l_shipment AS (
  SELECT * FROM f_shipment
  WHERE order_id IN (SELECT po_id FROM l_purchase_order WHERE po_id IS NOT NULL)
    AND coalesce(shipment_id, '') NOT IN (SELECT row_key FROM broken WHERE table_name = 'shipment')),
gone_vendor AS (SELECT vendor_id FROM l_vendor WHERE vendor_id = 'V0'),
gone_po AS (SELECT po_id FROM l_purchase_order WHERE vendor_id IN (SELECT vendor_id FROM gone_vendor)),
gone_shipment AS (SELECT shipment_id FROM l_shipment WHERE order_id IN (SELECT po_id FROM gone_po))
SELECT 'product' AS table_name, CAST(0 AS BIGINT) AS rows_removed
UNION ALL SELECT 'warehouse', 0
UNION ALL SELECT 'vendor', (SELECT count(*) FROM gone_vendor)
UNION ALL SELECT 'purchase_order', (SELECT count(*) FROM gone_po)
UNION ALL SELECT 'inventory', 0
UNION ALL SELECT 'shipment', (SELECT count(*) FROM gone_shipment)
UNION ALL SELECT 'demand', 0
