-- Rows of key violations over the load candidates.
SELECT 'product' AS table_name, 'primary_key' AS rule, coalesce(sku_id, '') AS row_key FROM c_product GROUP BY sku_id HAVING count(*) > 1
UNION ALL SELECT 'warehouse', 'primary_key', coalesce(warehouse_id, '') FROM c_warehouse GROUP BY warehouse_id HAVING count(*) > 1
UNION ALL SELECT 'vendor', 'primary_key', coalesce(vendor_id, '') FROM c_vendor GROUP BY vendor_id HAVING count(*) > 1
UNION ALL SELECT 'purchase_order', 'primary_key', coalesce(po_id, '') FROM c_purchase_order GROUP BY po_id HAVING count(*) > 1
UNION ALL SELECT 'inventory', 'primary_key', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory GROUP BY warehouse_id, sku_id HAVING count(*) > 1
UNION ALL SELECT 'shipment', 'primary_key', coalesce(shipment_id, '') FROM c_shipment GROUP BY shipment_id HAVING count(*) > 1
UNION ALL SELECT 'demand', 'primary_key', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, '') FROM c_demand GROUP BY date, sku_id HAVING count(*) > 1
UNION ALL SELECT 'purchase_order', 'foreign_key:sku_id', coalesce(po_id, '') FROM c_purchase_order WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM k_product)
UNION ALL SELECT 'purchase_order', 'foreign_key:vendor_id', coalesce(po_id, '') FROM c_purchase_order WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM k_vendor)
UNION ALL SELECT 'inventory', 'foreign_key:warehouse_id', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM k_warehouse)
UNION ALL SELECT 'inventory', 'foreign_key:sku_id', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM k_product)
UNION ALL SELECT 'shipment', 'foreign_key:order_id', coalesce(shipment_id, '') FROM c_shipment WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT po_id FROM k_purchase_order)
UNION ALL SELECT 'demand', 'foreign_key:sku_id', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, '') FROM c_demand WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM k_product)
