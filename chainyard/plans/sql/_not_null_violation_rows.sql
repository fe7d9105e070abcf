-- Rows of not-NULL violations over the load candidates.
SELECT 'product' AS table_name, 'not_null:product_type' AS rule, coalesce(sku_id, '') AS row_key FROM c_product WHERE product_type IS NULL
UNION ALL SELECT 'warehouse', 'not_null:location', coalesce(warehouse_id, '') FROM c_warehouse WHERE location IS NULL
UNION ALL SELECT 'vendor', 'not_null:supplier_name', coalesce(vendor_id, '') FROM c_vendor WHERE supplier_name IS NULL
UNION ALL SELECT 'purchase_order', 'not_null:sku_id', coalesce(po_id, '') FROM c_purchase_order WHERE sku_id IS NULL
UNION ALL SELECT 'purchase_order', 'not_null:vendor_id', coalesce(po_id, '') FROM c_purchase_order WHERE vendor_id IS NULL
UNION ALL SELECT 'purchase_order', 'not_null:po_date', coalesce(po_id, '') FROM c_purchase_order WHERE po_date IS NULL
UNION ALL SELECT 'purchase_order', 'not_null:po_qty', coalesce(po_id, '') FROM c_purchase_order WHERE po_qty IS NULL
UNION ALL SELECT 'purchase_order', 'not_null:promised_delivery_date', coalesce(po_id, '') FROM c_purchase_order WHERE promised_delivery_date IS NULL
UNION ALL SELECT 'inventory', 'not_null:warehouse_id', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE warehouse_id IS NULL
UNION ALL SELECT 'inventory', 'not_null:sku_id', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE sku_id IS NULL
UNION ALL SELECT 'inventory', 'not_null:stock_available', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE stock_available IS NULL
UNION ALL SELECT 'inventory', 'not_null:on_hand_qty', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE on_hand_qty IS NULL
UNION ALL SELECT 'inventory', 'not_null:in_transit_qty', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE in_transit_qty IS NULL
UNION ALL SELECT 'inventory', 'not_null:reorder_point', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE reorder_point IS NULL
UNION ALL SELECT 'inventory', 'not_null:safety_stock', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') FROM c_inventory WHERE safety_stock IS NULL
UNION ALL SELECT 'shipment', 'not_null:order_id', coalesce(shipment_id, '') FROM c_shipment WHERE order_id IS NULL
UNION ALL SELECT 'shipment', 'not_null:status', coalesce(shipment_id, '') FROM c_shipment WHERE status IS NULL
UNION ALL SELECT 'shipment', 'not_null:event_timestamp', coalesce(shipment_id, '') FROM c_shipment WHERE event_timestamp IS NULL
UNION ALL SELECT 'shipment', 'not_null:shipping_carrier', coalesce(shipment_id, '') FROM c_shipment WHERE shipping_carrier IS NULL
UNION ALL SELECT 'demand', 'not_null:date', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, '') FROM c_demand WHERE date IS NULL
UNION ALL SELECT 'demand', 'not_null:sku_id', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, '') FROM c_demand WHERE sku_id IS NULL
