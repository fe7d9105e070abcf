-- Key values held by two or more rows of each extract.
WITH products AS (SELECT DISTINCT sku_id, product_type FROM aug_feed),
warehouses AS (SELECT DISTINCT warehouse_id, location FROM aug_feed),
vendors AS (SELECT DISTINCT vendor_id, supplier_name, defect_rate, lead_time_days FROM aug_feed),
triples AS (SELECT DISTINCT po_id, inspection_results, manufacturing_costs FROM aug_feed),
pos AS (SELECT p.po_id FROM po_feed p LEFT JOIN triples t ON p.po_id IS NOT DISTINCT FROM t.po_id),
inventory AS (SELECT DISTINCT warehouse_id, sku_id, stock_available, on_hand_qty, in_transit_qty, reorder_point, safety_stock FROM aug_feed),
shipments AS (SELECT shipment_id FROM aug_feed WHERE order_id IS NOT NULL),
demand AS (SELECT DISTINCT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold FROM aug_feed)
SELECT 'product' AS table_name, coalesce(sku_id, '') AS row_key, count(*) - 1 AS extra_rows FROM products GROUP BY sku_id HAVING count(*) > 1
UNION ALL SELECT 'warehouse', coalesce(warehouse_id, ''), count(*) - 1 FROM warehouses GROUP BY warehouse_id HAVING count(*) > 1
UNION ALL SELECT 'vendor', coalesce(vendor_id, ''), count(*) - 1 FROM vendors GROUP BY vendor_id HAVING count(*) > 1
UNION ALL SELECT 'purchase_order', coalesce(po_id, ''), count(*) - 1 FROM pos GROUP BY po_id HAVING count(*) > 1
UNION ALL SELECT 'inventory', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, ''), count(*) - 1 FROM inventory GROUP BY warehouse_id, sku_id HAVING count(*) > 1
UNION ALL SELECT 'shipment', coalesce(shipment_id, ''), count(*) - 1 FROM shipments GROUP BY shipment_id HAVING count(*) > 1
UNION ALL SELECT 'demand', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, ''), count(*) - 1 FROM demand GROUP BY date, sku_id HAVING count(*) > 1
