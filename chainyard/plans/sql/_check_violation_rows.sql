-- Rows of value-rule violations over the load candidates.
SELECT table_name, rule, row_key FROM (
SELECT 'vendor' AS table_name, 'check:defect_rate' AS rule, coalesce(vendor_id, '') AS row_key, NOT (defect_rate BETWEEN 0 AND 1) AS bad FROM c_vendor
UNION ALL SELECT 'vendor', 'check:lead_time_days', coalesce(vendor_id, ''), NOT (lead_time_days >= 0) FROM c_vendor
UNION ALL SELECT 'vendor', 'check:quality_score', coalesce(vendor_id, ''), NOT (quality_score BETWEEN 0 AND 5) FROM c_vendor
UNION ALL SELECT 'purchase_order', 'check:po_qty', coalesce(po_id, ''), NOT (po_qty > 0) FROM c_purchase_order
UNION ALL SELECT 'purchase_order', 'check:actual_receipt_qty', coalesce(po_id, ''), NOT (actual_receipt_qty >= 0) FROM c_purchase_order
UNION ALL SELECT 'purchase_order', 'check:manufacturing_costs', coalesce(po_id, ''), NOT (manufacturing_costs >= 0) FROM c_purchase_order
UNION ALL SELECT 'purchase_order', 'check:inspection_results', coalesce(po_id, ''), NOT (inspection_results IN ('pass', 'fail', 'pending')) FROM c_purchase_order
UNION ALL SELECT 'purchase_order', 'check:promised_delivery_date', coalesce(po_id, ''), NOT (promised_delivery_date >= po_date) FROM c_purchase_order
UNION ALL SELECT 'inventory', 'check:stock_available', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, ''), NOT (stock_available >= 0) FROM c_inventory
UNION ALL SELECT 'inventory', 'check:on_hand_qty', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, ''), NOT (on_hand_qty >= 0) FROM c_inventory
UNION ALL SELECT 'inventory', 'check:in_transit_qty', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, ''), NOT (in_transit_qty >= 0) FROM c_inventory
UNION ALL SELECT 'inventory', 'check:reorder_point', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, ''), NOT (reorder_point >= 0) FROM c_inventory
UNION ALL SELECT 'inventory', 'check:safety_stock', coalesce(warehouse_id, '') || '|' || coalesce(sku_id, ''), NOT (safety_stock >= 0) FROM c_inventory
UNION ALL SELECT 'shipment', 'check:origin_lat', coalesce(shipment_id, ''), NOT (origin_lat BETWEEN -90 AND 90) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:origin_lng', coalesce(shipment_id, ''), NOT (origin_lng BETWEEN -180 AND 180) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:destination_lat', coalesce(shipment_id, ''), NOT (destination_lat BETWEEN -90 AND 90) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:destination_lng', coalesce(shipment_id, ''), NOT (destination_lng BETWEEN -180 AND 180) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:status', coalesce(shipment_id, ''), NOT (status IN ('pending', 'in_transit', 'delivered', 'delayed', 'cancelled')) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:actual_delivery_date', coalesce(shipment_id, ''), NOT (actual_delivery_date >= event_timestamp) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:delay_hours', coalesce(shipment_id, ''), NOT (delay_hours >= 0) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:shipping_time_days', coalesce(shipment_id, ''), NOT (shipping_time_days >= 0) FROM c_shipment
UNION ALL SELECT 'shipment', 'check:shipping_cost', coalesce(shipment_id, ''), NOT (shipping_cost >= 0) FROM c_shipment
UNION ALL SELECT 'demand', 'check:price', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, ''), NOT (price >= 0) FROM c_demand
UNION ALL SELECT 'demand', 'check:discount_percent', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, ''), NOT (discount_percent BETWEEN 0 AND 100) FROM c_demand
UNION ALL SELECT 'demand', 'check:competitor_price', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, ''), NOT (competitor_price >= 0) FROM c_demand
UNION ALL SELECT 'demand', 'check:web_traffic', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, ''), NOT (web_traffic >= 0) FROM c_demand
UNION ALL SELECT 'demand', 'check:units_sold', coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, ''), NOT (units_sold >= 0) FROM c_demand
) AS v WHERE bad
