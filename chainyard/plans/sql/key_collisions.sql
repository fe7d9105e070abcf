-- Key values carrying two or more distinct extract rows, with the columns that disagree.
WITH
-- include: _load_candidates
, x_shipment AS (
  SELECT shipment_id, order_id, origin_lat, origin_lng, destination_lat, destination_lng,
         coalesce(status, 'pending') AS status, event_timestamp, estimated_delivery_date,
         actual_delivery_date, delay_hours, shipping_carrier, shipping_time_days, shipping_cost
  FROM aug_feed WHERE order_id IS NOT NULL)
SELECT 'product' AS table_name, coalesce(sku_id, '') AS row_key, count(*) AS variants,
       list_sort(list_filter([CASE WHEN count(DISTINCT product_type) > 1 OR (count(product_type) > 0 AND count(product_type) < count(*)) THEN 'product_type' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM (SELECT DISTINCT sku_id, product_type FROM e_product) GROUP BY sku_id HAVING count(*) > 1
UNION ALL
SELECT 'warehouse' AS table_name, coalesce(warehouse_id, '') AS row_key, count(*) AS variants,
       list_sort(list_filter([CASE WHEN count(DISTINCT location) > 1 OR (count(location) > 0 AND count(location) < count(*)) THEN 'location' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM (SELECT DISTINCT warehouse_id, location FROM e_warehouse) GROUP BY warehouse_id HAVING count(*) > 1
UNION ALL
SELECT 'vendor' AS table_name, coalesce(vendor_id, '') AS row_key, count(*) AS variants,
       list_sort(list_filter([CASE WHEN count(DISTINCT defect_rate) > 1 OR (count(defect_rate) > 0 AND count(defect_rate) < count(*)) THEN 'defect_rate' END, CASE WHEN count(DISTINCT lead_time_days) > 1 OR (count(lead_time_days) > 0 AND count(lead_time_days) < count(*)) THEN 'lead_time_days' END, CASE WHEN count(DISTINCT quality_score) > 1 OR (count(quality_score) > 0 AND count(quality_score) < count(*)) THEN 'quality_score' END, CASE WHEN count(DISTINCT supplier_name) > 1 OR (count(supplier_name) > 0 AND count(supplier_name) < count(*)) THEN 'supplier_name' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM (SELECT DISTINCT vendor_id, supplier_name, defect_rate, lead_time_days, quality_score FROM e_vendor) GROUP BY vendor_id HAVING count(*) > 1
UNION ALL
SELECT 'purchase_order' AS table_name, coalesce(po_id, '') AS row_key, count(*) AS variants,
       list_sort(list_filter([CASE WHEN count(DISTINCT actual_receipt_qty) > 1 OR (count(actual_receipt_qty) > 0 AND count(actual_receipt_qty) < count(*)) THEN 'actual_receipt_qty' END, CASE WHEN count(DISTINCT inspection_results) > 1 OR (count(inspection_results) > 0 AND count(inspection_results) < count(*)) THEN 'inspection_results' END, CASE WHEN count(DISTINCT manufacturing_costs) > 1 OR (count(manufacturing_costs) > 0 AND count(manufacturing_costs) < count(*)) THEN 'manufacturing_costs' END, CASE WHEN count(DISTINCT po_date) > 1 OR (count(po_date) > 0 AND count(po_date) < count(*)) THEN 'po_date' END, CASE WHEN count(DISTINCT po_qty) > 1 OR (count(po_qty) > 0 AND count(po_qty) < count(*)) THEN 'po_qty' END, CASE WHEN count(DISTINCT promised_delivery_date) > 1 OR (count(promised_delivery_date) > 0 AND count(promised_delivery_date) < count(*)) THEN 'promised_delivery_date' END, CASE WHEN count(DISTINCT sku_id) > 1 OR (count(sku_id) > 0 AND count(sku_id) < count(*)) THEN 'sku_id' END, CASE WHEN count(DISTINCT vendor_id) > 1 OR (count(vendor_id) > 0 AND count(vendor_id) < count(*)) THEN 'vendor_id' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM (SELECT DISTINCT po_id, sku_id, vendor_id, po_date, po_qty, promised_delivery_date, actual_receipt_qty, inspection_results, manufacturing_costs FROM e_purchase_order) GROUP BY po_id HAVING count(*) > 1
UNION ALL
SELECT 'inventory' AS table_name, coalesce(warehouse_id, '') || '|' || coalesce(sku_id, '') AS row_key, count(*) AS variants,
       list_sort(list_filter([CASE WHEN count(DISTINCT in_transit_qty) > 1 OR (count(in_transit_qty) > 0 AND count(in_transit_qty) < count(*)) THEN 'in_transit_qty' END, CASE WHEN count(DISTINCT on_hand_qty) > 1 OR (count(on_hand_qty) > 0 AND count(on_hand_qty) < count(*)) THEN 'on_hand_qty' END, CASE WHEN count(DISTINCT reorder_point) > 1 OR (count(reorder_point) > 0 AND count(reorder_point) < count(*)) THEN 'reorder_point' END, CASE WHEN count(DISTINCT safety_stock) > 1 OR (count(safety_stock) > 0 AND count(safety_stock) < count(*)) THEN 'safety_stock' END, CASE WHEN count(DISTINCT stock_available) > 1 OR (count(stock_available) > 0 AND count(stock_available) < count(*)) THEN 'stock_available' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM (SELECT DISTINCT warehouse_id, sku_id, stock_available, on_hand_qty, in_transit_qty, reorder_point, safety_stock FROM e_inventory) GROUP BY warehouse_id, sku_id HAVING count(*) > 1
UNION ALL
SELECT 'shipment' AS table_name, coalesce(shipment_id, '') AS row_key, count(*) AS variants,
       list_sort(list_filter([CASE WHEN count(DISTINCT actual_delivery_date) > 1 OR (count(actual_delivery_date) > 0 AND count(actual_delivery_date) < count(*)) THEN 'actual_delivery_date' END, CASE WHEN count(DISTINCT delay_hours) > 1 OR (count(delay_hours) > 0 AND count(delay_hours) < count(*)) THEN 'delay_hours' END, CASE WHEN count(DISTINCT destination_lat) > 1 OR (count(destination_lat) > 0 AND count(destination_lat) < count(*)) THEN 'destination_lat' END, CASE WHEN count(DISTINCT destination_lng) > 1 OR (count(destination_lng) > 0 AND count(destination_lng) < count(*)) THEN 'destination_lng' END, CASE WHEN count(DISTINCT estimated_delivery_date) > 1 OR (count(estimated_delivery_date) > 0 AND count(estimated_delivery_date) < count(*)) THEN 'estimated_delivery_date' END, CASE WHEN count(DISTINCT event_timestamp) > 1 OR (count(event_timestamp) > 0 AND count(event_timestamp) < count(*)) THEN 'event_timestamp' END, CASE WHEN count(DISTINCT order_id) > 1 OR (count(order_id) > 0 AND count(order_id) < count(*)) THEN 'order_id' END, CASE WHEN count(DISTINCT origin_lat) > 1 OR (count(origin_lat) > 0 AND count(origin_lat) < count(*)) THEN 'origin_lat' END, CASE WHEN count(DISTINCT origin_lng) > 1 OR (count(origin_lng) > 0 AND count(origin_lng) < count(*)) THEN 'origin_lng' END, CASE WHEN count(DISTINCT shipping_carrier) > 1 OR (count(shipping_carrier) > 0 AND count(shipping_carrier) < count(*)) THEN 'shipping_carrier' END, CASE WHEN count(DISTINCT shipping_cost) > 1 OR (count(shipping_cost) > 0 AND count(shipping_cost) < count(*)) THEN 'shipping_cost' END, CASE WHEN count(DISTINCT shipping_time_days) > 1 OR (count(shipping_time_days) > 0 AND count(shipping_time_days) < count(*)) THEN 'shipping_time_days' END, CASE WHEN count(DISTINCT status) > 1 OR (count(status) > 0 AND count(status) < count(*)) THEN 'status' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM (SELECT DISTINCT shipment_id, order_id, origin_lat, origin_lng, destination_lat, destination_lng, status, event_timestamp, estimated_delivery_date, actual_delivery_date, delay_hours, shipping_carrier, shipping_time_days, shipping_cost FROM x_shipment) GROUP BY shipment_id HAVING count(*) > 1
UNION ALL
SELECT 'demand' AS table_name, coalesce(strftime(date, '%Y-%m-%d'), '') || '|' || coalesce(sku_id, '') AS row_key, count(*) AS variants,
       list_sort(list_filter([CASE WHEN count(DISTINCT competitor_price) > 1 OR (count(competitor_price) > 0 AND count(competitor_price) < count(*)) THEN 'competitor_price' END, CASE WHEN count(DISTINCT discount_percent) > 1 OR (count(discount_percent) > 0 AND count(discount_percent) < count(*)) THEN 'discount_percent' END, CASE WHEN count(DISTINCT price) > 1 OR (count(price) > 0 AND count(price) < count(*)) THEN 'price' END, CASE WHEN count(DISTINCT units_sold) > 1 OR (count(units_sold) > 0 AND count(units_sold) < count(*)) THEN 'units_sold' END, CASE WHEN count(DISTINCT web_traffic) > 1 OR (count(web_traffic) > 0 AND count(web_traffic) < count(*)) THEN 'web_traffic' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM (SELECT DISTINCT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold FROM e_demand) GROUP BY date, sku_id HAVING count(*) > 1
