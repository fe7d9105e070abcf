-- The seven extracts with their feed order (o1, o2), and the load candidates (c_*):
-- first row per key, dates cut, shipments without a kept PO dropped.
e_product AS (SELECT sku_id, product_type, min(feed_row) AS o1, 0 AS o2 FROM aug_feed GROUP BY ALL),
e_warehouse AS (SELECT warehouse_id, location, min(feed_row) AS o1, 0 AS o2 FROM aug_feed GROUP BY ALL),
e_vendor AS (
  SELECT vendor_id, supplier_name, defect_rate, lead_time_days, CAST(4.5 AS DOUBLE) AS quality_score,
         min(feed_row) AS o1, 0 AS o2
  FROM aug_feed GROUP BY vendor_id, supplier_name, defect_rate, lead_time_days),
po_triples AS (SELECT po_id, inspection_results, manufacturing_costs, min(feed_row) AS o2 FROM aug_feed GROUP BY ALL),
e_purchase_order AS (
  SELECT p.po_id, p.sku_id, p.vendor_id, p.po_date, p.po_qty, p.promised_delivery_date,
         p.po_qty AS actual_receipt_qty, t.inspection_results, t.manufacturing_costs,
         p.feed_row AS o1, coalesce(t.o2, -1) AS o2
  FROM po_feed p LEFT JOIN po_triples t ON p.po_id IS NOT DISTINCT FROM t.po_id),
e_inventory AS (
  SELECT warehouse_id, sku_id, stock_available, on_hand_qty, in_transit_qty, reorder_point, safety_stock,
         min(feed_row) AS o1, 0 AS o2
  FROM aug_feed GROUP BY ALL),
e_shipment AS (
  SELECT shipment_id, order_id, origin_lat, origin_lng, destination_lat, destination_lng,
         coalesce(status, 'pending') AS status, CAST(event_timestamp AS DATE) AS event_timestamp,
         estimated_delivery_date, actual_delivery_date, delay_hours, shipping_carrier, shipping_time_days,
         shipping_cost, feed_row AS o1, 0 AS o2
  FROM aug_feed WHERE order_id IS NOT NULL),
e_demand AS (
  SELECT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold,
         min(feed_row) AS o1, 0 AS o2
  FROM aug_feed GROUP BY ALL),
c_product AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY o1, o2) AS rn FROM e_product) WHERE rn = 1),
c_warehouse AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY o1, o2) AS rn FROM e_warehouse) WHERE rn = 1),
c_vendor AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY o1, o2) AS rn FROM e_vendor) WHERE rn = 1),
c_purchase_order AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY o1, o2) AS rn FROM e_purchase_order) WHERE rn = 1),
c_inventory AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY o1, o2) AS rn FROM e_inventory) WHERE rn = 1),
f_shipment AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY o1, o2) AS rn FROM e_shipment) WHERE rn = 1),
c_shipment AS (SELECT * FROM f_shipment WHERE order_id IN (SELECT po_id FROM c_purchase_order WHERE po_id IS NOT NULL)),
c_demand AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY date, sku_id ORDER BY o1, o2) AS rn FROM e_demand) WHERE rn = 1),
k_product AS (SELECT sku_id FROM c_product WHERE sku_id IS NOT NULL),
k_warehouse AS (SELECT warehouse_id FROM c_warehouse WHERE warehouse_id IS NOT NULL),
k_vendor AS (SELECT vendor_id FROM c_vendor WHERE vendor_id IS NOT NULL),
k_purchase_order AS (SELECT po_id FROM c_purchase_order WHERE po_id IS NOT NULL)
