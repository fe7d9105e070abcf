-- Rows of each of the seven extracts.
extract_counts AS (
  SELECT 'products' AS extract, (SELECT count(*) FROM (SELECT DISTINCT sku_id, product_type FROM aug_feed)) AS n
  UNION ALL SELECT 'warehouses', (SELECT count(*) FROM (SELECT DISTINCT warehouse_id, location FROM aug_feed))
  UNION ALL SELECT 'vendors', (SELECT count(*) FROM (SELECT DISTINCT vendor_id, supplier_name, defect_rate, lead_time_days FROM aug_feed))
  UNION ALL SELECT 'purchase_orders', (SELECT count(*) FROM po_feed p LEFT JOIN (SELECT DISTINCT po_id, inspection_results, manufacturing_costs FROM aug_feed) t ON p.po_id IS NOT DISTINCT FROM t.po_id)
  UNION ALL SELECT 'inventory', (SELECT count(*) FROM (SELECT DISTINCT warehouse_id, sku_id, stock_available, on_hand_qty, in_transit_qty, reorder_point, safety_stock FROM aug_feed))
  UNION ALL SELECT 'shipments', (SELECT count(*) FROM aug_feed WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'demand', (SELECT count(*) FROM (SELECT DISTINCT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold FROM aug_feed))
)
