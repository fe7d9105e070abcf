-- First inventory reading per (warehouse, SKU) at or below its reorder point.
WITH readings AS (
  SELECT warehouse_id, sku_id, stock_available, on_hand_qty, in_transit_qty, reorder_point, safety_stock,
         min(feed_row) AS ord
  FROM aug_feed GROUP BY ALL
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY ord) AS rn FROM readings)
  WHERE rn = 1
)
SELECT warehouse_id, sku_id, stock_available, reorder_point, safety_stock,
       reorder_point - stock_available AS shortfall, stock_available < safety_stock AS below_safety
FROM kept WHERE stock_available <= reorder_point
