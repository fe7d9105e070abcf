-- Pairs whose latest reading (greatest event time, ties by feed_row) is at or below the reorder point.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY event_timestamp DESC, feed_row DESC) AS rn
    FROM aug_feed
    WHERE warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND stock_available IS NOT NULL AND reorder_point IS NOT NULL) WHERE rn = 1
)
SELECT warehouse_id, sku_id, stock_available, reorder_point, safety_stock, event_timestamp,
       stock_available < safety_stock AS below_safety
FROM latest WHERE stock_available <= reorder_point
