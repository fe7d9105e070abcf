-- First row per shipment (feed order) whose order is not a po_id kept by the purchase-order load.
WITH kept_pos AS (SELECT DISTINCT po_id FROM po_feed WHERE po_id IS NOT NULL),
first_rows AS (
  SELECT * FROM (SELECT shipment_id, order_id, feed_row,
                        row_number() OVER (PARTITION BY shipment_id ORDER BY feed_row) AS rn
                 FROM aug_feed WHERE order_id IS NOT NULL) WHERE rn = 1
)
SELECT shipment_id, order_id, feed_row FROM first_rows f
WHERE NOT EXISTS (SELECT 1 FROM kept_pos k WHERE k.po_id = f.order_id)
