-- First row (smallest feed_row) of each shipment that names an order; NULL status as 'pending'.
SELECT shipment_id, order_id, coalesce(status, 'pending') AS status, event_timestamp, feed_row
FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY feed_row) AS rn
      FROM aug_feed WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL)
WHERE rn = 1
