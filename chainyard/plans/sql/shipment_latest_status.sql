-- Latest row of each shipment by event time (NULL times lowest, ties by larger feed_row), with row count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, feed_row DESC) AS rn,
         count(*) OVER (PARTITION BY shipment_id) AS rows
  FROM aug_feed WHERE shipment_id IS NOT NULL
)
SELECT shipment_id, order_id, status, event_timestamp, feed_row, rows FROM ranked WHERE rn = 1
