-- Latest row of each shipment by event time, ties by larger feed_row, NULL times lowest.
SELECT shipment_id, order_id, status, event_timestamp, feed_row
FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, feed_row DESC) AS rn
      FROM aug_feed WHERE shipment_id IS NOT NULL)
WHERE rn = 1
