-- Rows more than one day behind the greatest event time among earlier feed rows.
WITH walked AS (
  SELECT feed_row, shipment_id, event_timestamp,
         max(event_timestamp) OVER (ORDER BY feed_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM aug_feed
)
SELECT feed_row, shipment_id, event_timestamp,
       CAST(floor((epoch_us(seen) - epoch_us(event_timestamp)) / 1000000) AS BIGINT) AS lag_seconds
FROM walked
WHERE event_timestamp IS NOT NULL AND seen IS NOT NULL
  AND epoch_us(seen) - epoch_us(event_timestamp) > 86400000000
