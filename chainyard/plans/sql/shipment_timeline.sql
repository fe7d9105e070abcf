-- Ordered statuses per shipment, rows equal but for feed_row counted once.
WITH events AS (
  SELECT * EXCLUDE (feed_row), min(feed_row) AS feed_row FROM aug_feed
  WHERE shipment_id IS NOT NULL GROUP BY ALL
)
SELECT shipment_id,
       list(status ORDER BY event_timestamp ASC NULLS LAST, feed_row) AS statuses,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(*) AS events
FROM events GROUP BY shipment_id
