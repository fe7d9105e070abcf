-- Daily delay totals per carrier over delivered or delayed rows, repeats (all columns but feed_row) once.
WITH counted AS (
  SELECT DISTINCT * EXCLUDE (feed_row) FROM aug_feed
  WHERE status IN ('delivered', 'delayed') AND shipping_carrier IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT CAST(event_timestamp AS DATE) AS day, shipping_carrier, count(*) AS rows, count(delay_hours) AS delay_rows,
       sum(delay_hours) AS total_delay_hours, max(delay_hours) AS max_delay_hours
FROM counted GROUP BY ALL
