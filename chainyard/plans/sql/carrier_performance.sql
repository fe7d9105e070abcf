-- Per carrier: rows, shipments (latest row each), delivered, on-time share, mean delay and cost.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, feed_row DESC) AS rn
    FROM aug_feed WHERE shipment_id IS NOT NULL) WHERE rn = 1 AND shipping_carrier IS NOT NULL
), outcomes AS (
  SELECT shipping_carrier, count(*) AS shipments,
         count(*) FILTER (WHERE status IN ('delivered', 'delayed') AND actual_delivery_date IS NOT NULL
                          AND promised_delivery_date IS NOT NULL) AS delivered,
         count(*) FILTER (WHERE status IN ('delivered', 'delayed') AND actual_delivery_date <= promised_delivery_date) AS on_time
  FROM latest GROUP BY shipping_carrier
), c AS (
  SELECT shipping_carrier, count(*) AS rows,
         avg(delay_hours) FILTER (WHERE delay_hours >= 0) AS mean_delay_hours,
         avg(shipping_cost) FILTER (WHERE shipping_cost >= 0) AS mean_shipping_cost
  FROM aug_feed WHERE shipping_carrier IS NOT NULL GROUP BY shipping_carrier
)
SELECT c.shipping_carrier, c.rows, coalesce(o.shipments, 0) AS shipments, coalesce(o.delivered, 0) AS delivered,
       o.on_time / o.delivered AS on_time_rate, c.mean_delay_hours, c.mean_shipping_cost
FROM c LEFT JOIN outcomes o ON c.shipping_carrier = o.shipping_carrier
