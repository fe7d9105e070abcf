-- Per vendor: POs, shipments, on-time share of delivered shipments (latest row each), mean rates.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC NULLS LAST, feed_row DESC) AS rn
    FROM aug_feed WHERE shipment_id IS NOT NULL) WHERE rn = 1
), done AS (
  SELECT vendor_id, count(*) AS delivered,
         count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date) AS on_time
  FROM latest
  WHERE vendor_id IS NOT NULL AND status IN ('delivered', 'delayed')
    AND actual_delivery_date IS NOT NULL AND promised_delivery_date IS NOT NULL
  GROUP BY vendor_id
), v AS (
  SELECT vendor_id, count(DISTINCT po_id) AS pos, count(DISTINCT shipment_id) AS shipments,
         avg(defect_rate) FILTER (WHERE defect_rate BETWEEN 0 AND 1) AS mean_defect_rate,
         avg(manufacturing_costs) FILTER (WHERE manufacturing_costs >= 0) AS mean_manufacturing_cost
  FROM aug_feed WHERE vendor_id IS NOT NULL GROUP BY vendor_id
)
SELECT v.vendor_id, v.pos, v.shipments, coalesce(d.delivered, 0) AS delivered,
       d.on_time / d.delivered AS on_time_rate, v.mean_defect_rate, v.mean_manufacturing_cost
FROM v LEFT JOIN done d ON v.vendor_id = d.vendor_id
