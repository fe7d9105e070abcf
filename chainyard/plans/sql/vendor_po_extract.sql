-- Each PO feed row with attributes of the last feed row of its PO; lead time backfilled from the dates.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY feed_row DESC) AS rn FROM aug_feed
), last AS (SELECT * FROM ranked WHERE rn = 1)
SELECT p.vendor_id, l.supplier_name, p.po_id, p.po_date, p.po_qty, p.promised_delivery_date,
       l.actual_receipt_qty, l.inspection_results, l.defect_rate, l.manufacturing_lead_time,
       CAST(coalesce(l.lead_time_days, p.promised_delivery_date - p.po_date) AS BIGINT) AS lead_time_days,
       l.manufacturing_costs, l.production_volumes, l.supplier_name_original,
       l.inspection_results_original, l.defect_rates_original
FROM po_feed p LEFT JOIN last l ON p.po_id IS NOT DISTINCT FROM l.po_id
