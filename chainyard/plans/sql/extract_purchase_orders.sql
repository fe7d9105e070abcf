-- Every PO feed row paired with each distinct (po_id, inspection result, cost) triple, NULL matching NULL.
WITH triples AS (
  SELECT DISTINCT po_id, inspection_results, manufacturing_costs FROM aug_feed
)
SELECT p.po_id, p.sku_id, p.vendor_id, p.po_date, p.po_qty, p.promised_delivery_date,
       t.inspection_results, t.manufacturing_costs, p.po_qty AS actual_receipt_qty
FROM po_feed p LEFT JOIN triples t ON p.po_id IS NOT DISTINCT FROM t.po_id
