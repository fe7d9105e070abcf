-- PO feed rows whose SKU is on the shipped list and whose vendor is in the augmented feed, repeats included.
SELECT po_id, sku_id, vendor_id, po_date, po_qty, promised_delivery_date FROM po_feed
WHERE sku_id IN (SELECT sku_id FROM product_list WHERE sku_id IS NOT NULL)
  AND vendor_id IN (SELECT vendor_id FROM aug_feed WHERE vendor_id IS NOT NULL)
