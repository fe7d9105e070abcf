-- Rows whose order_id names no po_id of the PO feed.
SELECT feed_row, shipment_id, order_id FROM aug_feed a
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM po_feed p WHERE p.po_id = a.order_id)
